"""Shared corpus utilities: text batching, word splitting, packed shuffles and graph algorithms."""
