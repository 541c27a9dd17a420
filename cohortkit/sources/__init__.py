"""Schemas, readers and writers for the Bronze, Silver and Gold layers."""
