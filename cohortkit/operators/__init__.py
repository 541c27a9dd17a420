"""Generic distributed operators on DataFrames and column names, with no card-specific logic."""
