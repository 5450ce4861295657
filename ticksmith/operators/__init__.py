"""Data operators: each takes and returns DataFrames."""
