"""Lazy transformations from DataFrames to DataFrames."""
