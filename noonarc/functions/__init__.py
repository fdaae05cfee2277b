"""Column functions for both batch and streaming DataFrames."""
