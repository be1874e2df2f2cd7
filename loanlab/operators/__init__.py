"""Transformations from DataFrames to DataFrames or fitted models, independent of input and output paths."""
