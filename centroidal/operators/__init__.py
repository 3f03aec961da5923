"""Reusable transformations from DataFrames to DataFrames or fitted models."""
