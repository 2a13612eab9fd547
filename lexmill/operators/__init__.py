"""Operators that take DataFrames and return DataFrames, indexes or models."""
