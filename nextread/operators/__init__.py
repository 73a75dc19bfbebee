"""Operators take DataFrames and return DataFrames; they neither read nor write named tables."""
