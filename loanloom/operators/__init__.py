"""Reusable operators that transform DataFrames or fit small summary statistics from them."""
