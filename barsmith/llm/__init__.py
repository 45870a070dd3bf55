"""Operators for preparing text and embedding corpora for model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a data folder. Nothing else in the library imports this package."""
