"""Operators that prepare text for language-model training.

Each module holds one operator.  Operators take DataFrames and column names,
keep extra columns out of their joins, and return DataFrames; ``jobs`` applies
them to the tables of a folder.
"""
