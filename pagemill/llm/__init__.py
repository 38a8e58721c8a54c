"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame,
and a ``run_`` function that applies it to the tables stored in a folder.
"""
