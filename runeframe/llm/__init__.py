"""Operators that prepare text corpora for language-model training.

Each operator is a function from DataFrames to a DataFrame. ``jobs`` applies them to the stored
tables of one folder. Nothing else in the library imports this subpackage.
"""
