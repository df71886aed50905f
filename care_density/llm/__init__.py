"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames and the job that applies it to
its table.  Nothing else in the library imports this subpackage.
"""
