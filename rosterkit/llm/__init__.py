"""Operators for preparing language-model training data: one module per operator.

Each operator takes DataFrames and returns a DataFrame.  The module `jobs` applies
every operator to the tables of one folder; nothing outside this package imports it.
"""
