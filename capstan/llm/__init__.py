"""Operators that turn a raw text corpus into training data.

Each module holds one operator as plain functions over DataFrames; `queries` applies them to
the tables of a data folder. Nothing outside this package depends on it.
"""
