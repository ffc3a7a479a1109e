"""Operators that prepare text corpora for training language models.

Each module holds one operator on plain DataFrames and a thin query that
applies it to the tables of a data folder. Nothing else in the library
depends on this subpackage.
"""
