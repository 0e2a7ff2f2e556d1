"""Operators that prepare text and vectors for training language models.

Each module holds one operator as plain DataFrame functions and, at its end, the
query that applies it to the tables of a data folder.
"""
