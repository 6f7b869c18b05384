"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own parameters; ``jobs`` applies them
with production parameters to the tables of a data folder.
"""
