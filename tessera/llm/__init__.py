"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to the landed ``documents`` and ``pages`` tables.  Nothing else in the package
imports this subpackage.
"""
