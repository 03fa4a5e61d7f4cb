"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents; `queries` holds the
ready-made jobs.  Nothing else in the library depends on this subpackage.
"""
