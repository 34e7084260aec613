"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents, conversations or
vectors, and the query that applies it to a folder of tables.  Nothing else in
the library imports this package.
"""
