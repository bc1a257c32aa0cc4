"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface, and a job named for
what it computes that applies the operator to a folder of tables.  Nothing
outside this package imports it.
"""
