"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with a general interface (DataFrames in and
out) and the job that applies it to a folder of stored tables.
"""
