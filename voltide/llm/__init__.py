"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and its thin query over a folder of landed
tables.  Nothing outside this package imports it.
"""
