"""Operators that prepare a text corpus for training language models.

Each module holds one operator.  Operators take a DataFrame of documents and the names of the
columns they need, read only those columns, and keep large data in Spark: what reaches the
driver or is broadcast is bounded, and every module says by what.
"""
