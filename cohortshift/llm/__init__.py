"""Operators that prepare a text corpus for training language models.

One module per operator; each takes DataFrames and column names and returns
DataFrames.  ``jobs`` holds the ready-made jobs over a folder of corpus tables.
"""
