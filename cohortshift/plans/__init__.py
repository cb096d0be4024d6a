"""Whole jobs over a folder of study tables.

Each job is a function ``job(spark, tables_dir, **params) -> DataFrame`` that
reads what it needs from ``tables_dir``, runs the operators and returns the
result; jobs with a sink also write it and return what they wrote.
"""
