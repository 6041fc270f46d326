"""Predefined queries, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a warehouse directory and is treated as read-only. Queries that write data run
against a working copy in scratch space and return the stored result. Each ``*_sql`` module holds
the DuckDB reference SQL that the tests compare the corresponding query module against.
"""
