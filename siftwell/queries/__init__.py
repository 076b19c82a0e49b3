"""Predefined queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write data use a scratch directory; to keep the output, call the job in
:mod:`siftwell.plans` with your own output directory. Where a query can be expressed in plain SQL, the
matching ``*_sql`` module provides a DuckDB reference query, and the tests check that the results match.
"""
