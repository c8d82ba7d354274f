"""Predefined queries over a directory of source tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a
scratch directory; call the functions in ``lintel.jobs`` to choose the output locations.

Each module has a matching ``*_sql`` module with DuckDB reference queries for the tests.
"""
