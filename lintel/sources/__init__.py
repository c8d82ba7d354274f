"""Readers and writers: Parquet, CSV and JSON tables, raw CSV lines and JDBC databases."""
