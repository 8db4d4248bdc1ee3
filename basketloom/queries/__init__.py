"""Predefined analytical queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame; its thresholds are keyword
arguments. Each query module has a ``*_sql`` counterpart with the DuckDB reference queries
that the tests validate its results against.
"""
