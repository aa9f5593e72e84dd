"""Predefined jobs over a directory of staged tables, each called as `job(spark, data_dir)`.

Jobs that write tables take an `output` directory, which defaults to a new temporary directory.
Modules ending in `_sql` contain independent DuckDB reference queries that tests compare against.
"""
