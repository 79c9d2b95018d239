"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory holds the tables in ``recfunnel.schemas.TABLE_SCHEMAS`` as ``<name>.parquet``. Queries that run a job
write under the session's shared directory and return the job's stored output. Each ``*_sql`` module provides DuckDB
SQL equivalents of the queries in its sibling module, where they can be expressed in SQL.
"""
