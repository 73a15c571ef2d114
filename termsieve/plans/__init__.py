"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``. The companion
``_sql`` modules define equivalent DuckDB queries, which the tests use as a reference.
"""
