"""Predefined queries with default settings. Each takes a SparkSession and a directory of Parquet tables.

Any tables a query writes go to a new directory under `spark.checkpoint.dir`. Each `*_sql` module holds DuckDB
reference SQL for the corresponding query module, which the tests use to compute expected results.
"""
