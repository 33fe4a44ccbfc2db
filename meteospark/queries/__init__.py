"""Predefined queries that run each job on a directory of Parquet tables. Each takes ``(spark, data_dir)``.

The input directory is never modified. Jobs write any output to a new directory under ``spark.checkpoint.dir``, and
the query returns that output. Each module has a matching ``*_sql`` module with reference DuckDB SQL, and the tests
compare their results.
"""
