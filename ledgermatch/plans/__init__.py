"""Built-in queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables or files use a new directory under ``spark.checkpoint.dir``; call the
underlying job to choose the output path. Each module has a matching ``<module>_sql`` with
unoptimized DuckDB reference queries, which the tests use to verify the Spark results.
"""
