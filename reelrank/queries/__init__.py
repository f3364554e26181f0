"""Predefined jobs over a data folder. Each takes a SparkSession and the folder and returns a DataFrame.

Jobs that persist data write to a new subfolder of ``spark.checkpoint.dir``. Modules ending in
``_sql`` contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
