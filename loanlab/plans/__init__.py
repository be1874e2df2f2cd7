"""Batch jobs.

Each job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that also write tables
accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain DuckDB reference queries for the corresponding jobs. The tests compare their results.
"""
