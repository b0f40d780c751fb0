"""Predefined jobs over the telecom tables.

A job is a function ``(spark, data_dir) -> DataFrame``. Jobs that write results also take an
``output`` folder, which defaults to a new folder in ``spark.checkpoint.dir``.

The ``*_sql`` modules provide DuckDB reference queries for testing the exact (non-approximate) jobs.
"""
