"""Batch jobs over the marketplace tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write results also take an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
