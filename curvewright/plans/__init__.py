"""Predefined jobs that run against a data directory.

Each takes ``(spark, data_dir)`` and optional keyword arguments, composes the operators, and returns
a DataFrame. Jobs that write files accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
