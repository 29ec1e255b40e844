"""Predefined queries over a dataset, which is a directory with one ``<table>.parquet`` per table.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The dataset is never modified: queries that
run a write job use a temporary copy under ``spark.checkpoint.dir``.

The ``*_SQL`` constant next to a query is its DuckDB SQL equivalent. It documents the expected behaviour, and
the tests compare the two results.
"""
