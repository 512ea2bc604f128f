"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

The folder holds the `loanloom.sources.catalog` tables as `<name>.parquet` and is never modified.
Intermediate output is written to a scratch folder on the cluster's shared storage.
"""
