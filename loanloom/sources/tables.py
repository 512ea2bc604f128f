"""Parquet table readers and writers. A table `t` is stored at `<folder>/t.parquet`."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.catalog import Table
from loanloom.sources.storage import create_scratch_folder, size_in_bytes

# Loads any loan table as a DataFrame, regardless of where it is stored.
TableLoader = Callable[[Table], DataFrame]

# Below this size, processing a table in one task is faster than repartitioning it.
MIN_REPARTITION_BYTES = 256 * 1024
BYTES_PER_TASK = 128 * 1024 * 1024


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with exactly its declared columns."""
    df = spark.read.schema(table.schema).parquet(table_path(folder, table))
    return df if df.columns == table.columns else df.selectExpr(*table.columns)


def read_repartitioned(
    spark: SparkSession, folder: str, table: Table, *partition_keys: str
) -> DataFrame:
    """Read a table with enough partitions to run expensive per-row work on all cores.

    It is hash-partitioned by `partition_keys` only if too small to give every core a file split.
    """
    df = read_table(spark, folder, table)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        MIN_REPARTITION_BYTES
        < size_in_bytes(spark, table_path(folder, table))
        < parallelism * BYTES_PER_TASK
    ):
        return df.repartition(parallelism, *partition_keys)
    return df


def make_table_loader(spark: SparkSession, folder: str) -> TableLoader:
    """Return a loader that reads loan tables from `folder`."""
    return partial(read_table, spark, folder)


def overwrite_table(rows: DataFrame, path: str, **options: object) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    rows.write.options(**options).mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch_table(rows: DataFrame, prefix: str, **options: object) -> DataFrame:
    """Materialize a wide intermediate result as Parquet so that later reads can prune columns."""
    return overwrite_table(
        rows, f"{create_scratch_folder(rows.sparkSession, prefix)}/rows", **options
    )
