"""Intermediate tables on shared storage that truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.storage import resolve_hadoop_path, create_scratch_folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A scratch folder of Parquet tables, deleted on exit when used as a context manager.

    Joining two of these tables uses a plain shuffle on both sides, so adaptive query execution can
    split skewed partitions. Spark also knows the table sizes when deciding whether to broadcast.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self._folder = create_scratch_folder(spark, purpose)
        self._numbers = count()

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet, clean up its shuffle files and read it back."""
        path = f"{self._folder}/{next(self._numbers)}"
        with freeing_shuffles(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, path = resolve_hadoop_path(self.spark, self._folder)
        file_system.delete(path, True)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as a scratch table that lasts until the application ends."""
    return Workspace(df.sparkSession, purpose).store(df)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files as soon as each action finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
