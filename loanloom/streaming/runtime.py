"""Shared streaming utilities: file sources, checkpointing and idempotent writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from loanloom.frames import create_small_df
from loanloom.sources.catalog import Table
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.storage import exists

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Inbox:
    """A streaming file source that scans a landing folder recursively. Files must arrive complete.

    With a `poll_interval` such as '10 seconds' a job runs until it is stopped. Without one it
    processes the available files and exits; the next run picks up any new ones.
    """

    spark: SparkSession
    folder: str
    max_files_per_batch: int = 1000
    poll_interval: str | None = None
    file_format: str = "parquet"

    def reader(self, file_format: str, schema: str) -> DataStreamReader:
        options = {
            "maxFilesPerTrigger": self.max_files_per_batch,
            "recursiveFileLookup": True,
            # By default Spark skips a file that arrives with a modification time over a week old.
            "maxFileAge": "36500d",
        }
        return (
            self.spark.readStream.format(file_format).schema(schema).options(**options)
        )

    def rows(self, table: Table) -> DataFrame:
        """Read the folder as a streaming DataFrame with the table's declared schema."""
        return self.reader(self.file_format, table.schema).load(self.folder)

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output: str,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a streaming query with its checkpoint in `<output>/checkpoint`.

        The last batch may be replayed after a restart, so `write_batch` must be idempotent.
        State grows with the number of keys; unless the session configures a state store, it is
        kept in RocksDB rather than on the executors' heap.
        """
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        if self.poll_interval:
            writer = writer.trigger(processingTime=self.poll_interval)
        else:
            writer = writer.trigger(availableNow=True)
        conf = self.spark.conf
        missing_conf = {
            k: v for k, v in _ROCKSDB_STATE_CONFIG.items() if conf.get(k, None) is None
        }
        try:
            for name, value in missing_conf.items():
                conf.set(name, value)
            return writer.start(checkpointLocation=f"{output}/checkpoint")
        finally:
            for name in missing_conf:
                conf.unset(name)

    def keep_current(
        self, aggregated_df: DataFrame, table: KeyedTable, output: str
    ) -> StreamingQuery:
        """Upsert the groups of a streaming aggregation into a table whenever they change."""

        def write_batch(updates_df: DataFrame, batch_id: int) -> None:
            table.upsert(updates_df, version=batch_id + 1)

        if not table.exists():
            table.replace(create_small_df(self.spark, [], aggregated_df.schema.toDDL()))
        return self.start(aggregated_df, write_batch, output, "update")


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch to a table idempotently by overwriting its `batch_id` partition."""
    df.write.parquet(f"{path}/batch_id={batch_id}", mode="overwrite")


def read_appended_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches written by `append_batch`, or return an empty DataFrame if none exist."""
    if not exists(spark, path):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path).drop("batch_id")
