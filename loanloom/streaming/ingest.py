"""Streaming ingestion of CSV files into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.session import run_concurrently
from loanloom.sources.delivery import Delivery, Source, belongs_to
from loanloom.sources.storage import escape_glob_path
from loanloom.sources.tables import table_path
from loanloom.streaming.runtime import Inbox, append_batch, read_appended_batches

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def ingest_stream(inbox: Inbox, source: Source, output: str) -> StreamingQuery:
    """Append each new file of a source to its table in `output`, exactly once.

    The stream contains only file paths, at most `max_files_per_batch` per micro-batch. Each batch
    reads the files as a `Delivery`, which uses each file's own header and splits files of any size
    across tasks. Rows include their `source_file`, and rejected records go to `<output>/rejected`.
    """

    def write_batch(files_df: DataFrame, batch_id: int) -> None:
        paths = [escape_glob_path(row.path) for row in files_df.collect()]
        if not paths:
            return
        delivery = Delivery.from_files(inbox.spark, paths, [source])
        valid_df = delivery.typed([source], ["source_file"])
        rejected_df = delivery.rejected([source])
        run_concurrently(
            inbox.spark,
            lambda: append_batch(valid_df, table_path(output, source.table), batch_id),
            lambda: append_batch(rejected_df, f"{output}/rejected", batch_id),
        )

    file_stream = inbox.reader("binaryFile", _FILE_SCHEMA).load(inbox.folder)
    return inbox.start(
        file_stream.filter(belongs_to([source])).select("path"), write_batch, output
    )


def read_ingested(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Read the rows that `ingest_stream` has loaded so far, with their `source_file`."""
    schema = f"{source.table.schema}, source_file string"
    return read_appended_batches(spark, table_path(output, source.table), schema)
