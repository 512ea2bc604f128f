"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql import text_literal
from loanloom.llm.columns import (
    identity,
    select_rows_by_identity,
    dedup_sort_key,
    text_or_empty,
)
from loanloom.llm.grouping import salted_join, with_group_aggregates
from loanloom.llm.workspace import Workspace, materialize
from loanloom.sources.storage import list_child_names, resolve_hadoop_path

DEFAULT_BUCKETS = 1024
LAYOUT_PREFIX = "buckets-"

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text, collapsing whitespace runs to one space."""
    return F.unhex(
        F.sha2(F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )


class DigestIndex:
    """Persistent index mapping each text digest seen so far to its canonical document id.

    Stored as a Parquet table bucketed and sorted by digest. Each new batch is repartitioned to
    match the buckets and sort-merge joined, so the index is never shuffled, regardless of size.
    The bucket count is encoded in the directory layout; `n_buckets` only applies to a new index.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, index_dir: str, n_buckets: int = DEFAULT_BUCKETS
    ):
        layouts = [
            name
            for name in list_child_names(spark, index_dir)
            if name.startswith(LAYOUT_PREFIX)
        ]
        self.spark = spark
        self.n_buckets = (
            int(layouts[0].removeprefix(LAYOUT_PREFIX)) if layouts else n_buckets
        )
        file_system, location = resolve_hadoop_path(
            spark, f"{index_dir}/{LAYOUT_PREFIX}{self.n_buckets}"
        )
        file_system.mkdirs(location)
        path = file_system.makeQualified(location).toString()
        self._table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS
            LOCATION {text_literal(path)}"""
        )

    def entries(self) -> DataFrame:
        """Return all index rows, with columns `digest` and `keep_id`."""
        self.spark.catalog.refreshTable(self._table)
        return self.spark.table(self._table)

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti-join."""
        return self._merge(digests_df, "left_anti")

    def add(self, docs_df: DataFrame) -> DataFrame:
        """Index a batch's new texts and return a deduplication decision for each input row.

        Returns `doc_id`, `keep_id` (the canonical document), `group_size` (rows with the same
        digest in this batch), `kept` and `text_sha256`. Previously indexed texts keep their
        canonical document; otherwise the smallest id is chosen, with nulls last. Null text is
        treated as empty, and texts are hashed in full. If rows share both id and text, only one
        is kept. An empty batch returns no rows. Other columns are ignored.

        Idempotent: retrying a batch, e.g. after a failure, appends nothing and returns the same
        decisions.
        """
        return self._decide(docs_df).drop("identity")

    def deduplicate(self, docs_df: DataFrame) -> DataFrame:
        """Index a batch like `add`, but return the retained documents with all their columns."""
        return select_rows_by_identity(docs_df, self._decide(docs_df).filter("kept"))

    def _decide(self, docs_df: DataFrame) -> DataFrame:
        digests_df = _group_by_digest(docs_df)
        unique_df = digests_df.filter("is_first")
        new_entries_df = self.unseen(
            unique_df.select("digest", F.col("doc_id").cast("bigint"))
        )
        new_entries_df.write.insertInto(self._table)
        canonical_df = materialize(
            self._merge(unique_df.select("digest"), "inner"), "keepers"
        )
        return salted_join(digests_df, canonical_df, ["digest"], "row_no").select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("is_first") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias(
                "kept"
            ),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "identity",
        )

    def _merge(self, digests_df: DataFrame, how: str) -> DataFrame:
        bucketed_df = digests_df.repartition(self.n_buckets, "digest")
        return bucketed_df.join(self.entries().hint("merge"), "digest", how)


def _group_by_digest(docs_df: DataFrame) -> DataFrame:
    """Compute each row's `digest`, `group_size` and `is_first` flag without shuffling the text."""
    with Workspace(docs_df.sparkSession, "digests") as workspace:
        digests_df = workspace.store(
            docs_df.select(
                "doc_id",
                identity().alias("identity"),
                text_digest(text_or_empty()).alias("digest"),
                F.monotonically_increasing_id().alias("row_no"),
            )
        )
        grouped_df = with_group_aggregates(
            digests_df,
            ["digest"],
            "row_no",
            {"first": dedup_sort_key("row_no")},
            count="group_size",
        )
        flagged_df = grouped_df.withColumn(
            "is_first", F.col("first.row_no") == F.col("row_no")
        )
        return materialize(flagged_df.drop("first"), "digest-groups")
