"""Weighted interleaving of sources, so every window of the output tracks the target weights."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.frames import collect_bounded, create_small_df
from loanloom.llm.columns import text_or_empty
from loanloom.llm.pfair import build_period_schedule, to_integer_shares
from loanloom.llm.workspace import materialize

BLOCK_SIZE = 16_384
MAX_SOURCES = 100_000

# Sources are split into slices to compute running totals. These set the minimum target rows per
# slice and the maximum total number of slices (plus up to one extra per source).
MIN_SLICE_ROWS = 64
MAX_SLICES = 1 << 18

_SOURCES_SCHEMA = (
    "name string, source_no int, share long, supply long, quota long, slices int"
)
_SLOTS_SCHEMA = (
    "slot int, source_no int, block_in_period long, release int, deadline int"
)

Weights = Mapping[str | None, float | Fraction]
Total = int | Fraction | None


class SourceMixer:
    """Measures the size of each source in a corpus and builds weighted mixes of the sources.

    Weights and blocks are in units of `size`, which defaults to character count but can be another
    column, such as a token count or the constant 1. Sizes that are null or below 1 count as 1, so
    null and empty texts are included. Rows with a null source are grouped under `None`.
    """

    def __init__(
        self, docs: DataFrame, source: str = "source", size: Column | None = None
    ):
        size = F.length(text_or_empty()) if size is None else size
        self._docs = docs
        self._source = F.col(source).cast("string").alias("source")
        self._size = F.greatest(size.cast("bigint"), F.lit(1)).alias("size")
        by_source = docs.select(self._source, self._size).groupBy("source")
        totals = by_source.agg(
            F.sum("size").alias("size"), F.count("*").alias("n_rows")
        )
        totals = (
            collect_bounded(totals, MAX_SOURCES, "sources")
            .sort_by("source")
            .to_pydict()
        )
        self.supplies = dict(zip(totals["source"], totals["size"], strict=True))
        self._n_rows = dict(zip(totals["source"], totals["n_rows"], strict=True))

    def tempered_weights(self, exponent: float = 0.5) -> dict[str | None, int]:
        """Return weights that downsample large sources by applying `exponent` above the mean size.

        Sources at or below the mean are weighted by their size, so a mix consumes them exactly.
        """
        mean_size = sum(self.supplies.values()) / max(len(self.supplies), 1)
        return {
            name: min(
                source_size,
                math.ceil(mean_size * (source_size / mean_size) ** exponent),
            )
            for name, source_size in self.supplies.items()
        }

    def covering_total(self, weights: Weights) -> Fraction:
        """Return the smallest mix size that includes every document of the weighted sources."""
        return max(self._lasting(weights), default=Fraction(0))

    def mix(
        self,
        weights: Weights,
        total: Total = None,
        block_size: int = BLOCK_SIZE,
        seed: int = 0,
    ) -> DataFrame:
        """Return the mixed rows with schedule columns; order them by `slot` and `block_offset`.

        Each source is shuffled by a seeded hash and split into blocks. A Pfair schedule assigns
        each block a slot between its `release` and `deadline`. A document belongs to the `block`
        it starts in; long documents are never split and consume their source's following blocks.

        By default the mix ends when the first source is exhausted. If `total` is given, it ends
        at that size and exhausted sources repeat, incrementing `epoch`. Sources without a positive
        weight are excluded, and weights for missing sources are ignored. Duplicate rows and null
        IDs are treated like any other rows. Empty input produces empty output.
        """
        scheduled = self._placed(weights, total, block_size, seed)
        schedule_cols = scheduled.drop("doc").columns
        doc_cols = [
            name for name in self._docs.columns if name.lower() not in schedule_cols
        ]
        return scheduled.select(
            *(F.col("doc")[name].alias(name) for name in doc_cols), *schedule_cols
        )

    def select(self, weights: Weights, total: Total = None, seed: int = 0) -> DataFrame:
        """Return the mixed rows in schedule order, with only their original columns."""
        scheduled = materialize(self._placed(weights, total, BLOCK_SIZE, seed), "mix")
        return scheduled.orderBy("slot", "block_offset").select("doc.*")

    def _parts(self, weights: Weights) -> dict[str | None, Fraction]:
        """Normalize the weights of the included sources to exact fractions that sum to 1."""
        if not all(weight >= 0 for weight in weights.values()):
            raise ValueError("a weight must not be negative")
        exact_weights = {
            name: Fraction(str(weights[name]))
            for name in self.supplies
            if weights.get(name)
        }
        total_weight = sum(exact_weights.values())
        return {name: weight / total_weight for name, weight in exact_weights.items()}

    def _lasting(self, weights: Weights) -> list[Fraction]:
        """Return the mix size at which each source is exhausted."""
        return [
            self.supplies[name] / proportion
            for name, proportion in self._parts(weights).items()
        ]

    def _placed(
        self, weights: Weights, total: Total, block_size: int, seed: int
    ) -> DataFrame:
        sources, slots, period = self._schedule(weights, total)
        within_quota = self._queued(sources, seed).filter("position < quota")
        epochs = F.explode(F.expr("sequence(0L, (quota - 1 - position) div supply)"))
        blocks = within_quota.withColumn("epoch", epochs).selectExpr(
            "*",
            f"(epoch * supply + position) div {block_size} AS block",
            f"(epoch * supply + position) % {block_size} AS block_offset",
        )
        period_blocks = blocks.withColumn("block_in_period", F.expr("block % share"))
        period_start_sql = f"block div share * {period}"
        return period_blocks.join(
            F.broadcast(slots), ["source_no", "block_in_period"]
        ).selectExpr(
            "doc",
            f"{period_start_sql} + slot AS slot",
            "block_offset",
            "block",
            f"{period_start_sql} + release AS release",
            f"{period_start_sql} + deadline AS deadline",
            "epoch",
            f"share / {max(period, 1)} AS target_weight",
        )

    def _schedule(
        self, weights: Weights, total: Total
    ) -> tuple[DataFrame, DataFrame, int]:
        """Return the source table, the slot table for one period, and the period length."""
        proportions = self._parts(weights)
        if total is None:
            total = min(self._lasting(weights), default=0)
        shares = to_integer_shares(list(proportions.values()))
        rows_per_slice = max(
            MIN_SLICE_ROWS, math.ceil(sum(self._n_rows.values()) / MAX_SLICES)
        )
        sources = (
            (
                name,
                source_no,
                shares[source_no],
                self.supplies[name],
                math.ceil(proportions[name] * total),
                math.ceil(self._n_rows[name] / rows_per_slice),
            )
            for source_no, name in enumerate(proportions)
        )
        spark = self._docs.sparkSession
        slots = (
            (slot, *block) for slot, block in enumerate(build_period_schedule(shares))
        )
        return (
            create_small_df(spark, sources, _SOURCES_SCHEMA),
            create_small_df(spark, slots, _SLOTS_SCHEMA),
            sum(shares),
        )

    def _queued(self, sources: DataFrame, seed: int) -> DataFrame:
        """Add `position`, the cumulative size of all preceding rows in the same source.

        Each source is split into hash-range slices. The running sum is computed per slice and
        offset by the total size of earlier slices, which spreads large sources across many tasks.
        Broadcast sizes are bounded by `MAX_SOURCES` and `MAX_SLICES`.
        """
        sort_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("luck")
        hashed_docs = self._docs.select(
            F.struct("*").alias("doc"), self._source, self._size, sort_hash
        )
        sliced = hashed_docs.join(
            F.broadcast(sources), F.expr("source <=> name")
        ).withColumn(
            "slice", F.floor((F.col("luck") / 2.0**64 + 0.5) * F.col("slices"))
        )
        slice_key = ["source_no", "slice"]
        slice_sizes = sliced.groupBy(*slice_key).agg(F.sum("size").alias("size"))
        slice_starts = slice_sizes.select(
            *slice_key, _cumulative_size_before(["source_no"], ["slice"]).alias("start")
        )
        offset_in_slice = _cumulative_size_before(
            slice_key, ["luck", "doc.doc_id", "size"]
        )
        return sliced.join(
            F.broadcast(materialize(slice_starts, "slices")), slice_key
        ).withColumn("position", F.col("start") + offset_in_slice)


def _cumulative_size_before(partition_cols: list[str], order_cols: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")
