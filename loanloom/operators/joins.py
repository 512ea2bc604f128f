"""Lookup joins that handle data skew from hot or null keys on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.frames import broadcast_if_small, get_string_columns
from loanloom.functions.sql import quoted
from loanloom.sources.storage import checkpoint_frame

N_SALTS = 1024


def prepare_lookup_table(lookup_df: DataFrame) -> DataFrame:
    """Prepare a table with unique keys as the right side of left joins.

    The table is checkpointed and its size estimated. Small tables are broadcast and large ones use
    a shuffle join. Since the checkpoint is a plain scan, adaptive query execution can split skewed
    partitions, which it cannot do for a join directly on top of an aggregate.
    """
    return with_join_hint(checkpoint_frame(lookup_df))


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast or shuffle join hint to a materialized table, based on its estimated size."""
    lengths = [
        f"coalesce(octet_length({quoted(name)}), 0)" for name in get_string_columns(df)
    ]
    row_bytes = " + ".join([f"{_estimate_fixed_row_bytes(df)}L", *lengths])
    return broadcast_if_small(df, df.selectExpr(f"sum({row_bytes})").first()[0] or 0)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join `df` to `lookup_df` on `join_keys`. Unmatched rows get nulls."""
    return df.join(prepare_lookup_table(lookup_df), list(join_keys), "left")


def lookup_column_values(
    df: DataFrame, columns: Sequence[str], lookup_df: DataFrame
) -> DataFrame:
    """Add a `found` array with each column's match in a (`column_no`, `value`, `found`) table."""
    lookup_df = prepare_lookup_table(lookup_df)
    joined_df = df
    for i, name in enumerate(columns):
        mapping_df = (
            lookup_df.filter(f"column_no = {i}")
            .select("value", "found")
            .toDF(name, f"_{i}")
        )
        joined_df = joined_df.join(mapping_df, name, "left")
    match_columns = ", ".join(f"_{i}" for i in range(len(columns)))
    return joined_df.selectExpr(
        *map(quoted, df.columns), f"array({match_columns}) AS found"
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, row_id: str
) -> DataFrame:
    """Like `lookup_join`, for a cached `df` that needs only part of a large numeric table.

    If `df` is small, its keys are broadcast and the lookup table is only scanned. Otherwise the
    table is shuffled, and a salt derived from `row_id` spreads hot and null keys across tasks.
    Each lookup row is replicated only for the salts that occur with its key.
    """
    n_rows = df.count()
    salted_df = df.selectExpr("*", f"pmod(xxhash64({row_id}), {N_SALTS}) AS _salt")
    keys_df = salted_df.select(join_key, "_salt").distinct()
    matches_df = lookup_df.join(
        broadcast_if_small(keys_df, n_rows * _estimate_fixed_row_bytes(keys_df)),
        join_key,
    )
    matches_df = broadcast_if_small(
        matches_df, n_rows * _estimate_fixed_row_bytes(matches_df)
    )
    return salted_df.join(matches_df, [join_key, "_salt"], "left").drop("_salt")


def _estimate_fixed_row_bytes(df: DataFrame) -> int:
    """Estimate the bytes per row in a hash table, excluding string data."""
    return 8 * (len(df.columns) + 4)
