"""Aggregation, join and sharding helpers that handle skewed keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

N_SALTS = 256
MIN_SHARDS = 8


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    min_exprs: Mapping[str, Column],
    count: str | None = None,
) -> DataFrame:
    """Add per-group minimums to each row, plus the group size if `count` gives a column name.

    A window over the input would send a whole group to one task. Instead, groups are salted by
    the hash of `salt_by`, and only one partial aggregate per salt is merged. Keys must not be null.
    """
    salted_df = _add_salt(rows, salt_by)
    window = Window.partitionBy(*keys)
    partial_aggs = [F.min(expr).alias(name) for name, expr in min_exprs.items()]
    final_aggs = {name: F.min(name).over(window) for name in min_exprs}
    if count:
        partial_aggs.append(F.count("*").alias(count))
        final_aggs[count] = F.sum(count).over(window)
    aggregates_df = (
        salted_df.groupBy(*keys, "_salt").agg(*partial_aggs).withColumns(final_aggs)
    )
    return salted_df.join(aggregates_df, [*keys, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join to a lookup table with one row per key, salting the keys to reduce skew.

    Each lookup row is replicated only for the salts that occur with its key, so the replicated
    table never has more rows than `rows`.
    """
    salted_df = _add_salt(rows, salt_by)
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def _add_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(N_SALTS)))


def compute_shard_count(total: int, shard_size: int) -> int:
    """Return the shard count for `shard_size`, with extra shards to parallelize modest inputs."""
    return max(
        1, math.ceil(total / shard_size), min(MIN_SHARDS, 64 * total // shard_size)
    )


def hashed_shards(rows: DataFrame, row_hash: Column, n_shards: int) -> GroupedData:
    """Group rows by hash into balanced shards, one per task, independent of input partitioning."""
    sharded_df = rows.withColumn("shard", F.pmod(row_hash, F.lit(n_shards)).cast("int"))
    return sharded_df.repartitionById(n_shards, "shard").groupBy("shard")
