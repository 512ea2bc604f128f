"""Categorical encoding at any cardinality, by joining string columns to their training levels.

The levels stay distributed; only the most frequent few per column are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.frames import aggregate, unpivot_string_columns
from loanloom.functions.sql import int_at, quoted, string_array, string_at
from loanloom.operators.joins import lookup_join, lookup_column_values
from loanloom.operators.levels import (
    LEVEL_KEYS,
    collect_top_levels,
    count_levels,
    with_ordinal_codes,
)
from loanloom.operators.preprocessing import (
    MAX_INDICATORS,
    UNKNOWN_LEVEL,
    build_one_hot_features,
)
from loanloom.sources.storage import checkpoint_frame


def ordinal_encode(
    df: DataFrame,
    train_df: DataFrame,
    columns: Sequence[str],
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Encode each value as its index in the column's sorted training levels.

    Missing values are imputed with the mode, and unseen values are encoded as -1.
    """
    codes_df = with_ordinal_codes(count_levels(train_df, columns)).withColumnRenamed(
        "code", "found"
    )
    modes = dict(
        aggregate(
            codes_df, ["column_no"], {"mode": "min_by(found, (-n, found))"}
        ).collect()
    )
    encoded_exprs = (
        f"if({name} IS NULL, {modes.get(i, -1)}, coalesce(found[{i}], -1)) AS {name}"
        for i, name in enumerate(map(quoted, columns))
    )
    return lookup_column_values(df, columns, codes_df.drop("n")).selectExpr(
        *passthrough_columns, *encoded_exprs
    )


def sparse_one_hot_encode(
    df: DataFrame,
    train_df: DataFrame,
    columns: Sequence[str],
    passthrough_columns: Sequence[str],
    max_indicators: int = MAX_INDICATORS,
) -> DataFrame:
    """One-hot encode in sparse form, returning the active indicator for each row and column."""
    fill_values = {"value": UNKNOWN_LEVEL}
    counts_df = aggregate(
        unpivot_string_columns(train_df, columns).fillna(fill_values),
        LEVEL_KEYS,
        {"n": "count(*)"},
    )
    counts_df = checkpoint_frame(counts_df)
    indicators = [
        build_one_hot_features(name, levels, max_indicators)
        for name, levels in collect_top_levels(
            counts_df, columns, max_indicators
        ).items()
    ]

    # Training levels without their own indicator map to the last one, which groups rare levels.
    levels = ", ".join(
        string_array(f.levels[0] for f in features) for features in indicators
    )
    names = ", ".join(string_array(f.name for f in features) for features in indicators)
    n_indicators = int_at(map(len, indicators), "column_no")
    position = f"nullif(int(array_position(array({levels})[column_no], value)), 0)"
    lookup_df = counts_df.selectExpr(
        *LEVEL_KEYS, f"coalesce({position}, {n_indicators}) - 1 AS indicator_no"
    )
    return lookup_join(
        unpivot_string_columns(df, columns, passthrough_columns).fillna(fill_values),
        lookup_df,
        LEVEL_KEYS,
    ).selectExpr(
        *passthrough_columns,
        f"{string_at(columns, 'column_no')} AS column_name",
        "indicator_no",
        f"array({names})[column_no][indicator_no] AS feature_name",
        f"{n_indicators} AS n_indicators",
    )
