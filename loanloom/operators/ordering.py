"""Running totals and ranks over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.frames import aggregate, unpivot_numeric_columns, union_all
from loanloom.operators.joins import lookup_column_values
from loanloom.sources.storage import checkpoint_frame


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add the inclusive running sum `<col>_through` and group sum `<col>_total` for `sum_cols`.

    The input must have one row per group and value of `order_col`, so aggregate ties first.

    A window over a whole group would run in one task. Instead, the rows are range-partitioned
    evenly and the window runs within each partition, offset by the sum of the preceding ones.
    The partitions are checkpointed because their boundaries come from a random sample.
    """
    sort_key = F.desc(order_col) if descending else F.asc(order_col)
    partitioned = checkpoint_frame(
        df.repartitionByRange(*group_cols, sort_key).selectExpr(
            "*", "spark_partition_id() AS _slice", "false AS _is_carry"
        )
    )
    window_keys = ", ".join([*group_cols, "_is_carry"])
    partition_sums = aggregate(
        partitioned,
        [*group_cols, "_slice", "_is_carry"],
        {name: f"sum({name})" for name in sum_cols},
    )
    offsets = partition_sums.selectExpr(
        *group_cols,
        "_slice",
        "true AS _is_carry",
        *(
            f"sum({c}) OVER (PARTITION BY {window_keys} ORDER BY _slice) - {c} AS {c}"
            for c in sum_cols
        ),
        *(f"sum({c}) OVER (PARTITION BY {window_keys}) AS {c}_total" for c in sum_cols),
    )
    partition_window = f"""OVER (
        PARTITION BY {", ".join([*group_cols, "_slice"])}
        ORDER BY _is_carry DESC, {order_col} {"DESC" if descending else "ASC"}
        ROWS UNBOUNDED PRECEDING)"""
    totals = union_all([partitioned, offsets]).selectExpr(
        *df.columns,
        "_is_carry",
        *(f"sum({name}) {partition_window} AS {name}_through" for name in sum_cols),
        *(
            f"first({name}_total) {partition_window} AS {name}_total"
            for name in sum_cols
        ),
    )
    return totals.filter("NOT _is_carry").drop("_is_carry")


def with_percentile_ranks(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Add an array with, for each null-free column, the fraction of rows with a smaller value."""
    counts = aggregate(
        unpivot_numeric_columns(df, columns), ["column_no", "value"], {"n": "count(*)"}
    )
    ranks = with_running_totals(counts, ["column_no"], "value", ["n"]).selectExpr(
        "column_no", "value", "(n_through - n) / n_total AS found"
    )
    return lookup_column_values(df, columns, ranks).withColumnRenamed(
        "found", output_col
    )
