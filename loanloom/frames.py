"""DataFrame utilities shared across the library."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StringType, StructType

from loanloom.functions.sql import double_array, quoted, string_at

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as a report or a model."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a DataFrame as an Arrow table, raising above `max_rows` to avoid a driver OOM."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}")
    return arrow_table


def broadcast_if_small(table: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size is within the limit, else a sort-merge join."""
    return (
        F.broadcast(table) if size_bytes <= MAX_BROADCAST_BYTES else table.hint("merge")
    )


def get_numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return _get_columns_by_type(df, NumericType, exclude)


def get_string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return _get_columns_by_type(df, StringType, exclude)


def _get_columns_by_type(
    df: DataFrame, kind: type, exclude: Sequence[str]
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, kind) and field.name not in exclude
    ]


def aggregate(
    df: DataFrame, group_columns: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group a DataFrame and compute named SQL aggregates."""
    agg_exprs = [F.expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items()]
    return df.groupBy(*group_columns).agg(*agg_exprs)


def build_aggregate_report(
    df: DataFrame, rows: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Build a report with fixed rows whose values are SQL aggregates over the whole DataFrame.

    All rows are computed in a single aggregation and are returned even if the input is empty.
    """
    row_exprs = (
        ", ".join(f"{sql} AS {name}" for name, sql in row.items()) for row in rows
    )
    structs = ", ".join(f"struct({row_expr})" for row_expr in row_exprs)
    return df.selectExpr(f"array({structs}) AS report").selectExpr(
        "inline_outer(report)"
    )


def fill_missing_groups(
    report_df: DataFrame,
    expected_groups: Sequence[tuple],
    schema: str,
    count_columns: Sequence[str],
) -> DataFrame:
    """Return a report row per expected group, with zero counts and null rates for missing ones."""
    expected_df = create_small_df(report_df.sparkSession, expected_groups, schema)
    join_keys = [name for name in expected_df.columns if name in report_df.columns]
    return expected_df.join(report_df, join_keys, "left").fillna(0, list(count_columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_evaluated_once(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add expensive columns without re-evaluating them in downstream filters.

    The optimizer inlines a projected expression into every filter that references it. It cannot do
    so with the output of a generator, so the values are passed through a one-element array.
    """
    computed_df = df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    names = ", ".join(columns)
    return computed_df.selectExpr(
        f"* EXCEPT ({names})", f"inline_outer(array(struct({names})))"
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Map-side partial aggregation avoids skew from hot keys."""
    latest_row = F.max_by(F.struct("*"), F.struct(*order_by)).alias("last")
    return df.groupBy(*keys).agg(latest_row).select("last.*")


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column], n_rows: int, rank_column: str
) -> DataFrame:
    """Return the top `n_rows` rows, ranked from 1. Only those rows end up in a single partition."""
    top_df = df.orderBy(*order_by).limit(n_rows)
    return top_df.withColumn(
        rank_column, F.row_number().over(Window.orderBy(*order_by))
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of `keep`, `column_no` (index in `columns`) and `value`.

    Aggregating by `column_no` keeps the generated code small for any number of columns.
    """
    values_expr = double_array(f"double({quoted(name)})" for name in columns)
    array_df = df.selectExpr(*keep, f"{values_expr} AS numbers")
    exploded_df = array_df.selectExpr(
        "*", "posexplode_outer(numbers) AS (column_no, value)"
    )
    return exploded_df.drop("numbers")


def unpivot_string_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns into the same layout as `unpivot_numeric_columns`."""
    return df.selectExpr(
        *keep, f"posexplode({_string_columns_to_array(columns)}) AS (column_no, value)"
    )


def _string_columns_to_array(columns: Sequence[str]) -> str:
    return f"CAST(array({', '.join(map(quoted, columns))}) AS ARRAY<STRING>)"


def unpivot_table(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot a wide table into rows of `keep`, `column_name`, and `num_value` or `text_value`."""
    numeric_columns = get_numeric_columns(df, keep)
    string_columns = get_string_columns(df, keep)
    values_expr = double_array(
        [f"double({quoted(name)})" for name in numeric_columns]
        + ["NULL"] * len(string_columns)
    )
    array_df = df.selectExpr(
        *keep,
        f"{values_expr} AS numbers",
        f"{_string_columns_to_array(string_columns)} AS texts",
    )
    exploded_df = array_df.selectExpr(
        *keep, "texts", "posexplode_outer(numbers) AS (column_no, num_value)"
    )
    return exploded_df.selectExpr(
        *keep,
        f"{string_at(numeric_columns + string_columns, 'column_no')} AS column_name",
        "num_value",
        f"get(texts, column_no - {len(numeric_columns)}) AS text_value",
    )
