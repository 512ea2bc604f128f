"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def identity() -> Column:
    """Build a document join key that handles null ids and ids shared by different texts."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def dedup_sort_key(row_no_col: str) -> Column:
    """Build a sort key: `doc_id` ascending, nulls last, with a unique row number to break ties."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", F.col(row_no_col).alias("row_no")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so the optimizer cannot inline it at each use."""
    return F.explode_outer(F.array(value))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, evaluate_once(struct))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def select_rows_by_identity(docs_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return one row of `docs_df` for each value in the `identity` column of `selected_df`."""
    join_key = unique_column_name(docs_df, "identity")
    keys_df = selected_df.select(F.col("identity").alias(join_key)).hint("merge")
    matched_df = docs_df.withColumn(join_key, identity()).join(
        keys_df, join_key, "left_semi"
    )
    return matched_df.dropDuplicates([join_key]).drop(join_key)
