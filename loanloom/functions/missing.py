"""Normalize missing values by converting NaN and the never-employed sentinel to null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StructField

from loanloom.functions.sql import quoted

# The value of `days_employed` for applicants who were never employed.
NEVER_EMPLOYED_SENTINEL = 365243


def normalize_numeric_columns(df: DataFrame) -> DataFrame:
    """Cast decimals to double and replace NaN with null for consistent arithmetic and aggregates."""
    return df.selectExpr(*map(_normalize_numeric_expr, df.schema))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, preserving column types."""
    return df.selectExpr(*map(_nan_to_null_expr, df.schema))


def _normalize_numeric_expr(field: StructField) -> str:
    if isinstance(field.dataType, DecimalType):
        return f"double({quoted(field.name)}) AS {quoted(field.name)}"
    return _nan_to_null_expr(field)


def _nan_to_null_expr(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"nanvl({name}, NULL) AS {name}"
    return name


def replace_sentinel(df: DataFrame) -> DataFrame:
    """Replace the never-employed sentinel with null and add the 0/1 flag `days_employed_anom`.

    A DataFrame without `days_employed` is returned unchanged.
    """
    if "days_employed" not in df.columns:
        return df
    return df.withColumns(
        {
            "days_employed": F.expr(
                f"nullif(days_employed, {NEVER_EMPLOYED_SENTINEL})"
            ),
            "days_employed_anom": F.expr(
                f"tinyint(days_employed <=> {NEVER_EMPLOYED_SENTINEL})"
            ),
        }
    )
