"""Level counts for categorical columns. Only the most frequent are collected to the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.frames import aggregate, unpivot_string_columns
from loanloom.models.encoding import Feature
from loanloom.operators.joins import with_join_hint
from loanloom.operators.ordering import with_running_totals

LEVEL_KEYS = ["column_no", "value"]


def count_levels(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count `n` for each `column_no` and `value`, including nulls."""
    return aggregate(
        unpivot_string_columns(train, columns), LEVEL_KEYS, {"n": "count(*)"}
    )


def collect_top_levels(
    counts: DataFrame, columns: Sequence[str], n_levels: int, first: str = "false"
) -> dict[str, dict[str | None, int]]:
    """Collect the counts of each column's top `n_levels` levels.

    Levels that match the SQL predicate `first` rank highest, followed by the most frequent. Ties
    are broken by descending value. Each task shuffles only its local top levels.
    """
    order_by = f"{first} DESC, n DESC, value DESC"
    rank_expr = (
        f"row_number() OVER (PARTITION BY column_no ORDER BY {order_by}) AS rank"
    )
    top_levels = counts.selectExpr(*LEVEL_KEYS, "n", rank_expr).filter(
        f"rank <= {n_levels}"
    )
    levels = {name: {} for name in columns}
    for column_no, level, n_rows, _ in top_levels.collect():
        levels[columns[column_no]][level] = n_rows
    return levels


def with_ordinal_codes(counts: DataFrame) -> DataFrame:
    """Drop null levels and add `code`, each level's zero-based sort position within its column."""
    levels = counts.dropna().withColumn("one", F.lit(1))
    ranked = with_running_totals(levels, ["column_no"], "value", ["one"])
    return ranked.selectExpr(*LEVEL_KEYS, "n", "int(one_through - 1) AS code")


class FeatureSqlBuilder:
    """Builds feature SQL expressions over `rows`, joining level lookup tables as needed."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._own_columns = set(rows.columns)
        self._codes: dict[tuple[str, str], str] = {}

    def sql(self, feature: Feature, source: str | None = None) -> str:
        """Return SQL that encodes the expression `source`, by default the feature's column."""
        source = source or feature.source_in(self._own_columns)
        if feature.level_table is None:
            return feature.sql(source)
        if (key := (feature.level_table, source)) not in self._codes:
            code_col = self._codes[key] = f"_code_{len(self._codes)}"
            lookup = self.rows.sparkSession.read.parquet(feature.level_table).toDF(
                "_level", code_col
            )
            join_condition = F.expr(f"string({source}) = _level")
            self.rows = self.rows.join(
                with_join_hint(lookup), join_condition, "left"
            ).drop("_level")
        return feature.sql(source, self._codes[key])
