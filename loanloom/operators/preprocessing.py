"""Fit imputation and encoding on training data, and apply them to any DataFrame.

Fitting takes a few aggregations over all columns at once. Transforming is a projection, plus a
lookup join for each high-cardinality column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from loanloom.frames import get_numeric_columns, get_string_columns
from loanloom.functions.missing import normalize_numeric_columns, replace_sentinel
from loanloom.functions.sql import double_array, double_literal, quoted, string_at
from loanloom.models.encoding import BINARY, INDICATOR, NUMERIC, Encoding, Feature
from loanloom.operators.levels import (
    FeatureSqlBuilder,
    collect_top_levels,
    count_levels,
    with_ordinal_codes,
)
from loanloom.operators.quantiles import exact_medians
from loanloom.session import run_concurrently
from loanloom.sources.catalog import APPLICANT_KEY, IS_LABELLED, LABEL
from loanloom.sources.storage import create_scratch_folder

NON_FEATURE_COLUMNS = (APPLICANT_KEY, LABEL, "split_name")

# String columns that are ordinal-encoded instead of one-hot encoded.
BINARY_COLUMNS = (
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "emergencystate_mode",
)
UNKNOWN_LEVEL = "Unknown"
MAX_INDICATORS = 20
MAX_MISSING_SHARE = 0.6

# Free text has unbounded cardinality. Columns with at least this many levels use a lookup table.
MAX_LISTED_LEVELS = 500

_IS_UNKNOWN = f"(value IS NULL OR value = '{UNKNOWN_LEVEL}')"


def cleaned(df: DataFrame) -> DataFrame:
    """Convert every kind of missing value to null and add the never-employed flag."""
    return replace_sentinel(normalize_numeric_columns(df))


@dataclass(frozen=True)
class MissingCounts:
    """Missing-value counts per column, out of `n_rows` training rows."""

    n_rows: int
    n_missing: dict[str, int]

    def share(self, column: str) -> float | None:
        return self.n_missing[column] / self.n_rows if self.n_rows else None

    def sparse_columns(self, max_share: float = MAX_MISSING_SHARE) -> list[str]:
        """Return the columns that are missing in strictly more than `max_share` of the rows."""
        return [
            name for name in self.n_missing if (self.share(name) or 0.0) > max_share
        ]


def count_missing(train: DataFrame, columns: Sequence[str]) -> MissingCounts:
    counts = train.selectExpr(
        "count(*)", *(f"count({quoted(name)})" for name in columns)
    )
    n_rows, *n_non_null = counts.first()
    return MissingCounts(
        n_rows, {name: n_rows - n for name, n in zip(columns, n_non_null)}
    )


def build_numeric_feature(column: str, fill_value: float) -> Feature:
    return Feature(f"{NUMERIC}__{column}", NUMERIC, column, fill_value)


def build_binary_feature(column: str, counts: Mapping[str | None, int]) -> Feature:
    """Ordinal-encode the sorted levels, imputing nulls with the mode (the first level in a tie)."""
    levels = sorted(level for level in counts if level is not None)
    mode_code = levels.index(max(levels, key=counts.get)) if levels else -1
    return Feature(
        f"{BINARY}__{column}", BINARY, column, float(mode_code), tuple(levels)
    )


def build_one_hot_features(
    column: str, counts: Mapping[str | None, int], max_indicators: int = MAX_INDICATORS
) -> list[Feature]:
    """Build one indicator per level in sorted order, treating null as 'Unknown'.

    With `max_indicators` levels or more, the infrequent ones share the last indicator; in a tie
    the later-sorting level keeps its own. Levels unseen in training are encoded as all zeros.
    """
    merged = {level: n for level, n in counts.items() if level is not None}
    if None in counts:
        merged[UNKNOWN_LEVEL] = merged.get(UNKNOWN_LEVEL, 0) + counts[None]
    by_frequency = sorted(
        merged, key=lambda level: (merged[level], level), reverse=True
    )
    frequent = by_frequency[: max_indicators - 1]
    infrequent = by_frequency[max_indicators - 1 :]
    groups = [(level, (level,)) for level in sorted(frequent)]
    if infrequent:
        groups.append(("infrequent", tuple(sorted(infrequent))))
    return [
        Feature(
            f"{INDICATOR}__{column}_{name}",
            INDICATOR,
            column,
            float(UNKNOWN_LEVEL in group),
            group,
        )
        for name, group in groups
    ]


def fit_encoding(
    train: DataFrame, max_missing_share: float = MAX_MISSING_SHARE
) -> list[Feature]:
    """Fit numeric, binary and indicator features on the training rows, returned in that order.

    Sparse and empty columns, the key, the label and columns of other types are skipped. Each
    column is fitted independently, so dropping one does not affect the features of the others.
    """
    df = cleaned(train)
    numeric_cols = get_numeric_columns(df, NON_FEATURE_COLUMNS)
    string_cols = get_string_columns(df, NON_FEATURE_COLUMNS)
    counts = count_levels(df, string_cols)
    n_rows, medians, levels = run_concurrently(
        df.sparkSession,
        df.count,
        lambda: exact_medians(df, numeric_cols),
        lambda: collect_top_levels(
            counts, string_cols, MAX_LISTED_LEVELS, first=_IS_UNKNOWN
        ),
    )
    n_missing = {name: n_rows - median.n_values for name, median in medians.items()}
    n_missing |= {name: top_levels.get(None, 0) for name, top_levels in levels.items()}
    sparse_cols = MissingCounts(n_rows, n_missing).sparse_columns(max_missing_share)

    def build_column_features(name: str) -> list[Feature]:
        if name in medians:
            return [build_numeric_feature(name, medians[name].value)]
        top_levels = levels[name]
        column_counts = counts.filter(f"column_no = {string_cols.index(name)}")
        if name in BINARY_COLUMNS:
            *others, last = [build_binary_feature(name, top_levels)]
        else:
            *others, last = build_one_hot_features(name, top_levels)
        if len(top_levels) == MAX_LISTED_LEVELS:
            last = _with_level_table(last, others, column_counts)
        return [*others, last]

    binary_cols = [name for name in BINARY_COLUMNS if levels.get(name)]
    one_hot_cols = [
        name for name in string_cols if name not in BINARY_COLUMNS and levels[name]
    ]
    dense_cols = (
        name
        for name in (*medians, *binary_cols, *one_hot_cols)
        if name not in sparse_cols
    )
    return [feature for name in dense_cols for feature in build_column_features(name)]


def _with_level_table(
    feature: Feature, siblings: Sequence[Feature], counts: DataFrame
) -> Feature:
    """Write a lookup table that extends a binary or 'infrequent' feature beyond the top levels."""
    if feature.kind == BINARY:
        codes = with_ordinal_codes(counts)
        mode = feature.levels[int(feature.fill_value)]
        feature = replace(
            feature, fill_value=float(codes.filter(codes.value == mode).first().code)
        )
    else:
        levels = counts.select("value").fillna(UNKNOWN_LEVEL).distinct()
        infrequent = levels.filter(
            ~levels.value.isin([sibling.levels[0] for sibling in siblings])
        )
        codes = infrequent.selectExpr("value", "1 AS code")
    path = f"{create_scratch_folder(counts.sparkSession, 'levels')}/rows"
    codes.selectExpr("value AS level", "code").write.parquet(path)
    return replace(feature, levels=(), level_table=path)


def encode(df: DataFrame, encoding: Encoding, keep: Sequence[str]) -> DataFrame:
    """Return the `keep` columns and `features`, a null-free array in the order of the encoding.

    Columns that are not in the encoding are ignored, and absent ones are treated as missing.
    """
    builder = FeatureSqlBuilder(cleaned(df))
    features_expr = double_array(map(builder.sql, encoding))
    return builder.rows.selectExpr(*keep, f"{features_expr} AS features")


def unpivot_encoded(encoded: DataFrame, encoding: Encoding) -> DataFrame:
    """Unpivot encoded rows to long format, dropping the indicators that are 0."""
    keep = [name for name in encoded.columns if name != "features"]
    exploded = encoded.selectExpr(
        *keep, "posexplode_outer(features) AS (feature_no, feature_value)"
    )
    kind_expr = string_at((feature.kind for feature in encoding), "feature_no")
    return exploded.filter(
        f"feature_value = 1 OR {kind_expr} != '{INDICATOR}'"
    ).selectExpr(
        *keep,
        "bigint(feature_no) AS feature_no",
        f"{string_at((feature.name for feature in encoding), 'feature_no')} AS feature_name",
        "feature_value",
    )


def impute_with_medians(applications: DataFrame) -> DataFrame:
    """Return the key, the label and all other numeric columns as median-imputed doubles.

    Medians come from the labelled rows. A column that is null in all of them is not imputed.
    """
    df = cleaned(applications)
    columns = get_numeric_columns(applications, NON_FEATURE_COLUMNS)
    medians = exact_medians(df.filter(IS_LABELLED), columns)
    fill_values = {name: median.value for name, median in medians.items()}
    impute_exprs = (
        f"coalesce(double({quoted(name)}), {double_literal(fill_values.get(name))}) AS {quoted(name)}"
        for name in columns
    )
    return df.selectExpr(APPLICANT_KEY, LABEL, *impute_exprs)
