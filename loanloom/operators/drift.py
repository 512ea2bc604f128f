"""Monitoring of scoring requests for out-of-range values and weekly drift.

`requests_df` must contain validated requests with one row per `request_id`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.frames import aggregate, unpivot_table
from loanloom.functions.missing import replace_sentinel
from loanloom.functions.sql import double_array, double_literal, string_at
from loanloom.operators.joins import lookup_join
from loanloom.operators.ordering import with_running_totals
from loanloom.operators.preprocessing import cleaned
from loanloom.operators.quantiles import cut_points
from loanloom.sources.requests import NUMERIC_FIELDS, TEXT_FIELDS
from loanloom.sources.storage import checkpoint_frame

N_VALUE_BINS = 10
# Lower bound on a bin's share, to avoid log(0) in the population stability index.
MIN_BIN_SHARE = 0.0001

WEEK_START = "date_sub(date(sent_at), weekday(sent_at)) AS week_start"

_MISSING_BIN = N_VALUE_BINS
_BIN_SHARES = double_array(f"avg(int(bin = {i}))" for i in range(N_VALUE_BINS + 1))


def _select_request_fields(requests_df: DataFrame, passthrough_expr: str) -> DataFrame:
    return replace_sentinel(requests_df.selectExpr(passthrough_expr, "fields.*"))


def find_out_of_range_values(
    requests_df: DataFrame, labelled_df: DataFrame
) -> DataFrame:
    """Find request fields that are outside the labelled data's range or hold an unseen level."""

    def unpivot_fields(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        long_df = unpivot_table(
            df.selectExpr(*id_columns, *NUMERIC_FIELDS, *TEXT_FIELDS), id_columns
        )
        non_null_df = long_df.filter("num_value IS NOT NULL OR text_value IS NOT NULL")
        return non_null_df.selectExpr("*", "coalesce(text_value, '') AS level")

    join_keys = ["column_name", "level"]
    baseline_df = aggregate(
        unpivot_fields(cleaned(labelled_df), []),
        join_keys,
        {"lowest": "min(num_value)", "highest": "max(num_value)", "n_rows": "count(*)"},
    )
    finding_expr = """CASE
        WHEN num_value < lowest THEN 'below'
        WHEN num_value > highest THEN 'above'
        WHEN text_value IS NOT NULL AND n_rows IS NULL THEN 'unseen'
    END"""
    joined_df = lookup_join(
        unpivot_fields(
            _select_request_fields(requests_df, "request_id"), ["request_id"]
        ),
        baseline_df,
        join_keys,
    )
    return joined_df.selectExpr(
        "request_id",
        "column_name AS field_name",
        f"{finding_expr} AS finding",
        "num_value AS number_value",
        "text_value",
    ).filter("finding IS NOT NULL")


def compute_input_drift(requests_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Compute each numeric field's weekly population stability index (PSI) against labelled data.

    The bins are the deciles of the labelled data, plus one bin for missing values.
    """
    baseline_df = cleaned(labelled_df)
    deciles = cut_points(baseline_df, NUMERIC_FIELDS, N_VALUE_BINS)

    def build_bin_expr(name: str) -> str:
        comparisons = [
            f"int({name} > {double_literal(cut)})" for cut in deciles.get(name, ())
        ]
        return f"if({name} IS NULL, {_MISSING_BIN}, {' + '.join(comparisons) or 0})"

    bin_exprs = ", ".join(map(build_bin_expr, NUMERIC_FIELDS))
    explode_expr = f"posexplode_outer(array({bin_exprs})) AS (field_no, bin)"
    expected_df = aggregate(
        baseline_df.selectExpr(explode_expr), ["field_no"], {"expected": _BIN_SHARES}
    )
    weekly_df = aggregate(
        _select_request_fields(requests_df, WEEK_START).selectExpr(
            "week_start", explode_expr
        ),
        ["week_start", "field_no"],
        {"n_requests": "count(*)", "actual": _BIN_SHARES},
    )
    actual, expected = (
        f"greatest({share}, {double_literal(MIN_BIN_SHARE)})" for share in ("a", "e")
    )
    psi_terms = f"zip_with(actual, expected, (a, e) -> ({actual} - {expected}) * ln({actual} / {expected}))"
    return weekly_df.join(expected_df, "field_no", "left").selectExpr(
        "week_start",
        f"{string_at(NUMERIC_FIELDS, 'field_no')} AS field_name",
        "n_requests",
        f"actual[{_MISSING_BIN}] AS missing_share",
        f"aggregate({psi_terms}, 0D, (total, term) -> total + term) AS psi",
    )


def compute_score_drift(scored_df: DataFrame) -> DataFrame:
    """Compute weekly score statistics and the Kolmogorov-Smirnov distance to the first week.

    Two empirical CDFs differ most at or just before a step in either one. Each week is therefore
    compared with the first only at its own scores, which avoids replicating the baseline per week.
    """
    score_counts_df = checkpoint_frame(
        aggregate(
            scored_df.selectExpr(
                WEEK_START, "default_probability AS probability", "risk_band"
            ),
            ["week_start", "probability"],
            {"n": "count(*)", "n_high": "count_if(risk_band = 'HIGH')"},
        )
    )
    first_day = score_counts_df.selectExpr(
        "coalesce(unix_date(min(week_start)), 0)"
    ).first()[0]
    baseline_df = aggregate(
        score_counts_df,
        ["probability"],
        {"base": f"sum(if(unix_date(week_start) = {first_day}, n, 0))"},
    )
    cumulative_df = with_running_totals(
        score_counts_df, ["week_start"], "probability", ["n"]
    ).join(with_running_totals(baseline_df, [], "probability", ["base"]), "probability")
    lower_median = "min(probability) FILTER (WHERE 2 * n_through >= n_total)"
    upper_median = "min(probability) FILTER (WHERE 2 * n_through > n_total)"
    return aggregate(
        cumulative_df,
        ["week_start"],
        {
            "n_requests": "sum(n)",
            "mean_probability": "sum(n * probability) / sum(n)",
            "median_probability": f"({lower_median} + {upper_median}) / 2",
            "high_share": "sum(n_high) / sum(n)",
            "ks_distance": """max(greatest(
                abs(n_through / n_total - base_through / base_total),
                abs((n_through - n) / n_total - (base_through - base) / base_total)))""",
        },
    )
