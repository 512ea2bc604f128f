"""Per-column decision stumps: interpretable baselines for the boosted model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.frames import aggregate, unpivot_numeric_columns
from loanloom.functions.sql import double_literal, string_at
from loanloom.learning.objective import DEFAULT_PARAMS, MIN_GAIN, BoostingParams
from loanloom.operators.ordering import with_running_totals
from loanloom.sources.catalog import LABEL

_TIE_TOLERANCE = 1e-9


def fit_decision_stumps(
    df: DataFrame, columns: Sequence[str], params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Fit a depth-1 tree, as in the first boosting round, on each numeric column.

    Columns must have no missing values. Every distinct value is a candidate threshold, and ties
    resolve to the lowest. Columns with no split above the minimum gain are omitted.
    """
    counts = {"n_rows": "count(*)", "n_defaults": f"count_if({LABEL} = 1)"}
    unpivoted_df = unpivot_numeric_columns(df, columns, [LABEL]).filter(
        "value IS NOT NULL"
    )
    counts_df = aggregate(unpivoted_df, ["column_no", "value"], counts)
    cumulative_df = with_running_totals(
        counts_df, ["column_no"], "value", list(counts)
    ).selectExpr(
        "*", "try_divide(n_rows_total - n_defaults_total, n_defaults_total) AS weight"
    )
    parent = _SplitObjective("n_rows_total", "n_defaults_total", params)
    left = _SplitObjective("n_rows_through", "n_defaults_through", params)
    right = _SplitObjective(
        "n_rows_total - n_rows_through", "n_defaults_total - n_defaults_through", params
    )
    is_valid = f"weight > 0 AND least({left.hessian}, {right.hessian}) >= {params.min_child_weight}"
    candidates_df = cumulative_df.filter(is_valid).selectExpr(
        f"{string_at(columns, 'column_no')} AS column_name",
        "value AS threshold",
        f"{left.score} + {right.score} - {parent.score} AS gain",
        "n_rows_through AS n_left",
        f"{left.value} AS left_value",
        f"{right.value} AS right_value",
    )
    splits_df = candidates_df.filter(f"gain > {double_literal(MIN_GAIN)}")
    best_gains_df = aggregate(splits_df, ["column_name"], {"best_gain": "max(gain)"})
    best_df = splits_df.join(
        F.broadcast(best_gains_df.limit(len(columns))), "column_name"
    ).filter(f"gain >= best_gain * (1 - {double_literal(_TIE_TOLERANCE)})")
    tie_break_aggs = {
        name: f"min_by({name}, threshold)" for name in candidates_df.columns[1:]
    }
    return aggregate(best_df, ["column_name"], tie_break_aggs)


class _SplitObjective:
    """SQL expressions for the boosting objective, assuming an initial probability of 0.5."""

    def __init__(self, n_rows: str, n_defaults: str, params: BoostingParams):
        repaid = f"(({n_rows}) - ({n_defaults}))"
        defaulted = f"weight * ({n_defaults})"
        gradient = f"({repaid} - {defaulted}) / 2"
        self.hessian = f"({repaid} + {defaulted}) / 4"
        thresholded_gradient = (
            f"greatest(abs({gradient}) - {double_literal(params.reg_alpha)}, 0)"
        )
        regularized_hessian = f"({self.hessian} + {double_literal(params.reg_lambda)})"
        self.score = (
            f"try_divide(pow({thresholded_gradient}, 2), {regularized_hessian})"
        )
        step = f"try_divide(sign({gradient}) * {thresholded_gradient}, {regularized_hessian})"
        self.value = f"0 - {double_literal(params.learning_rate)} * {step}"
