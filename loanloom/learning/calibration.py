"""Platt scaling: a linear transform in log-odds that calibrates margins to observed default rates."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from loanloom.functions.sql import double_literal
from loanloom.sources.catalog import LABEL

MAX_NEWTON_ITERATIONS = 100
_TOLERANCE = 1e-9


class Calibration(NamedTuple):
    slope: float
    intercept: float

    def sql(self, margin: str) -> str:
        """Return an SQL expression for the calibrated log-odds of `margin`."""
        return f"{double_literal(self.slope)} * {margin} + {double_literal(self.intercept)}"


def fit_calibration(scored_df: DataFrame) -> Calibration | None:
    """Fit a maximum-likelihood calibration to labelled rows with a `margin` using Newton's method.

    Each iteration runs one aggregation. Return None unless the classes overlap (each has a margin
    above some margin of the other), since there is no finite maximum otherwise.
    """
    min_exprs, max_exprs = (
        [f"{agg_func}(margin) FILTER (WHERE {LABEL} = {label})" for label in (0, 1)]
        for agg_func in ("min", "max")
    )
    classes_overlap, mean, stddev, default_rate = scored_df.selectExpr(
        f"{min_exprs[0]} < {max_exprs[1]} AND {min_exprs[1]} < {max_exprs[0]}",
        "avg(margin)",
        "stddev_pop(margin)",
        f"avg({LABEL})",
    ).first()
    if not classes_overlap:
        return None
    standardised_expr = (
        f"(margin - {double_literal(mean)}) / {double_literal(stddev)} AS x"
    )
    standardised_df = scored_df.selectExpr(standardised_expr, f"{LABEL} AS y")
    slope, intercept = _maximise_likelihood(
        standardised_df, np.array([0.0, math.log(default_rate / (1 - default_rate))])
    )
    return Calibration(float(slope / stddev), float(intercept - slope * mean / stddev))


def _maximise_likelihood(df: DataFrame, initial_params: np.ndarray) -> np.ndarray:
    best_params = initial_params
    best_loss = math.inf
    step = np.zeros(2)
    for _ in range(MAX_NEWTON_ITERATIONS):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            df, Calibration(*(best_params + step))
        )
        if loss > best_loss * (1 + 1e-12):
            step = step / 2
        else:
            best_params = best_params + step
            best_loss = loss
            step = -np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < _TOLERANCE * (1 + np.abs(best_params).max()):
            return best_params + step
    raise ArithmeticError(
        f"calibration did not converge in {MAX_NEWTON_ITERATIONS} passes"
    )


def _compute_loss_and_derivatives(
    df: DataFrame, calibration: Calibration
) -> tuple[float, np.ndarray, np.ndarray]:
    predictions_df = df.selectExpr("*", f"{calibration.sql('x')} AS z").selectExpr(
        "*", "1 / (1 + exp(-z)) AS p"
    )
    loss, grad_slope, grad_intercept, hess_slope, hess_cross, hess_intercept = (
        predictions_df.selectExpr(
            "sum(greatest(z, 0) + log1p(exp(-abs(z))) - y * z)",
            "sum((p - y) * x)",
            "sum(p - y)",
            "sum(p * (1 - p) * x * x)",
            "sum(p * (1 - p) * x)",
            "sum(p * (1 - p))",
        ).first()
    )
    return (
        loss,
        np.array([grad_slope, grad_intercept]),
        np.array([[hess_slope, hess_cross], [hess_cross, hess_intercept]]),
    )
