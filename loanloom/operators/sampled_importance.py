"""Approximate global feature importance by adaptive sampling to a given error tolerance."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from loanloom.frames import create_small_df
from loanloom.models.forest import LEAF, Forest, Tree
from loanloom.models.run import ModelRun
from loanloom.operators.explanations import attribution_moments, ranked_by_importance
from loanloom.operators.matrix import build_application_features
from loanloom.sources.catalog import APPLICANT_KEY, APPLICATIONS
from loanloom.sources.tables import TableLoader

_HASH_RANGE = 2**40
_SAMPLE_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class Tolerance:
    """Error tolerance for feature importance estimates.

    Each estimate may be off by `relative` times its true value plus `of_greatest` times the largest
    importance. The bound holds for all features at once with probability at least `1 - risk`.
    """

    relative: float = 0.05
    of_greatest: float = 0.005
    risk: float = 0.001
    first_sample: int = 50_000

    def is_met(self, estimates: np.ndarray, errors: np.ndarray) -> bool:
        lower_bounds = np.maximum(estimates - errors, 0)
        return bool(
            (
                errors
                <= self.relative * lower_bounds + self.of_greatest * lower_bounds.max()
            ).all()
        )


DEFAULT_TOLERANCE = Tolerance()


def estimate_feature_importance(
    book: TableLoader, run: ModelRun, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Rank features by their estimated mean absolute SHAP value over all applications.

    Every table is sampled by the same hash of the applicant key, so the aggregations shrink with
    the sample. The sample grows until the confidence bounds meet the tolerance or it covers the
    full dataset.
    """
    applications = book(APPLICATIONS)
    n_applications = applications.count()
    used_features = run.forest.used_features
    share = tolerance.first_sample / max(n_applications, 1)
    alpha = tolerance.risk / 2
    while True:
        features = build_application_features(
            _sampled(book, share) if share < 1 else book
        )
        moments = (
            attribution_moments(features, run, used_features)
            .toArrow()
            .sort_by("feature_no")
        )
        n_rows, means, variances = (
            moments[name].to_numpy() for name in ("n_rows", "mean_abs_shap", "variance")
        )
        if share >= 1 or not used_features:
            break
        if len(means):
            errors = _compute_bernstein_bounds(
                n_rows,
                variances,
                _compute_attribution_bounds(run.forest),
                alpha / len(used_features),
            )
            if tolerance.is_met(means, errors):
                break
        share = share * _SAMPLE_GROWTH_FACTOR
        alpha = alpha / 2

    estimates = dict(zip(used_features, means.tolist()))
    rows = [
        (idx, name, estimates.get(idx, 0.0))
        for idx, name in enumerate(run.feature_names)
    ]
    schema = "feature_no bigint, feature_name string, mean_abs_shap double"
    return ranked_by_importance(
        create_small_df(applications.sparkSession, rows, schema), len(rows)
    )


def _sampled(book: TableLoader, share: float) -> TableLoader:
    sample_filter = f"pmod(xxhash64({APPLICANT_KEY}), {_HASH_RANGE}) < {math.ceil(share * _HASH_RANGE)}"
    return lambda table: book(table).filter(sample_filter)


def _compute_attribution_bounds(forest: Forest) -> np.ndarray:
    """Return an upper bound on the absolute SHAP value of each used feature.

    Conditioning on a feature can change a tree's expected value by at most the largest range of
    leaf values under any split on that feature.
    """
    bounds = Counter()
    for tree in forest.trees:
        max_ranges = Counter()
        _compute_leaf_value_range(tree, 0, max_ranges)
        bounds.update(max_ranges)
    return np.array([bounds[feature_idx] for feature_idx in forest.used_features])


def _compute_leaf_value_range(
    tree: Tree, node: int, max_ranges: Counter
) -> tuple[float, float]:
    if tree.feature[node] == LEAF:
        return tree.value[node], tree.value[node]
    lows, highs = zip(
        *(
            _compute_leaf_value_range(tree, children[node], max_ranges)
            for children in (tree.left, tree.right)
        )
    )
    max_ranges[tree.feature[node]] = max(
        max_ranges[tree.feature[node]], max(highs) - min(lows)
    )
    return min(lows), max(highs)


def _compute_bernstein_bounds(
    n_rows: np.ndarray, variances: np.ndarray, value_ranges: np.ndarray, alpha: float
) -> np.ndarray:
    """Compute the two-sided empirical Bernstein bound of Maurer and Pontil (2009)."""
    log_term = math.log(4 / alpha)
    range_term = 7 * value_ranges * log_term / (3 * np.maximum(n_rows - 1, 1))
    return np.sqrt(2 * variances * log_term / n_rows) + range_term
