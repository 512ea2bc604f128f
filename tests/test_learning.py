"""Tests for boosting, hyperparameter search, leaf refits and calibration on synthetic data."""

import os
from contextlib import suppress
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from loanloom.frames import create_small_df
from loanloom.learning.calibration import fit_calibration

N_FEATURES = 6


def compute_gradients_and_hessians(margins, labels):
    weights = np.where(labels == 1, (labels == 0).sum() / labels.sum(), 1)
    probability = 1 / (1 + np.exp(-margins))
    return weights * (probability - labels), weights * probability * (1 - probability)


def optimal_leaf_value(gradients, hessians, params):
    soft_thresholded_sum = np.sign(gradients.sum()) * max(
        abs(gradients.sum()) - params.reg_alpha, 0
    )
    return -soft_thresholded_sum / (hessians.sum() + params.reg_lambda)


def greedy_tree_outputs(features, gradients, hessians, depth, params):
    """Return per-row outputs of a reference tree built by exhaustive split search at each node."""

    def node_score(mask):
        leaf_value = optimal_leaf_value(gradients[mask], hessians[mask], params)
        return leaf_value**2 * (hessians[mask].sum() + params.reg_lambda)

    candidate_splits = (
        [
            column <= threshold
            for column in features.T
            for threshold in np.unique(column)
        ]
        if depth
        else []
    )
    valid_splits = [
        left_mask
        for left_mask in candidate_splits
        if min(hessians[left_mask].sum(), hessians[~left_mask].sum())
        >= params.min_child_weight
        and node_score(left_mask) + node_score(~left_mask) - node_score(slice(None))
        > 1e-6
    ]
    outputs = np.full(
        len(features),
        params.learning_rate * optimal_leaf_value(gradients, hessians, params),
    )
    if valid_splits:
        left_mask = max(
            valid_splits, key=lambda mask: node_score(mask) + node_score(~mask)
        )
        for mask in (left_mask, ~left_mask):
            child_data = features[mask], gradients[mask], hessians[mask]
            outputs[mask] = greedy_tree_outputs(*child_data, depth - 1, params)
    return outputs


def get_temp_file_sizes(spark):
    """Return the size of each of the session's shuffle and checkpoint files."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    sizes = {}
    for root_dir in (
        *disk_manager.localDirsString(),
        spark.conf.get("spark.checkpoint.dir"),
    ):
        for dirpath, _, filenames in os.walk(root_dir):
            for filename in filenames:
                with suppress(FileNotFoundError):
                    sizes[dirpath, filename] = os.path.getsize(
                        os.path.join(dirpath, filename)
                    )
    return sizes


def fit_calibration_from_margins(spark, repaid, defaulted):
    rows = [(margin, 0) for margin in repaid] + [(margin, 1) for margin in defaulted]
    return fit_calibration(create_small_df(spark, rows, "margin double, target int"))


def test_calibration_matches_observed_default_rates_at_two_margins(spark):
    calibration = fit_calibration_from_margins(
        spark, [100.0] * 99 + [102.0], [100.0] + [102.0] * 3
    )
    log_odds = [
        calibration.slope * margin + calibration.intercept for margin in (100, 102)
    ]
    assert log_odds == pytest.approx(np.log([1 / 99, 3]))


@pytest.mark.parametrize(
    ("repaid", "defaulted"),
    [([], []), ([1, 2], []), ([1], [1]), ([1, 2], [2, 3]), ([3], [1])],
)
def test_calibration_requires_overlapping_classes(spark, repaid, defaulted):
    assert fit_calibration_from_margins(spark, repaid, defaulted) is None
