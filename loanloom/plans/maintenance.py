"""Truncate, refit and calibrate saved models without adding trees or modifying the originals."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from loanloom.frames import create_small_df
from loanloom.functions.risk import margin_to_probability
from loanloom.functions.sql import double_literal
from loanloom.learning.calibration import Calibration, fit_calibration
from loanloom.learning.objective import DEFAULT_PARAMS, BoostingParams
from loanloom.learning.refit import refit_leaves
from loanloom.learning.replay import replay_early_stopping
from loanloom.models.run import ModelRun
from loanloom.operators.matrix import build_application_features, feature_matrix
from loanloom.operators.scoring import score
from loanloom.operators.split import (
    DEFAULT_SPLIT,
    SplitSettings,
    fit_split,
    build_split_features,
)
from loanloom.sources.catalog import APPLICANT_KEY, APPLICATIONS, LABEL
from loanloom.sources.registry import ModelRegistry
from loanloom.sources.storage import checkpoint_frame
from loanloom.sources.tables import TableLoader


def truncate_runs(
    load_table: TableLoader,
    run_groups: Iterable[Sequence[ModelRun]],
    destination: ModelRegistry,
    patience: int = DEFAULT_PARAMS.patience,
    split: SplitSettings = DEFAULT_SPLIT,
) -> DataFrame:
    """Replay early stopping on current validation data and save runs truncated at their best round.

    Each copy stays in its original's experiment. Copies are created in input order, so if runs are
    passed oldest first, the copy of the current run becomes the new current run.

    Returns each run's validation ROC-AUC per round, up to where training would have stopped.
    """
    val_df = build_split_features(load_table, ["val"], split)
    report_rows = []
    for runs in run_groups:
        truncated_runs = []
        for run, early_stopping in zip(
            runs, replay_early_stopping(val_df, runs, patience)
        ):
            if early_stopping.best_auc is not None:
                forest = run.forest.first_trees(early_stopping.trees_to_keep)
                metadata = {"val": {"roc_auc": early_stopping.best_auc}}
                truncated_runs.append(run.successor(forest, run.experiment, metadata))
                report_rows += [
                    (
                        run.run_id,
                        tree_idx,
                        auc,
                        tree_idx + 1 == early_stopping.trees_to_keep,
                    )
                    for tree_idx, auc in enumerate(early_stopping.history)
                ]
        destination.save(*truncated_runs)
    schema = "run_id string, round_no int, val_auc double, is_best boolean"
    return create_small_df(destination.spark, report_rows, schema)


def refit_run(
    load_table: TableLoader,
    run: ModelRun,
    destination: ModelRegistry,
    params: BoostingParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Refit a run's leaf values on current training data, save a new run, and return its leaves."""
    split = fit_split(load_table(APPLICATIONS), SplitSettings.of_run(run))
    counts = split.sizes["train"]
    forest, leaves = refit_leaves(
        split.rows_of(feature_matrix(load_table), "train"), counts, run, params
    )
    metadata = {"rows": {"train": counts.n_rows}}
    destination.save(run.successor(forest, destination.experiment, metadata))
    schema = (
        "tree_no bigint, node_no bigint, n_rows bigint, cover double, leaf_value double"
    )
    return create_small_df(destination.spark, leaves, schema)


def calibrate_run(load_table: TableLoader, run: ModelRun) -> DataFrame:
    """Score every application and apply Platt scaling fitted on the validation split.

    Class weights inflate a model's probabilities; calibrated ones can be read as default rates.
    If calibration cannot be fitted, the slope, intercept and calibrated probabilities are null.
    """
    scored_df = score(
        build_application_features(load_table), run, [APPLICANT_KEY, LABEL]
    )
    scores = checkpoint_frame(
        scored_df.select(APPLICANT_KEY, LABEL, "margin", "default_probability")
    )
    val_df = fit_split(scores, SplitSettings.of_run(run)).rows_of(scores, "val")
    calibration = fit_calibration(
        checkpoint_frame(val_df.select(LABEL, "margin"))
    ) or Calibration(None, None)
    calibrated_df = scores.withColumn(
        "calibrated_probability", margin_to_probability(calibration.sql("margin"))
    )
    return calibrated_df.selectExpr(
        APPLICANT_KEY,
        "default_probability",
        "calibrated_probability",
        f"{double_literal(calibration.slope)} AS slope",
        f"{double_literal(calibration.intercept)} AS intercept",
    )
