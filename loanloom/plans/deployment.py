"""Champion/challenger retraining and standalone export of the winning model for scoring."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loanloom.models.run import ModelRun
from loanloom.operators.matrix import build_application_features, filter_labelled
from loanloom.operators.split import FittedSplit
from loanloom.plans.training import (
    DEFAULT_TRAINING,
    TrainingSettings,
    fit_on_matrix,
    held_out_metrics,
)
from loanloom.sources.registry import ModelRegistry, NoModelError
from loanloom.sources.storage import list_child_names
from loanloom.sources.tables import TableLoader, scratch_table

REJECTED_SUFFIX = "_refused"


class ModelExport(NamedTuple):
    """A folder of versioned registries with one run each. The latest complete version is active.

    Versions are never overwritten, so an interrupted publish leaves either the old or the new
    export active.
    """

    spark: SparkSession
    folder: str

    def publish(self, run: ModelRun) -> None:
        self._registry(max(self._numbers(), default=0) + 1).save(run)

    def load(self) -> ModelRun:
        for version in sorted(self._numbers(), reverse=True):
            registry = self._registry(version)
            if entries := registry.entries():
                return registry.load_all(entries)[0]
        raise NoModelError(f"nothing has been exported to {self.folder}")

    def _numbers(self) -> list[int]:
        return [
            int(name)
            for name in list_child_names(self.spark, self.folder)
            if name.isdigit()
        ]

    def _registry(self, version: int) -> ModelRegistry:
        return ModelRegistry(self.spark, f"{self.folder}/{version:06d}")


class ChallengerResult(NamedTuple):
    """The compared runs, their ROC-AUC on the test rows of `split`, and the promotion decision.

    `features` holds the materialized features of all applications, labelled or not, for scoring.
    """

    incumbent: ModelRun
    candidate: ModelRun
    incumbent_auc: float | None
    candidate_auc: float | None
    promoted: bool
    split: FittedSplit
    features: DataFrame


def retrain_and_deploy(
    load_table: TableLoader,
    registry: ModelRegistry,
    export: ModelExport,
    settings: TrainingSettings = DEFAULT_TRAINING,
    destination: ModelRegistry | None = None,
) -> ChallengerResult:
    """Train a candidate, promote it if test ROC-AUC does not regress, and export the winning run.

    The candidate is saved with the promotion decision; pass `destination` if `registry` is
    read-only. A rejected candidate goes to a separate experiment, so it never becomes the
    current run.
    """
    incumbent = registry.load()
    features = scratch_table(build_application_features(load_table), "matrix")
    candidate, design, _ = fit_on_matrix(filter_labelled(features), settings)
    incumbent_auc, candidate_auc = (
        metrics.get("test", {}).get("roc_auc")
        for metrics in (held_out_metrics(design, incumbent), candidate.facts)
    )
    promoted = (
        None not in (incumbent_auc, candidate_auc) and candidate_auc >= incumbent_auc
    )
    decision = {
        "incumbent_auc": incumbent_auc,
        "candidate_auc": candidate_auc,
        "promoted": promoted,
    }
    candidate = replace(
        candidate,
        experiment=registry.experiment + ("" if promoted else REJECTED_SUFFIX),
        started_at=max(
            candidate.started_at, incumbent.started_at + timedelta(microseconds=1)
        ),
        facts={
            **candidate.facts,
            "gate": decision,
            "compared_with": {incumbent.run_id: None},
        },
    )
    (destination or registry).save(candidate)
    export.publish(candidate if promoted else incumbent)
    return ChallengerResult(
        incumbent,
        candidate,
        incumbent_auc,
        candidate_auc,
        promoted,
        design.split,
        features,
    )
