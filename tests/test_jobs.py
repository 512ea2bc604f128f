"""End-to-end tests for training, tuning, model comparison and ML stages, using small forests."""

from dataclasses import replace

import pytest
from loanloom.operators.scoring import score
from loanloom.plans.deployment import ModelExport, retrain_and_deploy
from loanloom.plans.maintenance import truncate_runs
from loanloom.sources.registry import ModelRegistry
from loanloom.sources.tables import make_table_loader
from tests.building import values


def test_truncate_runs_preserves_experiments(spark, data_dir, tmp_path):
    source = ModelRegistry(spark, data_dir)
    target = ModelRegistry(spark, str(tmp_path))
    report_df = truncate_runs(
        make_table_loader(spark, data_dir), source.load_in_groups(), target
    )
    assert [e.experiment for e in target.entries()] == [
        e.experiment for e in source.entries()
    ]
    truncated_run = target.load()
    source_run_id = source.entry().run_id
    assert list(truncated_run.facts["made_from"]) == [source_run_id]
    best_round = report_df.filter(
        (report_df.run_id == source_run_id) & report_df.is_best
    ).first()
    assert len(truncated_run.forest.trees) == best_round.round_no + 1
