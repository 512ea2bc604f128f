"""Reference checks for tree evaluation and Shapley values, and model and table persistence tests."""

import math
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from loanloom.models.forest import LEAF, Forest, Tree
from loanloom.models.run import ModelRun
from loanloom.operators.scoring import score
from loanloom.sources.catalog import MODEL_RUNS
from loanloom.sources.registry import ModelRegistry, NoModelError
from tests.building import traverse_to_leaf, make_random_tree, make_toy_run, values

N_FEATURES = 5


def coalition_value(tree, row, coalition, node=0):
    if tree.feature[node] == LEAF:
        return tree.value[node]
    children = tree.left[node], tree.right[node]
    if tree.feature[node] in coalition:
        goes_right = bool(row[tree.feature[node]] > tree.threshold[node])
        return coalition_value(tree, row, coalition, children[goes_right])
    return (
        sum(tree.cover[c] * coalition_value(tree, row, coalition, c) for c in children)
        / tree.cover[node]
    )


def shapley_value(forest, row, feature_index):
    other_features = [
        feature for feature in range(N_FEATURES) if feature != feature_index
    ]
    return sum(
        (
            coalition_value(tree, row, {*coalition, feature_index})
            - coalition_value(tree, row, coalition)
        )
        / (N_FEATURES * math.comb(N_FEATURES - 1, size))
        for tree in forest.trees
        for size in range(N_FEATURES)
        for coalition in combinations(other_features, size)
    )


@pytest.mark.parametrize("depth", [0, 3, 9])
def test_leaf_assignment_matches_reference_traversal(depth):
    rng = np.random.default_rng(depth)
    tree = make_random_tree(rng, 30, depth, 1)
    rows = rng.integers(0, 5, (200, 30)).astype(float)
    assert tree.leaves_reached(rows.T).tolist() == [
        traverse_to_leaf(tree, row) for row in rows
    ]


def test_saved_run_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    rng = np.random.default_rng(0)
    forest = Forest(
        0.1, tuple(make_random_tree(rng, 5, depth, 0.7) for depth in range(12))
    )
    run = ModelRun(
        make_toy_run().encoding,
        forest,
        "0012",
        facts={"test": {"gini": 0.5, "auc": None}},
    )
    registry = ModelRegistry(spark, str(tmp_path))
    registry.save(run)
    loaded = registry.load()
    assert loaded.forest.nodes() == forest.nodes()
    assert vars(loaded) | {"forest": forest} == vars(run)
    with pytest.raises(ValueError, match="never replaced"):
        registry.save(run)


def test_registry_defaults_to_latest_completed_run_in_experiment(
    spark, tmp_path, monkeypatch
):
    registry = ModelRegistry(spark, str(tmp_path))
    original_write = ModelRegistry._write
    registry.save(
        make_toy_run(run_id="z", started_at=datetime(2025, 1, 1)),
        make_toy_run(run_id="b", started_at=datetime(2025, 2, 1)),
        make_toy_run(run_id="a", started_at=datetime(2025, 2, 1)),
        make_toy_run(run_id="other", experiment="sandbox"),
    )

    def interrupt_final_write(self, table, rows):
        if table == MODEL_RUNS:
            raise KeyboardInterrupt
        original_write(self, table, rows)

    monkeypatch.setattr(ModelRegistry, "_write", interrupt_final_write)
    with pytest.raises(KeyboardInterrupt):
        registry.save(make_toy_run(run_id="stopped"))
    assert registry.entry().run_id == "b"
    assert registry.entry("other").experiment == "sandbox"
    with pytest.raises(NoModelError):
        registry.load("stopped")
