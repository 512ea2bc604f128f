"""Builders for small test tables, files and models. All applicants and requests are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from loanloom.frames import create_small_df
from loanloom.models.encoding import BINARY, INDICATOR, NUMERIC, Feature
from loanloom.models.forest import LEAF, Forest, Tree
from loanloom.models.run import ModelRun
from loanloom.sources.catalog import Table
from loanloom.sources.tables import TableLoader

MONDAY = datetime(2025, 3, 3, 9)


def rows_of(spark: SparkSession, table: Table, *rows: dict) -> DataFrame:
    """Create a DataFrame with the table's schema; columns omitted from a row are null."""
    assert all(set(row) <= set(table.columns) for row in rows)
    return create_small_df(
        spark, [list(map(row.get, table.columns)) for row in rows], table.schema
    )


def make_in_memory_loader(
    spark: SparkSession, **rows_by_table: list[dict]
) -> TableLoader:
    """Return a loader for rows keyed by loan table name; omitted tables are empty."""
    return lambda table: rows_of(spark, table, *rows_by_table.get(table.name, []))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def request(
    request_id: int, payload: dict | str | None, hours: float = 0, **overrides
) -> dict:
    """Build a request record that was sent, and by default received, `hours` after `MONDAY`."""
    sent_at = MONDAY + timedelta(hours=hours)
    payload_text = json.dumps(payload) if isinstance(payload, dict) else payload
    record = {
        "request_id": request_id,
        "sent_at": sent_at,
        "received_at": sent_at,
        "payload": payload_text,
    }
    return record | overrides


def make_stump(
    feature_index: int, threshold: float, left_value: float, right_value: float
) -> Tree:
    """Build a single-split tree whose two leaves have equal cover."""
    return Tree.from_nodes(
        [
            (0, feature_index, threshold, 1, 2, 0.0, 2.0),
            (1, LEAF, 0.0, LEAF, LEAF, left_value, 1.0),
            (2, LEAF, 0.0, LEAF, LEAF, right_value, 1.0),
        ]
    )


def make_toy_run(base_margin: float = -2.0, **run_metadata) -> ModelRun:
    """Build a model run with three decision stumps.

    The margin is the base, +-1 by external score, +-0.5 by bureau credit count, +-0.25 by gender.
    With all inputs missing it is the base margin + 1 - 0.5 - 0.25.
    """
    encoding = [
        Feature("num__amt_credit", NUMERIC, "amt_credit", 1000.0),
        Feature("num__ext_source_2", NUMERIC, "ext_source_2", 0.5),
        Feature("num__bureau_count", NUMERIC, "bureau_count", 1.0),
        Feature("bin__code_gender", BINARY, "code_gender", 0.0, ("F", "M")),
        Feature(
            "cat__occupation_type_Cooks", INDICATOR, "occupation_type", 0.0, ("Cooks",)
        ),
    ]
    trees = (
        make_stump(1, 0.5, 1.0, -1.0),
        make_stump(2, 1.0, -0.5, 0.5),
        make_stump(3, 0.0, -0.25, 0.25),
    )
    return ModelRun(encoding, Forest(base_margin, trees), **run_metadata)


def make_random_tree(
    rng: np.random.Generator, n_features: int, depth: int, split_probability: float
) -> Tree:
    """Build an unbalanced tree with non-contiguous node ids and repeated features along paths."""
    nodes = []

    def build_subtree(
        node: int, remaining_depth: int, cover: float, must_split: bool
    ) -> None:
        if not remaining_depth or not (must_split or rng.random() < split_probability):
            nodes.append((node, LEAF, 0.0, LEAF, LEAF, rng.normal(), cover))
            return
        left = 2 * node + 1
        right = 2 * node + 2
        left_fraction = rng.uniform(0.02, 0.98)
        split = int(rng.integers(n_features)), float(rng.integers(4))
        nodes.append((node, *split, left, right, 0.0, cover))
        build_subtree(left, remaining_depth - 1, cover * left_fraction, must_split)
        build_subtree(right, remaining_depth - 1, cover * (1 - left_fraction), False)

    build_subtree(0, depth, 100.0, True)
    return Tree.from_nodes(nodes)


def traverse_to_leaf(tree: Tree, row: np.ndarray) -> int:
    node = 0
    while tree.feature[node] != LEAF:
        goes_left = row[tree.feature[node]] <= tree.threshold[node]
        node = tree.left[node] if goes_left else tree.right[node]
    return node


def reference_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    pairwise_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(pairwise_diffs).mean() + 1) / 2)


def reference_average_precision(scores: np.ndarray, labels: np.ndarray) -> float:
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )
