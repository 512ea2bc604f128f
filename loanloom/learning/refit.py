"""Low-cost retraining: keep a model's splits and refit only its leaf values on newer data."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.learning.blocks import Block, BlockCache, as_blocks, partition_count
from loanloom.learning.objective import (
    DEFAULT_PARAMS,
    GRADIENT_STEP,
    BoostingParams,
    loss_derivatives,
)
from loanloom.models.forest import Forest, Tree, take_unchecked
from loanloom.models.run import ModelRun
from loanloom.operators.arrays import as_columns
from loanloom.operators.scoring import ModelInputs, Scenario
from loanloom.operators.split import ClassCounts
from loanloom.sources.catalog import LABEL

# Trees to refit between updates of the cached margins. Each pass adds pending trees on the fly.
TREES_PER_UPDATE = 32


class RefittedLeaf(NamedTuple):
    tree_no: int
    node_no: int
    n_rows: int
    cover: float
    leaf_value: float


def refit_leaves(
    train_df: DataFrame,
    counts: ClassCounts,
    run: ModelRun,
    params: BoostingParams = DEFAULT_PARAMS,
) -> tuple[Forest, list[RefittedLeaf]]:
    """Refit each tree's leaf values on the training data using the boosting objective.

    Rows are routed through all trees once. Each tree then needs one cheap pass over the cached
    leaf indices, because its gradients depend on the refitted values of all earlier trees.
    """
    spark = train_df.sparkSession
    inputs = ModelInputs(train_df)
    bound_forest = inputs.bind(Scenario(run))
    n_partitions = partition_count(counts.n_rows, spark.sparkContext.defaultParallelism)
    encoded_df = inputs.encoded([LABEL]).repartition(n_partitions)
    weight = 1.0 if counts.default_weight is None else counts.default_weight

    trees, leaves, pending_values = [], [], []
    with BlockCache(
        spark, as_blocks(encoded_df, partial(_route_to_leaves, bound_forest))
    ) as cache:
        for tree_no, tree in enumerate(run.forest.trees):
            if len(pending_values) == TREES_PER_UPDATE:
                cache.update(partial(_update_margins, pending_values))
                pending_values = []
            n_nodes = len(tree.node_no)
            aggregate_stats = partial(
                _aggregate_leaf_stats, pending_values, weight, n_nodes
            )
            n_rows, gradient, hessian = cache.total(
                aggregate_stats, np.zeros((3, n_nodes))
            )
            values = params.leaf_value(gradient, hessian)
            pending_values = [*pending_values, values]
            trees.append(
                replace(tree, value=values, cover=_compute_node_covers(tree, hessian))
            )
            columns = (tree.node_no, n_rows.astype(np.int64), hessian, values)
            leaves += [
                RefittedLeaf(tree_no, *leaf)
                for leaf in zip(*(column[tree.is_leaf].tolist() for column in columns))
            ]
    return replace(run.forest, trees=tuple(trees)), leaves


def _route_to_leaves(forest: Forest, batch: pa.RecordBatch) -> Block:
    labels, features = batch.columns
    columns = as_columns(features)
    leaf_indices = np.array([tree.leaves_reached(columns) for tree in forest.trees])
    margins = np.full(len(labels), forest.base_margin)
    return {"labels": labels.to_numpy(), "places": leaf_indices, "margins": margins}


def _update_margins(leaf_values: list[np.ndarray], block: Block) -> Block:
    """Return a new block with the next trees added to the margins and their indices dropped."""
    margins = block["margins"].copy()
    for values, leaf_indices in zip(leaf_values, block["places"]):
        margins += take_unchecked(values, leaf_indices)
    return block | {"margins": margins, "places": block["places"][len(leaf_values) :]}


def _aggregate_leaf_stats(
    recent: list[np.ndarray], weight: float, n_nodes: int, block: Block
) -> np.ndarray:
    """Return per-node row counts and gradient and hessian sums for the tree after `recent`."""
    block = _update_margins(recent, block)
    bin_weights = (None, *loss_derivatives(block["margins"], block["labels"], weight))
    return np.array(
        [np.bincount(block["places"][0], weights, n_nodes) for weights in bin_weights]
    )


def _compute_node_covers(tree: Tree, leaf_covers: np.ndarray) -> np.ndarray:
    """Compute node covers. Empty leaves get a small minimum, as explanations divide by cover."""
    covers = np.maximum(leaf_covers, GRADIENT_STEP)

    def accumulate(node: int) -> float:
        if not tree.is_leaf[node]:
            covers[node] = accumulate(tree.left[node]) + accumulate(tree.right[node])
        return covers[node]

    accumulate(0)
    return covers
