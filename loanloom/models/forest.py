"""Array-backed binary decision trees with vectorized batch evaluation.

A batch is passed as `columns`: a features-by-rows array, so each feature's values are contiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np

LEAF = -1


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]` twice as fast as regular indexing. Indices must be in bounds."""
    return values.take(indices, mode="wrap")


@dataclass(frozen=True, eq=False)
class Tree:
    """Parallel arrays with one entry per node, ordered by `node_no`, so the root comes first.

    A row goes left if its value of `feature` is at most `threshold`. `left` and `right` are
    array indices. For a leaf, both they and `feature` are `LEAF`. `cover` is the training weight
    that reached the node.
    """

    node_no: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: list[tuple]) -> Tree:
        """Build a tree from (node_no, feature, threshold, left, right, value, cover) rows.

        In these rows `left` and `right` are node numbers, which need not be consecutive.
        """
        node_no, feature, threshold, left, right, value, cover = map(
            np.array, zip(*sorted(nodes))
        )
        left, right = np.where(
            feature == LEAF, LEAF, np.searchsorted(node_no, [left, right])
        )
        threshold, value, cover = np.array([threshold, value, cover], dtype=float)
        return cls(node_no, feature, threshold, left, right, value, cover)

    def nodes(self) -> Iterator[tuple]:
        """Serialize the tree to the rows that `from_nodes` accepts."""
        left, right = np.where(
            self.is_leaf, LEAF, self.node_no[[self.left, self.right]]
        )
        columns = (
            self.node_no,
            self.feature,
            self.threshold,
            left,
            right,
            self.value,
            self.cover,
        )
        return zip(*(column.tolist() for column in columns))

    @property
    def is_leaf(self) -> np.ndarray:
        return self.feature == LEAF

    @property
    def expected_value(self) -> float:
        """The mean leaf value, weighted by cover."""
        leaf_mask = self.is_leaf
        return float(np.average(self.value[leaf_mask], weights=self.cover[leaf_mask]))

    def leaves_reached(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row.

        Every split is evaluated for all rows, because vectorized byte operations are many times
        faster than traversing the tree row by row.
        """
        index_type = np.min_scalar_type(len(self.node_no)).type
        thresholds = self.threshold.astype(columns.dtype)
        features = self.feature.tolist()
        lefts = self.left.tolist()
        rights = self.right.tolist()

        def find_leaves(node: int) -> np.ndarray:
            if features[node] == LEAF:
                return index_type(node)
            left = find_leaves(lefts[node])
            right = find_leaves(rights[node])
            goes_right = (columns[features[node]] > thresholds[node]).view(np.uint8)
            return left ^ ((left ^ right) * goes_right)

        return np.broadcast_to(find_leaves(0), columns.shape[1])

    def values_reached(self, columns: np.ndarray) -> np.ndarray:
        return take_unchecked(self.value, self.leaves_reached(columns))


@dataclass(frozen=True, eq=False)
class Forest:
    """A tree ensemble whose leaf values, added to `base_margin`, give the log-odds of default."""

    base_margin: float
    trees: tuple[Tree, ...]

    @classmethod
    def from_nodes(cls, base_margin: float, nodes: Iterable[Sequence]) -> Forest:
        """Build a forest from the rows returned by `nodes()`, in any order."""
        by_tree = groupby(sorted(nodes), key=lambda node: node[0])
        trees = (Tree.from_nodes([node[1:] for node in rows]) for _, rows in by_tree)
        return cls(base_margin, tuple(trees))

    @property
    def used_features(self) -> list[int]:
        """The indices of the features used in any split, in ascending order."""
        return sorted(
            {i for tree in self.trees for i in tree.feature.tolist()} - {LEAF}
        )

    @property
    def bias(self) -> float:
        """The expected margin before conditioning on any feature."""
        return self.base_margin + sum(tree.expected_value for tree in self.trees)

    def thresholds_of(self, feature_no: int) -> np.ndarray:
        """Return a feature's distinct split thresholds in ascending order."""
        per_tree = [tree.threshold[tree.feature == feature_no] for tree in self.trees]
        return np.unique(np.concatenate(per_tree))

    def first_trees(self, n_trees: int) -> Forest:
        return replace(self, trees=self.trees[:n_trees])

    def on_columns(self, feature_to_column: dict[int, int]) -> Forest:
        """Return a copy with each used feature remapped to its column index in a batch."""
        index_map = {**feature_to_column, LEAF: LEAF}
        remapped_trees = [
            replace(
                tree, feature=np.array([index_map[i] for i in tree.feature.tolist()])
            )
            for tree in self.trees
        ]
        return replace(self, trees=tuple(remapped_trees))

    def staged_margins(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative margins after each tree."""
        margins = np.full(columns.shape[1], self.base_margin)
        for tree in self.trees:
            margins = margins + tree.values_reached(columns)
            yield margins

    def margins(self, columns: np.ndarray) -> np.ndarray:
        return add_tree_margins(
            np.full(columns.shape[1], self.base_margin), self.trees, columns
        )

    def nodes(self) -> list[tuple]:
        """Return the node rows of all trees, each prefixed with its `tree_no`."""
        return [
            (i, *node) for i, tree in enumerate(self.trees) for node in tree.nodes()
        ]


def add_tree_margins(
    margins: np.ndarray, trees: tuple[Tree, ...], columns: np.ndarray
) -> np.ndarray:
    """Return `margins` plus each row's leaf values from `trees`."""
    for tree in trees:
        margins = margins + tree.values_reached(columns)
    return margins
