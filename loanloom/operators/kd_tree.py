"""A balanced k-d tree with vectorised queries over arrays of points.

Nodes are numbered as in a heap: 1 is the root, and node `n` has the children `2n` and `2n + 1`.
"""

from __future__ import annotations

import math

import numpy as np

_QUERIES_PER_CHUNK = 2048


class KdTree:
    """A median-split k-d tree. IDs break ties, so duplicate coordinates cannot unbalance it."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, n_leaves: int):
        self.depth = math.ceil(math.log2(max(n_leaves, 1)))
        self.n_leaves = 2**self.depth
        self.n_dimensions = points.shape[1]
        self._points = points
        self._axis = np.zeros(self.n_leaves, dtype=np.intp)
        self._cut = np.zeros(self.n_leaves)
        self._cut_id = np.zeros(self.n_leaves, dtype=ids.dtype)
        # Pad with repeated points so that all nodes at a level have the same size.
        leaf_size = math.ceil(len(points) / self.n_leaves)
        members = np.resize(np.arange(len(points)), leaf_size * self.n_leaves)
        for level in range(self.depth):
            nodes = np.arange(2**level, 2 ** (level + 1))
            members = members.reshape(len(nodes), -1)
            axis = np.argmax(
                [np.ptp(values[members], axis=1) for values in points.T], axis=0
            )
            order = np.lexsort((ids[members], points[members, axis[:, None]]))
            members = np.take_along_axis(members, order, axis=1)
            median_idx = members[:, members.shape[1] // 2 - 1]
            self._axis[nodes], self._cut_id[nodes] = axis, ids[median_idx]
            self._cut[nodes] = points[median_idx, axis]
        self._members = members.reshape(self.n_leaves, -1)
        self.set_boxes(
            points[self._members].min(axis=1), points[self._members].max(axis=1)
        )

    def set_boxes(self, lows: np.ndarray, highs: np.ndarray) -> None:
        """Set the leaf bounding boxes and propagate them up to the root."""
        self._low, self._high = np.concatenate([lows, lows]), np.concatenate(
            [highs, highs]
        )
        for level in reversed(range(self.depth)):
            nodes = np.arange(2**level, 2 ** (level + 1))
            self._low[nodes] = np.minimum(
                self._low[2 * nodes], self._low[2 * nodes + 1]
            )
            self._high[nodes] = np.maximum(
                self._high[2 * nodes], self._high[2 * nodes + 1]
            )

    def leaf_of(self, points: np.ndarray, ids: np.ndarray | int) -> np.ndarray:
        """Return the zero-based index of the leaf that contains each point."""
        rows = np.arange(len(points))
        node = np.ones(len(points), dtype=np.intp)
        for _ in range(self.depth):
            value = points[rows, self._axis[node]]
            split = self._cut[node]
            node = 2 * node + (
                (value > split) | ((value == split) & (ids > self._cut_id[node]))
            )
        return node - self.n_leaves

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, leaf) index pairs whose leaf box is within the radius, in point order."""
        rows = np.arange(len(points))
        node = np.ones(len(points), dtype=np.intp)
        for _ in range(self.depth):
            rows = rows.repeat(2)
            node = (2 * node[:, None] + (0, 1)).ravel()
            queries = points.take(rows, axis=0)
            closest = np.clip(
                queries, self._low.take(node, axis=0), self._high.take(node, axis=0)
            )
            in_radius = _squared_norms(queries - closest) <= squared_radii[rows] * (
                1 + 1e-9
            )
            rows, node = rows[in_radius], node[in_radius]
        return rows, node - self.n_leaves

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest neighbour in the tree."""
        chunks = np.array_split(points, len(points) // _QUERIES_PER_CHUNK + 1)
        indices, sq_dists = zip(*map(self._nearest_of_chunk, chunks))
        return np.concatenate(indices), np.concatenate(sq_dists)

    def _nearest_of_chunk(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, squared_radii = self._nearest_in_leaves(points, self.leaf_of(points, 0))
        rows, leaves = self.leaves_within(points, squared_radii)
        indices, sq_dists = self._nearest_in_leaves(points[rows], leaves)
        best = np.lexsort((indices, sq_dists, rows))[
            np.searchsorted(rows, np.arange(len(points)))
        ]
        return indices[best], sq_dists[best]

    def _nearest_in_leaves(
        self, points: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        members = self._members[leaves]
        sq_dists = _squared_norms(self._points.take(members, axis=0) - points[:, None])
        best = np.arange(len(points)), sq_dists.argmin(axis=1)
        return members[best], sq_dists[best]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...k,...k->...", vectors, vectors)
