"""Product quantiser for an inverted multi-index (Babenko and Lempitsky, 2012), used in tasks."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 12
ROWS_PER_STEP = 4096


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring.

    Cosine similarities are unchanged.
    """
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class ProductQuantiser:
    """Codebooks for the `front` and `back` halves of unit vectors. A cell is a centroid pair."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> ProductQuantiser:
        """Run k-means on each half of the sample vectors, which must be in random order."""
        subvectors = np.hsplit(l2_normalize(sample), [sample.shape[1] // 2])
        return cls(*(_k_means(points, n_centroids) for points in subvectors))

    @property
    def n_cells(self) -> int:
        return len(self.front) * len(self.back)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        front, back = np.hsplit(l2_normalize(vectors), [self.front.shape[1]])
        return _find_nearest_centroids(front, self.front) * len(
            self.back
        ) + _find_nearest_centroids(back, self.back)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending sum of their two centroids' squared distances to the query.

        Uses the multi-sequence algorithm: both codebooks are sorted by distance and a heap holds
        the frontier of centroid pairs, so cells are evaluated lazily.
        """
        (rows, row_dists), (columns, column_dists) = map(
            _sort_by_distance, self._gaps(query)
        )
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(frontier, (row_dists[i + 1] + column_dists[0], i + 1, 0))
            if j + 1 < len(columns):
                heapq.heappush(frontier, (row_dists[i] + column_dists[j + 1], i, j + 1))

    def nearest_cells(
        self, query: np.ndarray, sizes: list[int], n_entries: int
    ) -> list[int]:
        """Collect the nearest non-empty cells until they cover `n_entries` or none remain."""
        cells = []
        for cell in self.traverse(query):
            if sizes[cell]:
                cells.append(cell)
                n_entries -= sizes[cell]
                if n_entries <= 0:
                    break
        return cells

    def entries_before(
        self, query: np.ndarray, sizes: np.ndarray, cells: list[int]
    ) -> list[int]:
        """Count the entries a traversal scans before reaching each of the given cells."""
        distances = np.add.outer(*self._gaps(query)).ravel()
        return [
            int(sizes[distances <= distances[cell]].sum() - sizes[cell])
            for cell in cells
        ]

    def _gaps(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        front, back = np.hsplit(l2_normalize(query[None]), [self.front.shape[1]])
        return (
            _centroid_distances(front, self.front)[0],
            _centroid_distances(back, self.back)[0],
        )


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(ROWS_PER_STEP, len(points), ROWS_PER_STEP))
    return np.concatenate(
        [_centroid_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _sort_by_distance(distances: np.ndarray) -> tuple[list[int], list[float]]:
    order = np.argsort(distances, kind="stable")
    return order.tolist(), distances[order].tolist()


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm from the first distinct points; empty clusters keep their centroids."""
    first_indices = np.sort(np.unique(points, axis=0, return_index=True)[1])
    centroids = points[first_indices[:n_centroids]]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
