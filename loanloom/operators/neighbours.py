"""An exact nearest-neighbour join for low-dimensional points.

The candidates of each side are partitioned into cells of similar size by a k-d tree built on a
sample. A point's distance to the nearest sampled candidate bounds its search, so it is sent only
to the cells within that distance. Each cell is searched with its own k-d tree, and the closest
match across cells is kept. This avoids a cross join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from loanloom.frames import aggregate, create_small_df
from loanloom.functions.sql import double_array
from loanloom.operators.arrays import as_matrix
from loanloom.operators.kd_tree import KdTree
from loanloom.sources.storage import checkpoint_frame

CANDIDATES_PER_CELL = 200_000
QUERIES_PER_TASK = 500_000
SAMPLES_PER_CELL = 512
MAX_SAMPLES = 1_000_000

_POINTS_PER_LEAF = 24
_PAIR_SCHEMA = """id bigint, value double, neighbour_id bigint, neighbour_value double,
    distance double"""


class _CellIndex(NamedTuple):
    """One side's spatial index: a tree with a leaf per cell and a finer tree of the same sample."""

    cells: KdTree
    samples: KdTree


def find_nearest_cross_group_neighbours(points: DataFrame) -> DataFrame:
    """Pair each point with a nearest neighbour from the other side, by Euclidean distance.

    `points` has a unique `id`, a boolean `side`, the array `point` and a pass-through `value`.
    The result has `id`, `value`, `neighbour_id`, `neighbour_value` and `distance`. It is empty
    if either side is empty.
    """
    points = checkpoint_frame(points.select("id", "side", "point", "value"))
    indexes = _build_indexes_from_sample(points)
    if len(indexes) < 2:
        return create_small_df(points.sparkSession, [], _PAIR_SCHEMA)
    # Deduplicate identical points within each side, since one candidate is enough.
    dedup_exprs = {"id": "min(id)", "value": "min_by(value, id)"}
    candidates = aggregate(points, ["side", "point"], dedup_exprs)
    cell_candidates = checkpoint_frame(
        _assign_cells(candidates, indexes, as_queries=False)
    )
    _fit_bounding_boxes(cell_candidates, indexes)
    queries = checkpoint_frame(_assign_cells(points, indexes, as_queries=True))

    # Shard heavily queried cells across tasks. The broadcast table has only one row per cell.
    shard_count_expr = {"n_shards": f"int(ceil(count(*) / {QUERIES_PER_TASK}))"}
    shard_counts = F.broadcast(aggregate(queries, ["cell"], shard_count_expr))

    def group_by_shard(rows: DataFrame, shard_expr: str) -> GroupedData:
        sharded = rows.join(shard_counts, "cell").selectExpr(
            *rows.columns, f"{shard_expr} AS shard"
        )
        return sharded.groupBy("cell", "shard")

    query_groups = group_by_shard(queries, "pmod(hash(id), n_shards)")
    candidate_groups = group_by_shard(
        cell_candidates, "explode(sequence(0, n_shards - 1))"
    )
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        _search_cell, _PAIR_SCHEMA
    )
    nearest_expr = "min(struct(distance, neighbour_id, neighbour_value))"
    return aggregate(matches, ["id", "value"], {"nearest": nearest_expr}).select(
        "id",
        "value",
        "nearest.neighbour_id",
        "nearest.neighbour_value",
        "nearest.distance",
    )


def _build_indexes_from_sample(points: DataFrame) -> dict[bool, _CellIndex]:
    """Build each side's cell index from a random sample of bounded size."""
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    indexes = {}
    for side, n_points in points.groupBy("side").count().collect():
        n_cells = max(math.ceil(n_points / CANDIDATES_PER_CELL), parallelism)
        fraction = min(n_cells * SAMPLES_PER_CELL, MAX_SAMPLES) / n_points
        sample = (
            points.filter(F.col("side") == side)
            .sample(min(fraction, 1.0), seed=0)
            .toArrow()
        )
        coordinates, unique_idx = np.unique(
            _extract_coordinates(sample), axis=0, return_index=True
        )
        ids = sample["id"].to_numpy()[unique_idx]
        indexes[side] = _CellIndex(
            KdTree(coordinates, ids, n_cells),
            KdTree(coordinates, ids, len(ids) // _POINTS_PER_LEAF),
        )
    return indexes


def _assign_cells(
    points: DataFrame, indexes: dict[bool, _CellIndex], as_queries: bool
) -> DataFrame:
    """Add `cell`: the cell containing a candidate, or each opposite-side cell a query must search.

    Cell IDs are even for side `false` and odd for side `true`.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = batch["side"].to_numpy(zero_copy_only=False)
            for side, index in indexes.items():
                rows = batch.filter((sides == side) != as_queries)
                if not len(rows):
                    continue
                coordinates = as_matrix(rows["point"])
                if as_queries:
                    _, squared_radii = index.samples.nearest(coordinates)
                    row_idx, leaves = index.cells.leaves_within(
                        coordinates, squared_radii
                    )
                    rows = rows.take(row_idx)
                else:
                    leaves = index.cells.leaf_of(coordinates, rows["id"].to_numpy())
                yield rows.append_column(
                    "cell", pa.array(2 * leaves + side, pa.int64())
                )

    return points.mapInArrow(assign_batches, f"{points.schema.toDDL()}, cell bigint")


def _fit_bounding_boxes(
    cell_candidates: DataFrame, indexes: dict[bool, _CellIndex]
) -> None:
    """Replace the sample-based bounding boxes with those of all candidates in each cell."""
    n_dimensions = indexes[True].cells.n_dimensions
    bound_exprs = {
        bound: double_array(f"{bound}(point[{axis}])" for axis in range(n_dimensions))
        for bound in ("min", "max")
    }
    boxes = aggregate(cell_candidates, ["cell"], bound_exprs).toArrow()
    leaves, sides = np.divmod(boxes["cell"].to_numpy(), 2)
    for side, index in indexes.items():
        lows = np.full((index.cells.n_leaves, n_dimensions), np.inf)
        highs = -lows
        for corners, bound in ((lows, "min"), (highs, "max")):
            corners[leaves[sides == side]] = _extract_coordinates(boxes, bound)[
                sides == side
            ]
        index.cells.set_boxes(lows, highs)


def _search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    ids = candidates["id"].to_numpy()
    tree = KdTree(_extract_coordinates(candidates), ids, len(ids) // _POINTS_PER_LEAF)
    neighbour_idx, squared_distances = tree.nearest(_extract_coordinates(queries))
    return pa.table(
        {
            "id": queries["id"],
            "value": queries["value"],
            "neighbour_id": ids[neighbour_idx],
            "neighbour_value": candidates["value"].take(neighbour_idx),
            "distance": np.sqrt(squared_distances),
        }
    )


def _extract_coordinates(rows: pa.Table, column: str = "point") -> np.ndarray:
    return as_matrix(rows[column].combine_chunks())
