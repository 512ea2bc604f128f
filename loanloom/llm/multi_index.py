"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Entries are range-partitioned by cell into shards of bounded size; a large cell spans several.
Each query probes its nearest cells and is routed to the shards that contain them. Candidates are
reranked exactly within each shard, and the per-shard top results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.learning.shipping import share
from loanloom.llm.batches import concat_ranges, unique_with_counts, lengths_to_offsets
from loanloom.llm.quantiser import ProductQuantiser, rescale_vectors, l2_normalize
from loanloom.llm.workspace import Workspace, materialize
from loanloom.operators.arrays import as_matrix

QUERIES_PER_STEP = 128
TUNING_QUERIES = 256
TARGET_RECALL = 0.97

_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a `MultiIndex`.

    Centroids are fitted on at most `sample_rows` vectors, but all vectors are indexed. Each task
    ranks up to roughly `queries_per_task` queries against `shard_rows` entries.
    """

    rows_per_cell: int = 8
    max_centroids: int = 1024
    sample_rows: int = 32_768
    shard_rows: int = 4096
    queries_per_task: int = 4096


class MultiIndex:
    """A vector index over the `vec_id` and `embedding` columns; other columns are ignored.

    Entries and queries are dropped if the id is null, or if the vector is null, all zeros, not of
    the most common dimension, or has a null or non-finite component. Rows are deduplicated, and an
    id with several vectors is scored by its closest one. An empty index returns no results.
    """

    def __init__(self, vectors: DataFrame, settings: IndexSettings = IndexSettings()):
        self._spark = vectors.sparkSession
        self._settings = settings
        dim_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        self.dimension, n_rows = dim_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid_vectors = self._prepared(vectors)
        quantiser = self._fit(valid_vectors, n_rows)

        @F.arrow_udf("bigint")
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            return pa.array(quantiser.cells(as_matrix(embeddings)))

        self.quantiser = quantiser
        self.entries = materialize(
            valid_vectors.withColumn("cell", assign_cells("vector")), "multi-index"
        )
        counts = self.entries.groupBy("cell").count().toArrow()
        self.cell_sizes = np.zeros(quantiser.n_cells, np.int64)
        self.cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()

    def search(
        self, queries: DataFrame, k: int, n_candidates: int | None = None
    ) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

        The score is the exact cosine similarity in double precision. Ties are broken by the
        smaller id, and a query's own id is excluded. Cells are probed until they cover
        `n_candidates` entries, which defaults to the estimate from `candidates_for_recall`.
        """
        if n_candidates is None:
            n_candidates = self.candidates_for_recall(queries, k)
        with Workspace(self._spark, "probes") as workspace:
            probes = self._probes(self._prepared(queries), max(n_candidates, k + 1))
            return materialize(
                _top_k_per_query(self._rerank(workspace.store(probes), k), k),
                "neighbours",
            )

    def candidates_for_recall(
        self, queries: DataFrame, k: int, recall: float = TARGET_RECALL
    ) -> int:
        """Estimate the number of candidates per query needed to reach the target recall.

        Ground truth comes from a brute-force search of at most `TUNING_QUERIES` queries. For each
        true neighbour, this counts the entries in the cells probed before the neighbour's cell.
        """
        sample = _sample_rows(
            self._prepared(queries).dropDuplicates(["vec_id"]), TUNING_QUERIES
        )
        ground_truth = self._exact(sample, k).join(
            self.entries.drop("vector"), "vec_id"
        )
        true_cells = ground_truth.groupBy("query_id", "vec_id").agg(
            F.min("cell").alias("cell")
        )
        true_cells = dict(
            true_cells.groupBy("query_id").agg(F.collect_list("cell")).collect()
        )
        scan_depths = []
        for query_id, query in zip(
            sample["vec_id"].to_pylist(), _to_vector_matrix(sample), strict=True
        ):
            scan_depths += self.quantiser.entries_before(
                query, self.cell_sizes, true_cells.get(query_id, [])
            )
        return 1 + int(np.quantile(scan_depths or [0], recall, method="higher"))

    def measured_recall(self, queries: DataFrame, results: DataFrame, k: int) -> float:
        """Measure recall@k of search results, on queries sampled independently of tuning."""
        sample = _sample_rows(self._prepared(queries), TUNING_QUERIES, seed=1)
        hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
        joined = self._exact(sample, k).join(hits, ["query_id", "vec_id"], "left")
        return joined.selectExpr(
            "coalesce(try_divide(count(hit), count(*)), 1D)"
        ).first()[0]

    def _prepared(self, vectors: DataFrame) -> DataFrame:
        return (
            _filter_valid_vectors(vectors)
            .filter(F.size("vector") == self.dimension)
            .distinct()
        )

    def _fit(self, vectors: DataFrame, n_rows: int) -> ProductQuantiser:
        settings = self._settings
        uniform_hash = F.xxhash64("vec_id") / 2.0**64 + 0.5
        sample = _sample_rows(
            vectors.filter(uniform_hash * n_rows <= settings.sample_rows),
            settings.sample_rows,
        )
        n_centroids = min(
            math.isqrt(n_rows // settings.rows_per_cell) + 1, settings.max_centroids
        )
        points = (
            _to_vector_matrix(sample)
            if sample.num_rows
            else np.ones((1, self.dimension))
        )
        return ProductQuantiser.fit(points, n_centroids)

    def _exact(self, queries: pa.Table, k: int) -> DataFrame:
        """Run a brute-force search for a bounded number of queries in one scan of the entries."""
        broadcast_queries = share(self._spark, queries)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_nearest_neighbours(
                    broadcast_queries.value, pa.table(batch), k
                ).to_batches()

        return _top_k_per_query(
            self.entries.mapInArrow(search_partition, _SCORES_SCHEMA), k
        )

    def _probes(self, queries: DataFrame, n_candidates: int) -> DataFrame:
        """Return one row per query and target shard, with the `cells` to probe in that shard."""
        broadcast_index = share(self._spark, (self.quantiser, self.cell_sizes))
        shard_rows = self._settings.shard_rows

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            quantiser, sizes = broadcast_index.value
            size_list = sizes.tolist()
            cell_offsets = lengths_to_offsets(sizes)
            for batch in batches:
                for i, query in enumerate(as_matrix(batch["vector"])):
                    cells = np.sort(
                        quantiser.nearest_cells(query, size_list, n_candidates)
                    )
                    shards, shard_cells = _group_cells_by_shard(
                        cells.astype(np.int32), cell_offsets, shard_rows
                    )
                    replicas = batch.take(np.full(len(shards), i))
                    yield replicas.append_column("shard", shards).append_column(
                        "cells", shard_cells
                    )

        schema = "vec_id bigint, vector array<double>, shard bigint, cells array<int>"
        # Queries are small but expensive, so Spark must not coalesce their partitions by size.
        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return queries.repartition(n_partitions, "vec_id").mapInArrow(
            route_queries, schema
        )

    def _sharded_entries(self) -> DataFrame:
        """Assign entries to shards. The broadcast layout has at most one row per centroid pair."""
        nonempty_cells = np.flatnonzero(self.cell_sizes)
        starts = lengths_to_offsets(self.cell_sizes)[nonempty_cells]
        sizes = self.cell_sizes[nonempty_cells]
        layout = self._spark.createDataFrame(
            pa.table({"cell": nonempty_cells, "start": starts, "n": sizes})
        )
        shard_expr = f"(start + pmod(xxhash64(vec_id, vector), n)) div {self._settings.shard_rows}"
        joined = self.entries.join(F.broadcast(layout), "cell")
        return joined.selectExpr("vec_id", "vector", "cell", f"{shard_expr} AS shard")

    def _rerank(self, probes: DataFrame, k: int) -> DataFrame:
        """Rerank candidates per shard, replicating hot shards and salting queries to limit skew."""
        n_copies = F.ceil(F.count("*") / self._settings.queries_per_task).alias(
            "n_copies"
        )
        replica_counts = materialize(
            probes.groupBy("shard").agg(n_copies), "shard-demand"
        )
        salted_probes = probes.join(replica_counts, "shard").withColumn(
            "copy", F.expr("pmod(xxhash64(vec_id), n_copies)")
        )
        replicas = self._sharded_entries().join(
            replica_counts.toDF(*replica_counts.columns), "shard"
        )
        replicas = replicas.withColumn(
            "copy", F.expr("explode(sequence(0L, n_copies - 1))")
        )

        def rerank_shard(queries: pa.Table, entries: pa.Table) -> pa.Table:
            return _find_nearest_neighbours(queries, entries, k)

        cogrouped = salted_probes.groupBy("shard", "copy").cogroup(
            replicas.groupBy("shard", "copy")
        )
        return cogrouped.applyInArrow(rerank_shard, _SCORES_SCHEMA)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding::array<double> AS vector"
    )
    return typed_vectors.filter("""vec_id IS NOT NULL AND exists(vector, x -> x <> 0)
        AND forall(vector, x -> abs(x) < double('inf'))""")


def _sample_rows(df: DataFrame, n_rows: int, seed: int = 0) -> pa.Table:
    return (
        df.orderBy(F.xxhash64(F.lit(seed), "vec_id", "vector")).limit(n_rows).toArrow()
    )


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return as_matrix(table["vector"].combine_chunks())


def _group_cells_by_shard(
    cells: np.ndarray, cell_offsets: np.ndarray, shard_rows: int
) -> tuple[pa.Array, pa.Array]:
    """Return the shards containing the given sorted cells, and the list of cells in each shard."""
    first_shards = cell_offsets[cells] // shard_rows
    spans = (cell_offsets[cells + 1] - 1) // shard_rows - first_shards + 1
    shards, counts = unique_with_counts(concat_ranges(first_shards, spans))
    return pa.array(shards), pa.ListArray.from_arrays(
        lengths_to_offsets(counts), np.repeat(cells, spans)
    )


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    max_scores = scores.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return max_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _find_nearest_neighbours(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Find each query's `k` nearest entry ids, restricted to its `cells` if that column exists.

    Candidates are selected with a matrix product. Its rounding error depends on row position, so
    they are rescored row by row to give identical vectors identical scores.
    """
    query_ids, neighbour_ids, scores = [], [], []
    if queries.num_rows and entries.num_rows:
        ids = entries["vec_id"].to_numpy()
        cells = entries["cell"].to_numpy()
        vectors = rescale_vectors(_to_vector_matrix(entries))
        unit_vectors = l2_normalize(vectors)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        n_candidates = k + len(ids) - len(np.unique(ids))
        for batch in queries.to_batches(QUERIES_PER_STEP):
            query_vectors = rescale_vectors(as_matrix(batch["vector"]))
            approx_scores = l2_normalize(query_vectors) @ unit_vectors.T
            for i, query_id in enumerate(batch["vec_id"].to_pylist()):
                eligible = ids != query_id
                if "cells" in batch.column_names:
                    eligible &= np.isin(cells, batch["cells"][i].values)
                candidates = _select_candidates(
                    approx_scores[i], np.flatnonzero(eligible), n_candidates
                )
                exact_scores = (vectors[candidates] * query_vectors[i]).sum(axis=1)
                exact_scores /= norms[candidates] * np.sqrt(
                    (query_vectors[i] * query_vectors[i]).sum()
                )
                order = np.lexsort((ids[candidates], -exact_scores))
                order = order[
                    np.sort(np.unique(ids[candidates[order]], return_index=True)[1])[:k]
                ]
                query_ids += [query_id] * len(order)
                neighbour_ids += ids[candidates[order]].tolist()
                scores += exact_scores[order].tolist()
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.table([query_ids, neighbour_ids, scores], schema=schema)


def _select_candidates(
    scores: np.ndarray, eligible: np.ndarray, n_candidates: int
) -> np.ndarray:
    """Return the top-scoring eligible indices, including ties within the rounding tolerance."""
    if len(eligible) <= n_candidates:
        return eligible
    eligible_scores = scores[eligible]
    return eligible[
        eligible_scores
        >= np.partition(eligible_scores, -n_candidates)[-n_candidates]
        - _ROUNDING_TOLERANCE
    ]
