"""An exact Jaccard self-join on word shingles, using parity sketches.

1. Documents with the same shingle set are deduplicated into one node. Each task sketches these
   duplicates only once, so they do not skew any join key.
2. Nodes are bucketed by sketch segment and size band. Two matching nodes always share a bucket,
   even after each has dropped its most frequent segments.
3. Each node is verified against the pivot (smallest node) of each of its buckets. This connects
   a cluster of near-duplicates in time linear in its size.
4. Buckets that still contain multiple components are pooled by pivot. Their members are filtered
   pairwise by Hamming distance, in tiles of bounded size. In the first pass a tile emits only
   enough candidate pairs to connect it; if any fail verification, all remaining candidates are
   verified.

As a result, every matching pair is either verified or already in the same connected component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm import sql_sketch
from loanloom.llm.batches import to_bigint_list_array, slice_text_batches
from loanloom.llm.columns import (
    identity,
    evaluate_once,
    select_rows_by_identity,
    dedup_sort_key,
    text_or_empty,
)
from loanloom.llm.components import connected_components
from loanloom.llm.grouping import with_group_aggregates
from loanloom.llm.parity_sketch import BitSketches, Similarity, bit_sketch, shingle_sets
from loanloom.llm.workspace import Workspace, materialize

TILE_SIDE = 512
REMEMBERED_SETS = 1 << 16

_TILE_KEYS = ["pivot", "row", "column"]


def similarity_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `component_size` and `kept` for each row.

    Matching documents form connected components. Each is identified by its smallest id, which is
    the document kept. The full text is tokenized on ASCII whitespace, with A to Z lowercased.
    Shingles are compared by 64-bit hashes. The similarity threshold is inclusive.

    A text that is null or has no words has no shingles and forms a singleton component. Each row
    is evaluated on its own text, even if its id is null or duplicated; null ids sort last, and
    only one of a set of duplicate rows is kept. Other columns are ignored, and empty input returns
    no rows.
    """
    return _build_similarity_groups(docs, similarity, tile_side).drop("identity")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one document per connected component, preserving all columns."""
    return select_rows_by_identity(
        docs, _build_similarity_groups(docs, similarity, TILE_SIDE).filter("kept")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_side: int = TILE_SIDE
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and each set's representative document.

    The first DataFrame has `left_id`, `right_id` and `jaccard`; the second maps `doc_id` to
    `set_id`. The pair count is quadratic in the size of a near-duplicate cluster, so prefer
    `similarity_groups` if the pairs themselves are not needed.
    """
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        join = _SketchJoin(docs, similarity, tile_side, workspace)
        singletons = join.buckets.selectExpr(
            "pivot", "node", "node AS component"
        ).distinct()
        edges = join.verified(join.candidates(singletons, exhaustive=True))
        set_ids = join.rows.filter("row_no = node").select("node", "set_id")
        with_ids = edges.join(set_ids.toDF("a", "id_a"), "a").join(
            set_ids.toDF("b", "id_b"), "b"
        )
        pairs = with_ids.selectExpr(
            "if(id_a > id_b, id_b, id_a) AS left_id",
            "if(id_a > id_b, id_a, id_b) AS right_id",
            "jaccard",
        )
        return materialize(pairs, "links"), materialize(
            join.rows.select("doc_id", "set_id"), "sets"
        )


def find_text_components(
    docs: DataFrame, similarity: Similarity, workspace: Workspace
) -> DataFrame:
    """Compute the components of `similarity_groups`, more slowly but without Python on executors.

    Return one row per distinct text that contains words, with its `xxhash64` as `text_hash` and a
    numeric `component` id shared with its near-duplicates.
    """
    with Workspace(docs.sparkSession, "jaccard") as temp_workspace:
        join = _SqlSketchJoin(docs, similarity, TILE_SIDE, temp_workspace)
        assignments = _with_component(join.rows.filter("n_shingles > 0"), join.roots())
        return workspace.store(assignments.select("identity.text_hash", "component"))


def _build_similarity_groups(
    docs: DataFrame, similarity: Similarity, tile_side: int
) -> DataFrame:
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        join = _SketchJoin(docs, similarity, tile_side, workspace)
        assignments = workspace.store(_with_component(join.rows, join.roots()))
        grouped = with_group_aggregates(
            assignments,
            ["component"],
            "row_no",
            {"first": dedup_sort_key("row_no")},
            "component_size",
        )
        groups = grouped.selectExpr(
            "doc_id",
            "n_shingles",
            "first.doc_id AS component_id",
            "component_size",
            "first.row_no = row_no AS kept",
            "identity",
        )
        return materialize(groups, "similarity-groups")


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = nodes.join(roots, "node", "left")
    return with_roots.withColumn("component", F.coalesce("root", "node")).drop("root")


class _SketchJoin:
    """Intermediate tables for one join: `rows` with node ids, `buckets`, and their shingle sets."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity,
        tile_side: int,
        workspace: Workspace,
    ):
        self._similarity = similarity
        self._tile_side = tile_side
        self._workspace = workspace
        texts = docs.select(identity().alias("identity"), text_or_empty().alias("text"))
        with Workspace(docs.sparkSession, "signatures") as temp_workspace:
            signatures = temp_workspace.store(self._signatures(texts))
            self.rows = workspace.store(_assign_node_ids(signatures))
            probes = _select_candidate_keys(signatures, self.rows, temp_workspace)
            buckets = with_group_aggregates(
                probes, ["key"], "node", {"pivot": F.col("node")}, "size"
            )
            self.buckets = workspace.store(buckets.filter("size > 1").drop("size"))
        members = workspace.store(self.buckets.selectExpr("node AS row_no").distinct())
        member_ids = workspace.store(
            self.rows.join(members, "row_no").select("identity", "node")
        )
        member_texts = texts.join(member_ids.hint("shuffle_hash"), "identity")
        self._sets = workspace.store(
            self._shingled(member_texts.dropDuplicates(["identity"]))
        )

    def roots(self) -> DataFrame:
        """Compute the connected components of the similarity graph."""
        workspace = self._workspace
        pivot_pairs = self.buckets.filter("node <> pivot").selectExpr(
            "node AS a", "pivot AS b"
        )
        edges = self.verified(workspace.store(pivot_pairs.distinct()))
        roots = connected_components(edges.select("a", "b"), workspace)
        pools = self._mixed_pools(roots)
        for exhaustive in (False, True):
            candidates = self.candidates(_with_component(pools, roots), exhaustive)
            edges = self.verified(candidates)
            if n_edges := edges.count():
                roots = connected_components(
                    roots.union(edges.select("a", "b")), workspace
                )
            if self._is_settled(n_edges, candidates.count()):
                break
        return roots

    def candidates(self, pools: DataFrame, exhaustive: bool) -> DataFrame:
        """Return candidate pairs of nodes that share a `pivot` but differ in `component`."""
        store = self._workspace.store
        pools = store(pools)
        with_grids = pools.join(
            store(_build_tile_grids(pools, self._tile_side)), "pivot"
        )
        entries = store(with_grids.join(self._sets.drop("shingles"), "node"))
        return store(self._screened(entries, exhaustive).distinct())

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the node pairs (`a`, `b`) that meet the threshold, with their exact `jaccard`."""
        sets = self._sets.select("node", "n_shingles", "shingles")
        for side in "ab":
            pairs = pairs.join(sets.toDF(side, f"n_{side}", f"shingles_{side}"), side)
        overlap = evaluate_once(F.size(F.array_intersect("shingles_a", "shingles_b")))
        with_overlap = pairs.select("a", "b", "n_a", "n_b", overlap.alias("shared"))
        distance = F.expr("n_a + n_b - 2L * shared")
        edges = with_overlap.filter(
            self._similarity.within_reach(distance, F.col("n_a"), F.col("n_b"))
        )
        return self._workspace.store(
            edges.selectExpr("a", "b", "shared / (n_a + n_b - shared) AS jaccard")
        )

    def _mixed_pools(self, roots: DataFrame) -> DataFrame:
        """Return the nodes of all buckets with multiple components, pooled by `pivot`.

        Near-duplicates share a bucket for every few words. Pooling means they are compared only a
        few times, regardless of document length.
        """
        store = self._workspace.store
        members = store(_with_component(self.buckets, roots))
        is_mixed = F.expr("min(component) < max(component) AS is_mixed")
        mixed_keys = store(members.groupBy("key").agg(is_mixed).filter("is_mixed"))
        return store(members.join(mixed_keys, "key").select("pivot", "node").distinct())

    def _signatures(self, texts: DataFrame) -> DataFrame:
        return _signatures(texts, self._similarity)

    def _shingled(self, texts: DataFrame) -> DataFrame:
        return _shingled(texts, self._similarity)

    def _screened(self, entries: DataFrame, exhaustive: bool) -> DataFrame:
        return _screened(entries, self._similarity, exhaustive)

    def _is_settled(self, n_edges: int, n_candidates: int) -> bool:
        """Return whether the exhaustive pass can be skipped after the first pass."""
        return n_edges == n_candidates


class _SqlSketchJoin(_SketchJoin):
    """A join that builds and compares sketches in Spark SQL. Identical texts share one row."""

    def _signatures(self, texts: DataFrame) -> DataFrame:
        similarity = self._similarity
        shingles = F.col("shingles")
        distinct_texts = texts.select("*", "identity.text_hash").dropDuplicates(
            ["text_hash"]
        )
        keys = sql_sketch.map_bands(
            shingles,
            similarity,
            lambda band: sql_sketch.keys(shingles, band, similarity),
        )
        return self._with_shingles(distinct_texts).select(
            "identity",
            "n_shingles",
            sql_sketch.spare(F.col("n_shingles"), similarity).alias("spare"),
            F.expr("struct(xxhash64(shingles), xxhash64(1, shingles)) AS set_digest"),
            keys.alias("keys"),
            F.monotonically_increasing_id().alias("row_no"),
        )

    def _shingled(self, texts: DataFrame) -> DataFrame:
        similarity = self._similarity
        shingles = F.col("shingles")
        sketches = sql_sketch.map_bands(
            shingles, similarity, lambda band: sql_sketch.bit_sketch(shingles, band)
        )
        band = sql_sketch.size_band(F.col("n_shingles"), similarity)
        return self._with_shingles(texts).select(
            "node",
            "n_shingles",
            "shingles",
            band.alias("band"),
            sketches.alias("sketches"),
        )

    def _with_shingles(self, texts: DataFrame) -> DataFrame:
        shingles = evaluate_once(
            sql_sketch.shingle_set(F.col("text"), self._similarity.width)
        )
        sets = texts.withColumn("shingles", shingles)
        return sets.withColumn("n_shingles", F.size("shingles").cast("bigint"))

    def _screened(self, entries: DataFrame, exhaustive: bool) -> DataFrame:
        """Return candidate pairs, keeping only each node's smallest partner unless `exhaustive`."""
        non_main = entries.filter("component <> main").select(
            "*", *_assign_tiles("row", "column")
        )
        members = entries.select("*", *_assign_tiles("column", "row"))
        # Compare each pair in the higher of its two bands, where the other set may have no sketch.
        distance = sql_sketch.hamming_distance(
            F.expr("get(x.sketches, int(x.band < y.band))"),
            F.expr("get(y.sketches, int(y.band < x.band))"),
        )
        sizes = F.col("x.n_shingles"), F.col("y.n_shingles")
        within_threshold = self._similarity.within_reach
        is_eligible = F.expr(
            "x.component <> y.component AND (y.component = y.main OR y.node < x.node)"
        )
        size_filter = within_threshold(F.abs(sizes[0] - sizes[1]), *sizes)
        tiles = non_main.alias("x").join(members.alias("y").hint("merge"), _TILE_KEYS)
        candidates = tiles.filter(
            F.when(is_eligible & size_filter, within_threshold(distance, *sizes))
        )
        pairs = candidates.selectExpr("x.node AS a", "y.node AS b")
        return pairs if exhaustive else pairs.groupBy("a").agg(F.min("b").alias("b"))

    def _is_settled(self, n_edges: int, n_candidates: int) -> bool:
        return n_candidates == 0


def _signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's shingle count, set digest, keys in one or two bands, and row number.

    A row whose set the task has already seen gets no keys. Row numbers increase within a task, so
    among rows with the same set, the one with the smallest row number always has keys.
    """

    def get_band_keys(shingles: np.ndarray) -> list[np.ndarray]:
        return [
            similarity.keys(shingles, band) for band in similarity.bands(len(shingles))
        ]

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in slice_text_batches(batches):
            sets = list(shingle_sets(batch["text"], similarity.width))
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            keys = [
                get_band_keys(shingles) if is_new else []
                for shingles, is_new in zip(sets, _flag_unseen_digests(digests, seen))
            ]
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "spare": [similarity.spare(len(shingles)) for shingles in sets],
                    "set_digest": digests,
                    "keys": pa.ListArray.from_arrays(
                        np.cumsum([0, *map(len, keys)]),
                        to_bigint_list_array(
                            [band_keys for row_keys in keys for band_keys in row_keys]
                        ),
                    ),
                }
            )

    schema = f"""identity {texts.schema["identity"].dataType.simpleString()}, n_shingles bigint,
        spare bigint, set_digest binary, keys array<array<bigint>>"""
    return texts.mapInArrow(compute_signatures, schema).withColumn(
        "row_no", F.monotonically_increasing_id()
    )


def _flag_unseen_digests(digests: Iterable[bytes], seen: set[bytes]) -> Iterator[bool]:
    """Yield whether each digest is new and add it to `seen`, which is cleared when full."""
    for digest in digests:
        if is_new := digest not in seen:
            if len(seen) >= REMEMBERED_SETS:
                seen.clear()
            seen.add(digest)
        yield is_new


def _assign_node_ids(signatures: DataFrame) -> DataFrame:
    """Add the minimum row number (`node`) and document id (`set_id`) of each row's shingle set."""
    rows = signatures.drop("keys").withColumn("doc_id", F.col("identity.doc_id"))
    min_columns = {"least_no": F.col("row_no"), "least_id": F.col("doc_id")}
    return with_group_aggregates(
        rows, ["set_digest"], "row_no", min_columns
    ).selectExpr(
        "* EXCEPT (set_digest, least_no, least_id)",
        "if(n_shingles > 0, least_no, row_no) AS node",
        "if(n_shingles > 0, least_id, doc_id) AS set_id",
    )


def _select_candidate_keys(
    signatures: DataFrame, rows: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return (`node`, `key`) pairs, minus singleton keys and each probe's `spare` most frequent."""
    bands = signatures.selectExpr("row_no", "posexplode(keys) AS (band_no, keys)")
    keys = bands.selectExpr("2 * row_no + band_no AS probe", "explode(keys) AS key")
    counts = keys.groupBy("key").agg(F.count("*").alias("n"))
    shared_keys = workspace.store(counts.filter("n > 1"))
    matched_keys = keys.join(shared_keys.hint("shuffle_hash"), "key")
    keys_by_frequency = F.sort_array(F.collect_list(F.struct("n", "key"))).key
    probes = matched_keys.groupBy("probe").agg(keys_by_frequency.alias("keys"))
    nodes = rows.filter("row_no = node").select("node", "spare")
    node_keys = probes.selectExpr("probe div 2 AS node", "keys").join(nodes, "node")
    prefix_expr = "slice(keys, 1, int(greatest(size(keys) - spare, 0)))"
    return workspace.store(
        node_keys.selectExpr("node", f"explode({prefix_expr}) AS key")
    )


def _shingled(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = list(shingle_sets(batch["text"], similarity.width))
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "shingles": to_bigint_list_array(sets),
                    "sketch": to_bigint_list_array(
                        [bit_sketch(shingles) for shingles in sets]
                    ),
                }
            )

    schema = (
        "node bigint, n_shingles bigint, shingles array<bigint>, sketch array<bigint>"
    )
    return texts.select("node", "text").mapInArrow(compute_shingles, schema)


def _build_tile_grids(pools: DataFrame, tile_side: int) -> DataFrame:
    """Return the largest component (`main`) and tile grid shape of each multi-component pool."""
    component_sizes = pools.groupBy("pivot", "component").agg(F.count("*").alias("n"))
    largest = F.max(F.struct("n", "component")).alias("largest")
    pool_sizes = component_sizes.groupBy("pivot").agg(F.sum("n").alias("size"), largest)
    return pool_sizes.filter("size > largest.n").selectExpr(
        "pivot",
        "largest.component AS main",
        f"ceil((size - largest.n) / {tile_side}) AS n_rows",
        f"ceil(size / {tile_side}) AS n_columns",
    )


def _assign_tiles(side: str, other_side: str) -> list[Column]:
    """Hash a node to one index along `side` of its pool's grid and replicate along `other_side`."""
    return [
        F.pmod(F.xxhash64("node"), F.col(f"n_{side}s")).alias(side),
        F.explode(F.sequence(F.lit(0), F.col(f"n_{other_side}s") - 1)).alias(
            other_side
        ),
    ]


def _screened(
    entries: DataFrame, similarity: Similarity, exhaustive: bool
) -> DataFrame:
    """Return pairs from different components that pass the size and sketch filters.

    A pool's members are hash-partitioned across the columns of its grid. Those outside the main
    component are also partitioned across the rows, so pairs within the main component are never
    compared.
    """

    def find_tile_candidates(non_main: pa.Table, members: pa.Table) -> pa.Table:
        sides = [
            side.select(tile_columns).sort_by("node") for side in (non_main, members)
        ]
        pairs = _find_candidate_pairs(
            pa.concat_tables(sides), non_main.num_rows, similarity, exhaustive
        )
        return pa.table(
            list(np.hstack([np.empty((2, 0), np.int64), *pairs])), names=["a", "b"]
        )

    tile_columns = ["pivot", "node", "component", "main", "n_shingles", "sketch"]
    non_main = entries.filter("component <> main").select(
        *tile_columns, *_assign_tiles("row", "column")
    )
    members = entries.toDF(*entries.columns).select(
        *tile_columns, *_assign_tiles("column", "row")
    )
    tiles = non_main.groupBy(*_TILE_KEYS).cogroup(members.groupBy(*_TILE_KEYS))
    return tiles.applyInArrow(find_tile_candidates, "a bigint, b bigint")


def _find_candidate_pairs(
    tile: pa.Table, n_non_main: int, similarity: Similarity, exhaustive: bool
) -> Iterator[np.ndarray]:
    """Yield candidate pairs between each of a tile's first `n_non_main` rows and the other rows.

    Unless `exhaustive`, each row is paired only with the nearest node of each other component, and
    those components are treated as merged for the rest of the tile.
    """
    fields = ("node", "component", "n_shingles")
    nodes, components, sizes = (tile[name].to_numpy() for name in fields)
    is_member = np.arange(len(nodes)) >= n_non_main
    in_main = components == tile["main"].to_numpy()
    sketches = BitSketches(tile["sketch"].combine_chunks())
    for i in range(n_non_main):
        is_eligible = (
            is_member & (components != components[i]) & (in_main | (nodes > nodes[i]))
        )
        size_filter = similarity.within_reach(np.abs(sizes - sizes[i]), sizes[i], sizes)
        if not len(eligible := np.flatnonzero(is_eligible & size_filter)):
            continue
        distances = sketches.distances(i, eligible)
        by_distance = np.argsort(distances)
        sketch_filter = similarity.within_reach(distances, sizes[i], sizes[eligible])
        candidates = eligible[by_distance][sketch_filter[by_distance]]
        if len(candidates) and not exhaustive:
            merged, nearest = np.unique(components[candidates], return_index=True)
            candidates = candidates[nearest]
            components = np.where(
                np.isin(components, merged), components[i], components
            )
        yield np.stack(
            [
                np.minimum(nodes[candidates], nodes[i]),
                np.maximum(nodes[candidates], nodes[i]),
            ]
        )
