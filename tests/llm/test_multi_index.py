import numpy as np
import pytest

from loanloom.frames import create_small_df
from loanloom.llm import queries
from loanloom.llm.multi_index import IndexSettings, MultiIndex
from loanloom.llm.quantiser import ProductQuantiser, l2_normalize
from tests.llm.corpora import with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
SMALL_TASK_SETTINGS = IndexSettings(shard_rows=50, queries_per_task=4)


def cosine_similarities(vectors, query):
    return (
        (vectors * query).sum(axis=1)
        / np.linalg.norm(vectors, axis=1)
        / np.linalg.norm(query)
    )


def brute_force_knn(vectors, query_id, k=5):
    order = np.argsort(-cosine_similarities(vectors, vectors[query_id]), kind="stable")
    return order[order != query_id][:k].tolist()


def compute_recall(results, vectors):
    return np.mean(
        [row.vec_id in brute_force_knn(vectors, row.query_id) for row in results]
    )


def test_cells_are_traversed_in_order_of_distance():
    points = np.random.default_rng(1).normal(size=(300, 7))
    quantiser = ProductQuantiser.fit(points, 6)
    centroids = np.array([[*a, *b] for a in quantiser.front for b in quantiser.back])
    distances = ((centroids - l2_normalize(points[:1])) ** 2).sum(axis=1)
    assert list(quantiser.traverse(points[0])) == np.argsort(distances).tolist()
    assert quantiser.cells(points[:1])[0] == distances.argmin()


def test_query_meets_recall_target_with_exact_scores(spark, data_dir):
    rows = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet").orderBy("vec_id").collect()
    )
    vectors = np.array([row.embedding for row in rows])
    results = (
        queries.nearest_embeddings(spark, data_dir)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in range(0, len(rows), 50) for rank in range(1, 6)
    ]
    assert compute_recall(results, vectors) >= 0.9
    for row in results:
        exact_score = cosine_similarities(vectors, vectors[row.query_id])[row.vec_id]
        assert row.score == pytest.approx(exact_score, 1e-12)


def test_clustered_vectors_meet_recall_target_with_few_candidates(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 16)).repeat(75, axis=0) + 0.2 * rng.normal(
        size=(3000, 16)
    )
    vectors_df = create_small_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = MultiIndex(vectors_df, IndexSettings(sample_rows=1000, shard_rows=200))
    n_candidates = index.candidates_for_recall(vectors_df.filter("vec_id % 20 = 1"), 5)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    results = index.search(query_df, 5, n_candidates)
    assert n_candidates < 300 and index.cell_sizes.sum() == 3000
    assert (
        index.measured_recall(query_df, results, 5)
        == compute_recall(results.collect(), vectors)
        >= 0.9
    )


def test_skewed_cell_is_split_and_ties_break_by_smallest_id(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 9))
    vectors[::3] = vectors[0]
    vectors_df = create_small_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    results = MultiIndex(vectors_df, SMALL_TASK_SETTINGS).search(
        vectors_df.filter("vec_id % 50 = 0"), 5, 600
    )
    assert [row.vec_id for row in results.orderBy("query_id", "rank").collect()] == [
        vec_id
        for query_id in range(0, 600, 50)
        for vec_id in brute_force_knn(vectors, query_id)
    ]


def test_invalid_vectors_are_excluded(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
        (3, [0.0, 5.0]),
        (None, [1.0, 0.0]),
        (4, None),
        (5, []),
        (6, [0.0, 0.0]),
        (7, [1.0, None]),
        (8, [np.nan, 1.0]),
        (9, [1.0, -np.inf]),
        (10, [1.0, 0.0, 0.0]),
    ]
    vectors_df = with_clashing_columns(create_small_df(spark, rows, VECTOR_SCHEMA))
    results = (
        MultiIndex(vectors_df)
        .search(vectors_df, 5)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert (
        {row.query_id for row in results}
        == {row.vec_id for row in results}
        == {1, 2, 3}
    )
    assert results[:2] == [(1, 1, 2, pytest.approx(0.5**0.5)), (1, 2, 3, 0.0)]
    assert len(results) == 6


def test_empty_index_returns_no_rows(spark):
    index = MultiIndex(create_small_df(spark, [], VECTOR_SCHEMA))
    assert (
        index.search(create_small_df(spark, [(1, [1.0])], VECTOR_SCHEMA), 5).count()
        == 0
    )
