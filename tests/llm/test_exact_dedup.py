import hashlib

import pytest

from loanloom.llm import queries
from loanloom.llm.exact_dedup import DigestIndex
from loanloom.queries.definitions import render_sql_definition
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    make_documents,
    physical_plan,
    random_text,
    to_sorted_tuples,
    with_clashing_columns,
)

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "an index"), n_buckets=4)


def test_query_matches_reference_sql(spark, tiny_dir):
    expected = run_sql(
        render_sql_definition("exact_duplicates", queries.SQL_FOLDER), tiny_dir
    )
    assert_same_rows(queries.exact_duplicates(spark, tiny_dir).toArrow(), expected)


def test_dedup_decisions_for_edge_case_rows(spark, index):
    long_text = random_text(1, 200_000)
    rows = [
        (5, "a b"),
        (3, "a \t\r\n b"),
        (4, "a b "),
        (6, "A b"),
        (7, "a\xa0b"),
        (9, None),
        (8, ""),
        (10, "twice"),
        (10, "twice"),
        (None, "a b"),
        (None, "alone"),
        (11, long_text),
        (12, long_text + "!"),
    ]
    decisions = index.add(with_clashing_columns(make_documents(spark, rows)))
    assert to_sorted_tuples(
        decisions.select(*DECISION_COLUMNS).collect()
    ) == to_sorted_tuples(
        [
            (3, 3, 3, True),
            (5, 3, 3, False),
            (None, 3, 3, False),
            (4, 4, 1, True),
            (6, 6, 1, True),
            (7, 7, 1, True),
            (8, 8, 2, True),
            (9, 8, 2, False),
            (10, 10, 2, True),
            (10, 10, 2, False),
            (None, None, 1, True),
            (11, 11, 1, True),
            (12, 12, 1, True),
        ]
    )
    assert (
        decisions.filter("doc_id = 3").first().text_sha256
        == hashlib.sha256(b"a b").hexdigest()
    )


def test_incremental_batch_is_deduplicated_against_index_idempotently(
    spark, index, tmp_path
):
    index.add(make_documents(spark, [(50, "old")]))
    reopened = DigestIndex(spark, str(tmp_path / "an index"), n_buckets=99)
    assert reopened.n_buckets == 4
    rows = [(1, "old"), (2, "new"), (2, "new"), (3, "new")]
    batch = with_clashing_columns(make_documents(spark, rows))
    assert to_sorted_tuples(
        reopened.add(batch).select(*DECISION_COLUMNS).collect()
    ) == to_sorted_tuples(
        [(1, 50, 1, False), (2, 2, 3, True), (2, 2, 3, False), (3, 2, 3, False)]
    )
    replayed = reopened.deduplicate(batch)
    assert replayed.columns == batch.columns
    assert [(row.doc_id, row.identity) for row in replayed.collect()] == [(2, "extra")]
    assert sorted(row.keep_id for row in reopened.entries().collect()) == [2, 50]

    plan = physical_plan(reopened.unseen(batch.selectExpr("binary(text) AS digest")))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_empty_batch_returns_no_rows(spark, index):
    assert index.add(make_documents(spark, [])).count() == 0


def test_skewed_duplicate_group_is_spread_across_partitions(
    spark, tmp_path, set_conf, many_partitions
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = spark.range(4000).selectExpr("id AS doc_id", "'the same' AS text")
    decisions = DigestIndex(spark, str(tmp_path), 2).add(docs)
    tagged_df = decisions.selectExpr(
        "spark_partition_id() AS task", "keep_id", "group_size"
    )
    partition_counts = tagged_df.groupBy(*tagged_df.columns).count().collect()
    assert {(row.keep_id, row.group_size) for row in partition_counts} == {(0, 4000)}
    assert sum(row["count"] for row in partition_counts) == 4000
    assert max(row["count"] for row in partition_counts) < 1000
