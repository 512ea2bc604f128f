import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanloom.frames import create_small_df
from loanloom.llm import jaccard_join, queries
from loanloom.llm.batches import to_bigint_list_array
from loanloom.llm.components import connected_components
from loanloom.llm.jaccard_join import (
    _find_candidate_pairs,
    _signatures,
    find_similar_pairs,
    similarity_groups,
)
from loanloom.llm.parity_sketch import BitSketches, Similarity, bit_sketch
from loanloom.llm.workspace import Workspace
from tests.llm.corpora import (
    make_documents,
    random_words,
    random_text,
    to_sorted_tuples,
    with_clashing_columns,
    split_words,
)


def shingles(text):
    words = split_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(sets):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (n_shared := len(sets[a] & sets[b]))
        and 100 * n_shared >= 80 * (len(sets[a]) + len(sets[b]) - n_shared)
    ]


def brute_force_groups(rows):
    sets = [shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in brute_force_similar_pairs(sets):
        merged = groups[a] | groups[b]
        for i in merged:
            groups[i] = merged
    ids = [[rows[i][0] for i in group if rows[i][0] is not None] for group in groups]
    return to_sorted_tuples(
        (doc_id, len(doc_shingles), min(member_ids, default=None), len(group))
        for (doc_id, _), doc_shingles, member_ids, group in zip(
            rows, sets, ids, groups, strict=True
        )
    )


@pytest.fixture(scope="module")
def tangled_texts():
    """Return shuffled, distinct texts with varying degrees of overlap.

    Includes near-duplicates above and below the similarity threshold, a chain of
    overlapping windows, and texts that share a common passage.
    """
    rng, texts = random.Random(5), []
    for seed, n_words in enumerate([9, 30, 90, 100, 280, 300]):
        for _ in range(18):
            words = random_words(seed, n_words)[: n_words - rng.randrange(n_words // 4)]
            for position in rng.sample(
                range(len(words)), rng.randrange(1 + n_words // 45)
            ):
                words[position] = f"typo{rng.random()}"
            texts.append(" ".join(words))
    texts += [" ".join(random_words(10, 500)[i * 10 : i * 10 + 104]) for i in range(30)]
    texts += [
        f"{random_text(11, 60)} {random_text(100 + i, 3 + i // 2)}" for i in range(40)
    ]
    rng.shuffle(texts)
    return list(dict.fromkeys(texts))


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(
    spark, tangled_texts, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    words = random_words(12, 60_000)
    rows = [
        *enumerate(tangled_texts),
        (500, None),
        (501, ""),
        (502, " \n"),
        (503, "Two\tWORDS"),
        (504, "two words"),
        (505, "two words two"),
        (506, "É"),
        (507, "é"),
        (508, "again"),
        (508, "again"),
        (None, "again"),
        (None, "nameless"),
        (509, "a " * 50),
        (510, "a a a a a"),
        (511, " ".join(words)),
        (512, " ".join(words[:50_000])),
        (513, " ".join(words[:39_000])),
        (514, random_text(13, 9)),
        (515, random_text(13, 8)),
        (516, random_text(14, 8)),
        (517, random_text(14, 7)),
    ]
    groups = similarity_groups(
        with_clashing_columns(make_documents(spark, rows)), tile_side=7
    ).collect()
    assert to_sorted_tuples(row[:4] for row in groups) == brute_force_groups(rows)
    assert Counter(row.doc_id for row in groups if row.kept) == Counter(
        {row.component_id for row in groups}
    )


def test_sql_components_match_brute_force(spark, tangled_texts, set_conf, monkeypatch):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(jaccard_join, "TILE_SIDE", 7)
    words = random_words(12, 60_000)
    texts = [
        *tangled_texts,
        " Two\tWORDS",
        "two words",
        "two words two",
        "ÉA",
        "Éa",
        "éa",
        "again",
        "again",
        "a " * 50,
        "a a a a a",
        random_text(13, 9),
        random_text(13, 8),
        random_text(14, 8),
        random_text(14, 7),
        *(" ".join(words[:n_words]) for n_words in (60_000, 50_000, 39_000)),
    ]
    rows = list(enumerate(texts))
    docs = make_documents(spark, [*rows, (900, None), (901, ""), (902, " \n")])
    with Workspace(spark, "test") as workspace:
        components = jaccard_join.find_text_components(docs, Similarity(), workspace)
        joined = components.join(docs, F.xxhash64("text") == components.text_hash)
        groups = joined.groupBy("component").agg(F.collect_list("doc_id")).collect()
    assert to_sorted_tuples(
        (doc_id, min(ids), len(ids)) for _, ids in groups for doc_id in ids
    ) == to_sorted_tuples(
        (doc_id, min_id, size) for doc_id, _, min_id, size in brute_force_groups(rows)
    )


def test_pairs_match_brute_force(spark, tangled_texts):
    rows = [
        (901, tangled_texts[1]),
        *enumerate(tangled_texts),
        (900, tangled_texts[0].upper()),
    ]
    pairs, members = find_similar_pairs(make_documents(spark, rows), tile_side=16)
    expected = brute_force_similar_pairs([shingles(text) for text in tangled_texts])
    assert sorted(row[:2] for row in pairs.collect()) == expected
    assert sorted(members.filter("doc_id <> set_id").collect()) == [(900, 0), (901, 1)]


def test_query_matches_brute_force(spark, tiny_dir):
    rows = queries.read_documents(spark, tiny_dir).select("doc_id", "text").collect()
    groups = queries.near_duplicate_groups(spark, tiny_dir).collect()
    assert to_sorted_tuples(row[:4] for row in groups) == brute_force_groups(rows)


@pytest.mark.parametrize(("remembered", "n_keyed"), [(100, 2), (1, 3)])
def test_task_skips_key_generation_for_cached_duplicates(
    spark, set_conf, monkeypatch, remembered, n_keyed
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    monkeypatch.setattr(jaccard_join, "REMEMBERED_SETS", remembered)
    texts = [random_text(1, 40)] * 50 + [random_text(2, 40)] + [random_text(1, 40)] * 50
    docs = create_small_df(
        spark, enumerate(texts), "identity long, text string"
    ).coalesce(1)
    keyed_rows = _signatures(docs, Similarity()).filter("size(keys) > 0").collect()
    assert [row.row_no for row in keyed_rows] == [0, 50, 51][:n_keyed]


def test_empty_input_returns_no_rows(spark):
    assert similarity_groups(make_documents(spark, [])).count() == 0


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(1, 2000), st.sampled_from([30, 50, 80, 95, 100]), st.randoms())
def test_key_and_sketch_bounds_hold_at_similarity_threshold(n_shared, percent, rng):
    similarity = Similarity(percent=percent)
    n_union = n_shared * 100 // percent
    n_only_a = rng.randint(0, n_union - n_shared)
    hashes = np.random.default_rng(rng.randint(0, 99)).integers(
        0, 2**64, n_union, np.uint64
    )
    a = hashes[: n_only_a + n_shared]
    b = hashes[n_only_a:]
    band = similarity.bands(max(len(a), len(b)))[0]
    assert band in similarity.bands(min(len(a), len(b)))
    shared_keys = np.intersect1d(similarity.keys(a, band), similarity.keys(b, band))
    assert len(shared_keys) > max(similarity.spare(len(a)), similarity.spare(len(b)))

    sketches = BitSketches(to_bigint_list_array([bit_sketch(a), bit_sketch(b)]))
    assert sketches.distances(0, np.array([1]))[0] <= n_union - n_shared


def test_near_duplicate_tile_yields_only_spanning_pairs_unless_exhaustive():
    hashes = np.random.default_rng(0).integers(0, 2**64, 300, np.uint64)
    nodes = np.arange(40)
    sketches = to_bigint_list_array(
        [bit_sketch(np.delete(hashes, node)) for node in nodes]
    )
    join_side = pa.table(
        {"node": nodes, "component": nodes, "main": [-1] * 40, "n_shingles": [299] * 40}
    ).append_column("sketch", sketches)
    for exhaustive, n_pairs in ((False, 39), (True, 780)):
        pairs = _find_candidate_pairs(
            pa.concat_tables([join_side, join_side]), 40, Similarity(), exhaustive
        )
        assert np.hstack(list(pairs)).shape == (2, n_pairs)


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(100, 140), 40)
    edge_rows = [
        *zip(chain, chain[1:]),
        *((50, node) for node in range(10, 90)),
        (7, 7),
    ]
    with Workspace(spark, "test") as workspace:
        edges = create_small_df(spark, edge_rows, "a long, b long")
        roots = dict(connected_components(edges, workspace).collect())
    assert roots == dict.fromkeys(range(101, 140), 100) | dict.fromkeys(
        range(11, 90), 10
    )
