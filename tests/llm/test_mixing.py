from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanloom.llm import queries
from loanloom.llm.mixing import SourceMixer
from loanloom.llm.pfair import build_period_schedule
from tests.llm.corpora import make_documents, to_sorted_tuples, with_clashing_columns

WEIGHTS = {"web": 0.5, "books": 0.3, None: 0.2, "absent": 9}


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["web"] * 900 + ["books"] * 120 + [None] * 200 + ["spam"] * 10
    return make_documents(
        spark, [(i, f"text {i}", None, name) for i, name in enumerate(sources)]
    )


def assert_within_one_block(sources, weights):
    counts = Counter()
    for n_slots, source in enumerate(sources, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] - weight * n_slots) < 1 for name, weight in weights.items()
        )


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_schedule_meets_deadlines_with_lag_below_one_block(shares):
    slots = build_period_schedule(shares)
    assert all(
        release <= slot < deadline
        for slot, (_, _, release, deadline) in enumerate(slots)
    )
    weights = {i: Fraction(share, sum(shares)) for i, share in enumerate(shares)}
    assert_within_one_block([source for source, *_ in slots] * 2, weights)


def test_every_prefix_matches_weights_until_a_source_is_exhausted(corpus):
    rows = SourceMixer(corpus, size=F.lit(1)).mix(WEIGHTS, block_size=4).collect()
    assert Counter(row.source for row in rows) == {"web": 200, "books": 120, None: 80}
    assert len({row.doc_id for row in rows}) == 400
    assert sorted(row.slot * 4 + row.block_offset for row in rows) == list(range(400))
    source_by_slot = {row.slot: row.source for row in rows}
    weights = {name: Fraction(str(WEIGHTS[name])) for name in ("web", "books", None)}
    assert_within_one_block([source_by_slot[slot] for slot in range(100)], weights)

    repartitioned_mix = SourceMixer(corpus.repartition(7), size=F.lit(1)).mix(
        WEIGHTS, block_size=4
    )
    assert to_sorted_tuples(repartitioned_mix.collect()) == to_sorted_tuples(rows)


def test_longer_mix_repeats_exhausted_sources(corpus):
    rows = (
        SourceMixer(corpus, size=F.lit(1))
        .mix(WEIGHTS, total=1000, block_size=1)
        .collect()
    )
    assert sorted(row.slot for row in rows) == list(range(1000))
    assert Counter(row.epoch for row in rows if row.source == "books") == {
        0: 120,
        1: 120,
        2: 60,
    }


def test_tempered_weights_downsample_only_the_largest_source(corpus):
    mixer = SourceMixer(corpus, size=F.lit(1))
    source_counts = Counter(
        row.source for row in mixer.select(mixer.tempered_weights()).collect()
    )
    assert source_counts == {"web": 527, "books": 120, None: 200, "spam": 10}


def test_mix_includes_all_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, "x" * 100_000), (3, "twice"), (3, "twice")]
    docs = with_clashing_columns(make_documents(spark, rows))
    mixer = SourceMixer(docs)
    mixed = mixer.mix({None: 1}, block_size=10).collect()
    assert len({(row.slot, row.block_offset) for row in mixed}) == 5
    assert {(row.doc, row["a.b c"]) for row in mixed} == {("extra", "extra")}
    assert to_sorted_tuples(mixer.select({None: 1}).collect()) == to_sorted_tuples(
        docs.collect()
    )

    empty_mixer = SourceMixer(make_documents(spark, []))
    assert empty_mixer.mix(empty_mixer.tempered_weights()).count() == 0


def test_query_schedules_every_document_within_its_window(spark, tiny_dir):
    rows = queries.source_mix(spark, tiny_dir).collect()
    ids = [row.doc_id for row in queries.read_documents(spark, tiny_dir).collect()]
    assert sorted(row.doc_id for row in rows if row.epoch == 0) == sorted(ids)
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert len({row.slot for row in rows}) == len(
        {(row.source, row.block) for row in rows}
    )
