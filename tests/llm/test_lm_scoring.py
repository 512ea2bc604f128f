import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm import lm_scoring, maxent, queries
from loanloom.llm.lm_scoring import MaxentModel, MaxentSettings
from tests.llm.corpora import (
    make_documents,
    random_words,
    random_text,
    with_clashing_columns,
    split_words,
)

SMALL_SETTINGS = MaxentSettings(feature_bits=12, n_listed_words=20, n_merges=2)
FILLERS = random_words(1, 200)
TRAINING_ROWS = [
    *(
        (i, f"open {word} close north {word} south")
        for i, word in enumerate(FILLERS * 4)
    ),
    (None, None),
    (1, ""),
    (2, "É é x \t Open"),
    (2, "É é x \t Open"),
]


def tokenize_with_eos(text):
    return [*split_words(text), None]


def assert_counts_match(scores, texts, training_texts):
    counts = Counter(
        token for text in training_texts for token in tokenize_with_eos(text)
    )
    n_tokens = counts.total()
    smoothed_total = n_tokens + 0.1 * (len(counts) + 1)
    for row, text in zip(scores, texts, strict=True):
        token_counts = [counts[token] for token in tokenize_with_eos(text)]
        assert (row.n_tokens, row.train_tokens) == (len(token_counts), n_tokens)
        assert row.n_known == np.count_nonzero(token_counts)
        unigram_score = sum(
            math.log10((n + 0.1) / smoothed_total) for n in token_counts
        )
        assert row.base_score == pytest.approx(unigram_score, 1e-9)
        assert -math.inf < row.score < 0


@pytest.fixture(scope="module")
def model(spark):
    return MaxentModel.train(
        with_clashing_columns(make_documents(spark, TRAINING_ROWS)), SMALL_SETTINGS
    )


def test_query_counts_exactly_and_beats_unigram_baseline_on_held_out_text(
    spark, tiny_dir
):
    docs = queries.read_documents(spark, tiny_dir).orderBy("doc_id").collect()
    scores = queries.language_model_scores(spark, tiny_dir).orderBy("doc_id").collect()
    held_out = [zlib.crc32(str(doc.doc_id).encode()) % 10 == 0 for doc in docs]
    assert [row.held_out for row in scores] == held_out
    training_texts = [
        doc.text
        for doc, is_held_out in zip(docs, held_out, strict=True)
        if not is_held_out
    ]
    assert_counts_match(scores, [doc.text for doc in docs], training_texts)
    held_out_rows = [row for row in scores if row.held_out]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_edge_case_rows_and_out_of_lexicon_words_are_counted_exactly(spark, model):
    rows = [
        (None, "open"),
        (1, None),
        (2, ""),
        (3, f" OPEN\n{FILLERS[7]} unseen É "),
        (4, "x"),
        (4, "x"),
        (5, f"{random_text(9, 100_000)} close"),
    ]
    scores = (
        model.score(with_clashing_columns(make_documents(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert len(model.lexicon.words) < model.n_words
    assert_counts_match(
        scores, [text for _, text in rows], [text for _, text in TRAINING_ROWS]
    )


def test_skip_gram_features_span_unseen_word_after_save_load(spark, model, tmp_path):
    model.save(str(tmp_path))
    rows = [
        (1, "open zzz close north zzz south"),
        (2, "open zzz south north zzz close"),
    ]
    docs = make_documents(spark, rows)
    original, swapped = (
        MaxentModel.load(spark, str(tmp_path)).score(docs).orderBy("doc_id").collect()
    )
    assert original.base_score == pytest.approx(swapped.base_score)
    assert original.score > swapped.score + 1


def test_out_of_lexicon_words_with_same_prefix_and_suffix_are_distinct_contexts(spark):
    texts = ["stalling north", "stirring south"] * 200 + ["north", "south"] * 100
    settings = MaxentSettings(feature_bits=12, n_listed_words=3)
    model = MaxentModel.train(make_documents(spark, list(enumerate(texts))), settings)
    assert set(model.lexicon.words.to_pylist()) == {maxent.END_TOKEN, "north", "south"}
    docs = make_documents(spark, [(1, "stalling north"), (2, "stirring north")])
    original, swapped = model.score(docs).orderBy("doc_id").collect()
    assert original.score > swapped.score + 0.3


def test_weight_count_scales_with_training_corpus_size(spark):
    corpora = (
        make_documents(spark, [(1, random_text(1, n_words))])
        for n_words in (10, 40_000)
    )
    small, large = (
        MaxentModel.train(docs, MaxentSettings(n_merges=1)) for docs in corpora
    )
    assert (
        len(small.weights)
        < len(maxent.CONTEXT_OFFSETS) * large.n_tokens
        <= len(large.weights)
    )


def test_coalescing_small_shards_does_not_change_weights(spark, monkeypatch):
    docs = make_documents(spark, TRAINING_ROWS)
    hashed_shards = lm_scoring.hashed_shards
    requested_tasks = []
    settings = MaxentSettings(feature_bits=12, n_merges=1, tokens_per_shard=3000)

    def force_one_task_per_shard(df, row_hash, n_tasks):
        requested_tasks.append(n_tasks)
        return hashed_shards(df, row_hash, 8)

    coalesced_model = MaxentModel.train(docs, settings)
    monkeypatch.setattr(lm_scoring, "hashed_shards", force_one_task_per_shard)
    uncoalesced_model = MaxentModel.train(docs, settings)
    assert requested_tasks == [math.ceil(coalesced_model.n_tokens / 3000)] == [2]
    assert np.abs(coalesced_model.weights).max() > 0.1
    np.testing.assert_allclose(
        coalesced_model.weights, uncoalesced_model.weights, atol=1e-6
    )


def test_driver_holds_single_copy_of_weights_during_training(spark):
    docs = make_documents(spark, TRAINING_ROWS)
    tracemalloc.start()
    try:
        model = MaxentModel.train(docs, MaxentSettings(feature_bits=19, n_merges=1))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2 * model.weights.nbytes


def test_subclass_probabilities_sum_to_one_in_every_context(model):
    tokens = model.lexicon.encode(pa.array(["open zzz close"] * maxent.N_SUBCLASSES))
    all_outcomes = tokens._replace(subclasses=np.arange(maxent.N_SUBCLASSES).repeat(4))
    log_probs = maxent.subclass_log_probabilities(
        model.weights, model.lexicon, all_outcomes
    )
    np.testing.assert_allclose(
        np.exp(log_probs).reshape(-1, 4).sum(axis=0), 1, rtol=1e-5
    )
    n_words_with_unknowns = model.n_words + maxent.N_SUBCLASSES
    assert model.lexicon.mass.sum() == pytest.approx(
        model.n_tokens + 0.1 * n_words_with_unknowns
    )


def test_training_and_scoring_handle_empty_input(spark):
    empty_model = MaxentModel.train(make_documents(spark, []), SMALL_SETTINGS)
    assert_counts_match(
        empty_model.score(make_documents(spark, [(1, "a b")])).collect(), ["a b"], []
    )
    assert empty_model.score(make_documents(spark, [])).count() == 0
