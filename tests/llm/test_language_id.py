import zlib

import numpy as np
import pytest

from loanloom.llm import queries
from loanloom.llm.language_id import (
    LanguageClassifier,
    LanguageSettings,
    train_classifier,
)
from tests.llm.corpora import make_documents, random_text, with_clashing_columns

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдежз"}
SMALL_SETTINGS = LanguageSettings(feature_bits=12, max_examples=30, epochs=2)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (i, random_text(i, 20, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for i in range(50)
    ]
    edge_cases = [
        (1, None, "aa"),
        (2, "123", "xx"),
        (None, "no label", None),
        *[rows[0]] * 20,
    ]
    return with_clashing_columns(make_documents(spark, rows + edge_cases))


@pytest.fixture(scope="module")
def classifier(examples):
    return train_classifier(examples, settings=SMALL_SETTINGS)


def test_held_out_documents_are_identified_with_calibrated_scores(spark, data_dir):
    labels = dict(
        queries.read_documents(spark, data_dir).select("doc_id", "lang").collect()
    )
    rows = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows])
    assert accuracy >= 0.98
    assert abs(np.mean([row.score for row in held_out_rows]) - accuracy) < 0.03


def test_predictions_for_edge_case_texts(spark, classifier):
    mixed_text = f"{random_text(1, 5, ALPHABETS['aa'])} {random_text(2, 100_000, ALPHABETS['cc'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (None, "ABBA CAB DAD", "bb"),
        (5, mixed_text),
        (2, ""),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    predictions = classifier.identify(docs).collect()
    assert classifier.languages == ("aa", "bb", "cc")
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "aa",
        "cc",
        "und",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and 0.5 < predictions[
        3
    ].score <= 1
    filtered = classifier.keep_identified(docs, wanted=["cc"])
    assert filtered.columns == docs.columns and [
        row.doc_id for row in filtered.collect()
    ] == [5]
    assert classifier.identify(make_documents(spark, [])).count() == 0


def test_l1_penalty_zeroes_weights(examples, classifier):
    high_l1_settings = LanguageSettings(
        feature_bits=12, max_examples=30, epochs=2, l1=0.1
    )
    n_weights = np.count_nonzero(
        train_classifier(examples, settings=high_l1_settings).weights
    )
    assert 0 < n_weights < np.count_nonzero(classifier.weights) / 3


def test_model_is_unchanged_by_repartitioning_and_save_load(
    spark, examples, classifier, tmp_path
):
    train_classifier(examples.repartition(5), settings=SMALL_SETTINGS).save(
        spark, str(tmp_path / "model")
    )
    loaded = LanguageClassifier.load(spark, str(tmp_path / "model"))
    assert (loaded.languages, loaded.temperature) == (
        classifier.languages,
        classifier.temperature,
    )
    np.testing.assert_allclose(loaded.weights, classifier.weights, atol=1e-5)


def test_predicts_undetermined_when_trained_without_labels(spark):
    docs = make_documents(spark, [(1, "some words")])
    assert train_classifier(docs).identify(docs).select(
        "lang_pred", "score"
    ).first() == ("und", 0)
