"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Weights are learned by FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most
of them exactly zero. Probabilities are then calibrated by temperature scaling on held-out texts.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.frames import collect_bounded
from loanloom.learning.shipping import share
from loanloom.llm.batches import unique_with_counts
from loanloom.llm.columns import text_or_empty, unique_column_name, expand_struct
from loanloom.llm.grouping import hashed_shards, compute_shard_count
from loanloom.llm.model_files import load_arrays, save_arrays
from loanloom.llm.sharded_training import sum_shard_updates
from loanloom.llm.workspace import Workspace

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_SCORE = 0.5
CALIBRATION_EVERY = 5
SHARD_BYTES = 16 * 1024 * 1024
TEMPERATURES = np.geomspace(0.05, 20, 121)

_LETTER_PATTERN = r"\p{L}"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageSettings:
    """Training hyperparameters. `max_examples` caps the distinct training texts per language.

    Document frequencies are computed over all labelled texts, and texts are never truncated.
    """

    max_order: int = 3
    feature_bits: int = 17
    max_examples: int = 4000
    epochs: int = 3
    learning_rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageClassifier:
    """A linear classifier with `weights` indexed by hashed n-gram (like `idf`), then language."""

    languages: tuple[str, ...]
    max_order: int
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its calibrated probability `score`, based only on the full text.

        A text that is null or has no letters gets `und` with score 0, as does every text if the
        model was trained without labels. Ties resolve to the first language in sorted order. Rows
        are scored independently, regardless of id, and without a shuffle.
        """
        return expand_struct(docs, self._prediction(docs.sparkSession))

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        wanted: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the rows, unchanged, that score at least `min_score` in a `wanted` language."""
        temp_column = unique_column_name(docs, "language")
        prediction = F.col(temp_column)
        scored = docs.withColumn(temp_column, self._prediction(docs.sparkSession))
        is_allowed = prediction.lang_pred.isin(
            list(self.languages if wanted is None else wanted)
        )
        return scored.filter(is_allowed & (prediction.score >= min_score)).drop(
            temp_column
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageClassifier:
        saved = load_arrays(spark, path)
        return cls(**saved | {"languages": tuple(saved["languages"].tolist())})

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's hashed n-grams and their L2-normalized sublinear TF-IDF values."""
        for ngrams, counts in _count_ngrams(texts, self.max_order, len(self.idf)):
            tfidf = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(ngrams)
            yield ngrams, tfidf / np.sqrt(tfidf @ tfidf)

    def logits(self, texts: pa.Array) -> np.ndarray:
        rows = [
            tfidf @ self.weights.take(ngrams, 0)
            for ngrams, tfidf in self.features(texts)
        ]
        return np.array(rows, np.float64).reshape(len(texts), len(self.languages))

    def _prediction(self, spark: SparkSession) -> Column:
        unknown = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return unknown
        shared_model = share(spark, self)

        @F.arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            model = shared_model.value
            probs = _softmax(model.logits(texts) / model.temperature)
            labels = pa.array(model.languages).take(probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [labels, probs.max(axis=1)], ["lang_pred", "score"]
            )

        text = text_or_empty()
        return F.when(
            text.rlike(_LETTER_PATTERN), predict.asNondeterministic()(text)
        ).otherwise(unknown)


def train_classifier(
    docs: DataFrame,
    label: str = "lang",
    settings: LanguageSettings = LanguageSettings(),
) -> LanguageClassifier:
    """Train on labelled rows that contain a letter, reading only `text` and the label column."""
    labelled = docs.select(
        text_or_empty().alias("text"), F.col(label).cast("string").alias("lang")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    with Workspace(docs.sparkSession, "language-sample") as workspace:
        sample = _sample_per_language(labelled, settings.max_examples, workspace)
        sizes = sample.groupBy("lang").agg(
            F.sum(F.octet_length("text")).alias("n_bytes")
        )
        sizes = (
            collect_bounded(sizes, MAX_LANGUAGES, "languages")
            .sort_by("lang")
            .to_pydict()
        )
        idf = _compute_idf(labelled, settings)
        weights = np.zeros((len(idf), len(sizes["lang"])), np.float32)
        model = LanguageClassifier(
            tuple(sizes["lang"]), settings.max_order, idf, weights
        )
        if not model.languages:
            return model
        is_holdout = F.col("draw") % CALIBRATION_EVERY == 0
        n_shards = compute_shard_count(sum(sizes["n_bytes"]), SHARD_BYTES)
        model = _fit_weights(model, sample.filter(~is_holdout), n_shards, settings)
        return replace(
            model, temperature=_fit_temperature(model, sample.filter(is_holdout))
        )


def _count_ngrams(
    texts: pa.Array, max_order: int, n_features: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's hashed lowercase character n-grams and their counts."""
    shift = 33 - n_features.bit_length()
    for text in texts:
        code_points = np.frombuffer(
            f" {text.as_py()} ".lower().encode("utf-32-le"), np.uint32
        )
        hashes = [code_points * _HASH_MULTIPLIER]
        for order in range(1, max_order):
            prefixes = hashes[-1][:-1]
            hashes.append(
                ((prefixes ^ (prefixes >> 15)) + code_points[order:]) * _HASH_MULTIPLIER
            )
        yield unique_with_counts(np.concatenate(hashes) >> shift)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_per_language(
    labelled: DataFrame, max_examples: int, workspace: Workspace
) -> DataFrame:
    """Sample the distinct texts with the smallest hashes per language, with their rank in `draw`.

    A hash threshold first downsamples each language to about twice `max_examples`, so that only a
    bounded number of rows are ranked.
    """
    hashed = labelled.withColumn("luck", F.xxhash64("text") / 2.0**64 + 0.5)
    counts = hashed.groupBy("lang").agg(F.approx_count_distinct("luck").alias("n"))
    counts = labelled.sparkSession.createDataFrame(
        collect_bounded(counts, MAX_LANGUAGES, "languages")
    )
    sampled = hashed.join(F.broadcast(counts), "lang").filter(
        f"luck * n <= {2 * max_examples + 50}"
    )
    texts = workspace.store(sampled.dropDuplicates(["lang", "luck"]))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("luck"))
    ranked = texts.select("lang", "luck", rank.alias("draw")).filter(
        f"draw <= {max_examples}"
    )
    return texts.join(workspace.store(ranked), ["lang", "luck"]).select(
        "text", "lang", "draw"
    )


def _compute_idf(labelled: DataFrame, settings: LanguageSettings) -> np.ndarray:
    """Compute smoothed IDF over all texts. An extra final counter holds the document count."""
    n_features = 1 << settings.feature_bits

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            counters[-1] += batch.num_rows
            for ngrams, _ in _count_ngrams(
                batch["text"], settings.max_order, n_features
            ):
                np.add.at(counters, ngrams, 1)
        nonzero = np.flatnonzero(counters)
        yield pa.record_batch({"gram": nonzero, "n": counters[nonzero]})

    partial = labelled.select("text").mapInArrow(
        count_doc_frequencies, "gram bigint, n bigint"
    )
    totals = partial.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counters = np.zeros(n_features + 1)
    counters[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + counters[-1]) / (1 + counters[:-1]))).astype(np.float32)


def _fit_weights(
    model: LanguageClassifier,
    examples: DataFrame,
    n_shards: int,
    settings: LanguageSettings,
) -> LanguageClassifier:
    """Run FTRL on every shard from a shared state, averaging the states after each epoch."""
    shards = hashed_shards(examples, F.xxhash64("draw"), n_shards)
    state = np.zeros((len(model.idf), 2, len(model.languages)), np.float32)
    for _ in range(settings.epochs):
        shared_state = share(examples.sparkSession, (model, state))

        def compute_update(rows: pa.Table, shared_state=shared_state) -> np.ndarray:
            base_model, initial_state = shared_state.value
            return (
                _run_ftrl_pass(base_model, initial_state.copy(), rows, settings)
                - initial_state
            )

        state = (
            state + sum_shard_updates(shards, compute_update, state.shape) / n_shards
        )
        shared_state.destroy()
    return replace(model, weights=_compute_ftrl_weights(state, settings))


def _run_ftrl_pass(
    model: LanguageClassifier,
    state: np.ndarray,
    rows: pa.Table,
    settings: LanguageSettings,
) -> np.ndarray:
    """Run one online pass. `state` holds the sums of adjusted and squared gradients per weight."""
    rows = rows.sort_by([("draw", "descending"), ("lang", "ascending")])
    labels = pc.index_in(rows["lang"], pa.array(model.languages)).to_pylist()
    for (ngrams, tfidf), label in zip(
        model.features(rows["text"]), labels, strict=True
    ):
        active_state = state.take(ngrams, 0)
        weights = _compute_ftrl_weights(active_state, settings)
        errors = _softmax(tfidf @ weights)
        errors[label] -= 1
        gradients = np.outer(tfidf, errors)
        grad_sq_sums = active_state[:, 1] + gradients**2
        sigma = (
            np.sqrt(grad_sq_sums) - np.sqrt(active_state[:, 1])
        ) / settings.learning_rate
        active_state[:, 0] += gradients - sigma * weights
        active_state[:, 1] = grad_sq_sums
        state[ngrams] = active_state
    return state


def _compute_ftrl_weights(state: np.ndarray, settings: LanguageSettings) -> np.ndarray:
    """Return the weights that minimize the linearized cumulative loss plus elastic-net penalty."""
    grad_sums, grad_sq_sums = state[:, 0], state[:, 1]
    curvature = (
        settings.smoothing + np.sqrt(grad_sq_sums)
    ) / settings.learning_rate + settings.l2
    return (np.clip(grad_sums, -settings.l1, settings.l1) - grad_sums) / curvature


def _fit_temperature(model: LanguageClassifier, examples: DataFrame) -> float:
    """Return the temperature that minimizes log loss on held-out examples.

    Targets are smoothed by one pseudo-example, as in Platt scaling, so that a perfectly classified
    sample does not drive the temperature to zero.
    """
    shared_model = share(examples.sparkSession, model)
    smoothing = 1 / (examples.count() + 1)
    if smoothing == 1:
        return 1.0

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits, languages = (
                shared_model.value.logits(batch["text"]),
                shared_model.value.languages,
            )
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            targets = (1 - smoothing) * np.eye(len(languages))[
                labels
            ] + smoothing / len(languages)
            scaled = (logits / temperature for temperature in TEMPERATURES)
            losses = [
                np.logaddexp.reduce(z, axis=1).sum() - (targets * z).sum()
                for z in scaled
            ]
            yield pa.record_batch({"temperature": TEMPERATURES, "loss": losses})

    partial = examples.mapInArrow(compute_losses, "temperature double, loss double")
    totals = partial.groupBy("temperature").agg(F.sum("loss").alias("loss"))
    return totals.orderBy("loss", "temperature").first().temperature
