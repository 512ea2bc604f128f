"""Distributed training and text scoring for a maximum-entropy language model.

Only bounded-size data is broadcast: the hashed weights and a lexicon of the most frequent words.
The full vocabulary grows with the corpus, so it stays a DataFrame and rare words are joined to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.learning.shipping import share
from loanloom.llm import maxent
from loanloom.llm.batches import lengths_to_offsets, slice_text_batches
from loanloom.llm.columns import text_or_empty
from loanloom.llm.grouping import hashed_shards, compute_shard_count
from loanloom.llm.maxent import PSEUDO_COUNT, Lexicon
from loanloom.llm.model_files import load_arrays, save_arrays
from loanloom.llm.sharded_training import sum_shard_updates_chunked
from loanloom.llm.workspace import Workspace, materialize

_PARTIAL_SCORES_SCHEMA = """n_tokens bigint, n_listed bigint, listed_logs double, context_logs double,
    unlisted array<string>"""

# Each task holds a few copies of the weights; one copy takes 32 MiB at the upper bound.
MIN_FEATURE_BITS = 17
MAX_FEATURE_BITS = 19


@dataclass(frozen=True)
class MaxentSettings:
    """Settings for training, which makes one pass over the corpus in `n_merges` steps.

    The weight table has `2 ** feature_bits` rows. By default it is sized for one row per feature
    per training token, clamped between `MIN_FEATURE_BITS` and `MAX_FEATURE_BITS`. Features whose
    hashes collide share a row.
    """

    feature_bits: int | None = None
    n_listed_words: int = 1 << 18
    n_merges: int = 3
    tokens_per_shard: int = 4_000_000


class MaxentModel:
    """Hashed `weights` plus a `vocabulary` of `word`, spelling-based `subclass` and count `n`."""

    def __init__(self, vocabulary: DataFrame, weights: np.ndarray, n_listed_words: int):
        self.vocabulary = vocabulary
        self.weights = weights
        self.n_listed_words = n_listed_words
        totals = vocabulary.groupBy("subclass").agg(F.sum("n"), F.count("*")).collect()
        self.n_tokens = sum(n_tokens for _, n_tokens, _ in totals)
        self.n_words = sum(n_words for _, _, n_words in totals)
        mass = np.full(maxent.N_SUBCLASSES, PSEUDO_COUNT)
        for subclass, n_tokens, n_words in totals:
            mass[subclass] += n_tokens + PSEUDO_COUNT * n_words
        self.lexicon = _build_lexicon(_get_top_words(vocabulary, n_listed_words), mass)

    @classmethod
    def train(
        cls, docs: DataFrame, settings: MaxentSettings = MaxentSettings()
    ) -> MaxentModel:
        """Build the vocabulary and train on every token. Null text is treated as empty.

        In each step, every shard runs gradient descent from the same weights. The deltas for each
        weight row are then averaged, weighted by how often each shard saw that feature. A delta
        is as large as the weight table, so small shards share a task that emits only their sum.
        """
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        vocabulary = materialize(_count_words(texts), "vocabulary")
        bits = (
            _choose_feature_bits(vocabulary)
            if settings.feature_bits is None
            else settings.feature_bits
        )
        weights = np.zeros((1 << bits, maxent.BRANCHES), np.float32)
        model = cls(vocabulary, weights, settings.n_listed_words)
        hashed_texts = texts.select("text", F.xxhash64("doc_id", "text").alias("luck"))
        tokens_per_merge = model.n_tokens // settings.n_merges
        n_shards = compute_shard_count(tokens_per_merge, settings.tokens_per_shard)
        n_tasks = max(1, math.ceil(tokens_per_merge / settings.tokens_per_shard))
        sharded = hashed_texts.withColumn(
            "shard_no", F.pmod(F.xxhash64("luck"), F.lit(n_shards))
        )
        feature_counts = np.zeros(len(weights))
        for step in range(settings.n_merges):
            step_texts = sharded.filter(
                F.pmod("luck", F.lit(settings.n_merges)) == step
            )
            model._learn(step_texts, n_tasks, feature_counts)
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the log10 probability (`score`) and `perplexity` of each row's full text.

        The other output columns are `doc_id`, `n_tokens`, `n_known` (tokens seen in training),
        `train_tokens` and `base_score` (a smoothed unigram baseline). Text is split on ASCII
        whitespace, A-Z are lowercased, and an end token is appended; null or empty text has only
        the end token. An out-of-vocabulary word is scored as its subclass's unknown word. Rows
        are scored independently, even if their IDs are null or duplicated. Other input columns
        are ignored.
        """
        log_denominator = math.log10(self.n_tokens + PSEUDO_COUNT * (self.n_words + 1))
        oov_log_count = math.log10(PSEUDO_COUNT)
        with Workspace(docs.sparkSession, "scoring") as workspace:
            with self._broadcast() as broadcasts:
                partial_scores = workspace.store(
                    _compute_partial_scores(docs, broadcasts)
                )
            rare_words = partial_scores.selectExpr(
                "row_no", "explode(unlisted) AS word"
            )
            rare_by_row = rare_words.join(self.vocabulary, "word").groupBy("row_no")
            rare_totals = rare_by_row.agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("n") + PSEUDO_COUNT)).alias("rare_logs"),
            )
            joined = partial_scores.join(rare_totals, "row_no", "left").fillna(
                0, ["n_rare", "rare_logs"]
            )
            n_known = F.col("n_listed") + F.col("n_rare")
            log_count_sum = (
                F.expr("listed_logs + rare_logs")
                + (F.col("n_tokens") - n_known) * oov_log_count
            )
            score = log_count_sum + F.col("context_logs")
            scores = joined.select(
                "doc_id",
                "n_tokens",
                n_known.alias("n_known"),
                F.lit(self.n_tokens).cast("bigint").alias("train_tokens"),
                (log_count_sum - F.col("n_tokens") * log_denominator).alias(
                    "base_score"
                ),
                score.alias("score"),
                F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
            )
            return materialize(scores, "scores")

    def save(self, path: str) -> None:
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        values = {"weights": self.weights, "n_listed_words": self.n_listed_words}
        save_arrays(self.vocabulary.sparkSession, f"{path}/weights", values)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MaxentModel:
        vocabulary = spark.read.parquet(f"{path}/vocabulary")
        return cls(vocabulary, **load_arrays(spark, f"{path}/weights"))

    def _learn(
        self, texts: DataFrame, n_tasks: int, feature_counts: np.ndarray
    ) -> None:
        """Run one distributed training step, updating the weights and `feature_counts` in place."""

        def compute_weighted_deltas(table: pa.Table) -> np.ndarray:
            lexicon, initial_weights, initial_counts = (bc.value for bc in broadcasts)
            total = np.zeros((len(initial_weights), maxent.BRANCHES + 1))
            for shard_no in np.unique(table["shard_no"]):
                shard = table.filter(pc.equal(table["shard_no"], shard_no)).sort_by(
                    "luck"
                )
                weights = initial_weights.copy()
                counts = initial_counts.copy()
                for batch in slice_text_batches(shard.to_batches()):
                    maxent.apply_gradient_steps(
                        weights, counts, lexicon, lexicon.encode(batch["text"])
                    )
                shard_counts = (counts - initial_counts).astype(np.float32)
                weights -= initial_weights
                weights *= shard_counts[:, None]
                total[:, :-1] += weights
                total[:, -1] += shard_counts
            return total

        tasks = hashed_shards(texts, F.col("shard_no"), n_tasks)
        with self._broadcast(feature_counts) as broadcasts:
            for rows, sums in sum_shard_updates_chunked(
                tasks, compute_weighted_deltas, maxent.BRANCHES + 1
            ):
                self.weights[rows] += sums[:, :-1] / np.maximum(sums[:, -1:], 1)
                feature_counts[rows] += sums[:, -1]

    @contextmanager
    def _broadcast(self, *extra_arrays: np.ndarray) -> Iterator[list[Broadcast]]:
        """Broadcast the lexicon, weights and extra arrays, destroying the broadcasts on exit.

        Each array is broadcast separately to avoid copying it.
        """
        spark = self.vocabulary.sparkSession
        array_broadcasts = map(
            spark.sparkContext.broadcast, (self.weights, *extra_arrays)
        )
        broadcasts = [share(spark, self.lexicon), *array_broadcasts]
        try:
            yield broadcasts
        finally:
            for bc in broadcasts:
                bc.destroy()


def _compute_partial_scores(docs: DataFrame, broadcasts: list[Broadcast]) -> DataFrame:
    """Compute each text's score terms, except the counts of out-of-lexicon (`unlisted`) words."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sums = _sum_scores_by_text(*(bc.value for bc in broadcasts), batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], **sums})

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(_PARTIAL_SCORES_SCHEMA)]
    )
    return texts.mapInArrow(score_batches, schema).withColumn(
        "row_no", F.monotonically_increasing_id()
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = maxent.tokenise(batch["text"])
            subclasses = maxent.spelling_subclasses(words.distinct)
            yield pa.record_batch(
                {
                    "word": words.distinct,
                    "subclass": subclasses,
                    "n": np.bincount(words.codes),
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_batch_words, "word string, subclass int, n bigint"
    )
    return partial_counts.groupBy("word", "subclass").agg(F.sum("n").alias("n"))


def _choose_feature_bits(vocabulary: DataFrame) -> int:
    n_features = len(maxent.CONTEXT_OFFSETS) * (
        vocabulary.agg(F.sum("n")).first()[0] or 0
    )
    return min(max(n_features.bit_length(), MIN_FEATURE_BITS), MAX_FEATURE_BITS)


def _get_top_words(vocabulary: DataFrame, max_words: int) -> pa.Table:
    """Return up to `max_words` words, most frequent first, dropping ties that cross the limit.

    The count histogram is safe to collect: it has fewer than sqrt(2 * n_tokens) rows.
    """
    histogram = vocabulary.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    cutoff_index = np.searchsorted(
        np.cumsum(histogram["count"].to_numpy()), max_words, side="right"
    )
    cutoff_count = np.append(histogram["n"].to_numpy(), 0)[cutoff_index]
    top_words = vocabulary.filter(F.col("n") > int(cutoff_count)).toArrow()
    return top_words.sort_by([("n", "descending"), ("word", "ascending")])


def _build_lexicon(word_counts: pa.Table, mass: np.ndarray) -> Lexicon:
    """Build the lexicon, moving the top words' mass from spelling-based to dedicated subclasses."""
    top_words = word_counts.slice(0, maxent.N_TOP_WORDS)
    top_word_mass = top_words["n"].to_numpy() + PSEUDO_COUNT
    np.subtract.at(mass, top_words["subclass"].to_numpy(), top_word_mass)
    mass[: len(top_word_mass)] += top_word_mass
    mass = np.maximum(mass, PSEUDO_COUNT)
    return Lexicon(
        word_counts["word"].combine_chunks(), word_counts["n"].to_numpy(), mass
    )


def _sum_scores_by_text(lexicon: Lexicon, weights: np.ndarray, texts: pa.Array) -> dict:
    tokens = lexicon.encode(texts)
    distinct, codes, offsets = tokens.words
    in_lexicon = tokens.counts[codes] > 0
    log_counts = np.log10(tokens.counts + PSEUDO_COUNT)[codes]
    context_scores = maxent.subclass_log_probabilities(
        weights, lexicon, tokens
    ) / math.log(10)
    context_scores -= np.log10(lexicon.mass)[tokens.subclasses]
    n_tokens = np.diff(offsets)
    n_listed = np.add.reduceat(in_lexicon, offsets[:-1], dtype=np.int64)
    return {
        "n_tokens": n_tokens,
        "n_listed": n_listed,
        "listed_logs": np.add.reduceat(log_counts * in_lexicon, offsets[:-1]),
        "context_logs": np.add.reduceat(context_scores, offsets[:-1]),
        "unlisted": pa.ListArray.from_arrays(
            lengths_to_offsets(n_tokens - n_listed), distinct.take(codes[~in_lexicon])
        ),
    }
