"""Per-batch numerical routines for a hashed maximum-entropy language model.

The softmax is factored (Goodman, 2001): a word's probability is the product of its class
probability, its subclass probability within the class, and its relative frequency within the
subclass. The first two factors are conditioned on the preceding words through n-gram and
skip-gram features hashed into a single weight table (Mikolov et al., 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loanloom.llm.batches import EncodedWords, split_words

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
PSEUDO_COUNT = 0.1

# Number of classes, and of subclasses per class. The most frequent words each get a dedicated
# subclass; other words are bucketed into the remaining ones by suffix and prefix.
BRANCHES = 16
N_SUBCLASSES = BRANCHES**2
N_TOP_WORDS = N_SUBCLASSES // 2

# Lookback offsets for each feature: bigram, trigram, and bigrams that skip one and two words.
CONTEXT_OFFSETS = ((1,), (1, 2), (2,), (3,))
TOKENS_PER_STEP = 2048

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ONES = np.ones(BRANCHES, np.float32)
_MAX_LOGIT = 40


class TokenBatch(NamedTuple):
    """Encoded model input. `counts` aligns with the distinct words; out-of-lexicon words get 0."""

    words: EncodedWords
    counts: np.ndarray
    ids: np.ndarray
    subclasses: np.ndarray


def tokenise(texts: pa.Array) -> EncodedWords:
    """Split each text into words and append the end token."""
    words = split_words(texts)
    return EncodedWords(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN], words.distinct.type)]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def spelling_subclasses(words: pa.Array) -> np.ndarray:
    """Assign each word to a shared subclass based on its spelling.

    The last two bytes determine the class, and the first two the subclass within it.
    """

    def hash_byte_pair(start: int, stop: int, n_buckets: int) -> np.ndarray:
        pairs = pc.binary_slice(padded, start, stop).cast(pa.binary(2))
        codes = np.frombuffer(pairs.buffers()[1], np.uint16, len(pairs))
        return (codes * _HASH_MULTIPLIER >> 16) % n_buckets

    padded = pc.ascii_rpad(words, 2).cast(pa.binary())
    classes = hash_byte_pair(
        -2, np.iinfo(np.int32).max, (N_SUBCLASSES - N_TOP_WORDS) // BRANCHES
    )
    return (N_TOP_WORDS + classes * BRANCHES + hash_byte_pair(0, 2, BRANCHES)).astype(
        np.int32
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a nonzero hash of each word. 0 is reserved for padding before the start of a text."""
    hashes = map(
        xxhash.xxh32_intdigest, words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.maximum(np.fromiter(hashes, np.uint32, len(words)), 1)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words and their counts in descending order, plus per-subclass totals.

    A subclass's total (`mass`) includes one pseudo-count per word and one for unseen words.
    """

    words: pa.Array
    counts: np.ndarray
    mass: np.ndarray

    def encode(self, texts: pa.Array) -> TokenBatch:
        """Encode texts, using each word's hash as its ID whether or not it is in the lexicon."""
        words = tokenise(texts)
        ranks = (
            pc.index_in(words.distinct, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        subclasses = np.where(
            ranks < min(N_TOP_WORDS, len(self.words)),
            ranks,
            spelling_subclasses(words.distinct),
        )
        ids = hash_words(words.distinct)
        counts = np.append(self.counts, 0)[ranks]
        return TokenBatch(words, counts, ids[words.codes], subclasses[words.codes])

    def biases(self) -> np.ndarray:
        """Return log priors for the classes (row 0) and for the subclasses within each class.

        With these biases, zero weights give a unigram model.
        """
        mass_by_class = self.mass.reshape(BRANCHES, BRANCHES)
        masses = np.vstack([mass_by_class.sum(axis=1), mass_by_class])
        return np.log(masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)


def subclass_log_probabilities(
    weights: np.ndarray, lexicon: Lexicon, tokens: TokenBatch
) -> np.ndarray:
    """Return the natural log probability of each token's subclass given its context."""
    log_probs = np.zeros(len(tokens.ids))
    for batch_slice, _, probs, target_indices in _iter_softmax_batches(
        weights, lexicon, tokens
    ):
        log_probs[batch_slice] += np.log(probs.ravel()[target_indices])
    return log_probs


def apply_gradient_steps(
    weights: np.ndarray,
    feature_counts: np.ndarray,
    lexicon: Lexicon,
    tokens: TokenBatch,
) -> None:
    """Run mini-batch SGD on the log loss, updating `weights` and `feature_counts` in place.

    A row's learning rate decays with the square root of its cumulative count and with its count
    in the mini-batch, which keeps the rows of very frequent contexts from overshooting.
    """
    # A complex view updates two weights per addition, which halves the scattered writes.
    packed_weights = weights.view(np.complex64).ravel()
    lanes = np.arange(BRANCHES // 2)
    for _, rows, gradients, target_indices in _iter_softmax_batches(
        weights, lexicon, tokens
    ):
        gradients.ravel()[target_indices] -= 1
        old_counts = feature_counts[rows]
        np.add.at(feature_counts, rows.ravel(), 1.0)
        new_counts = feature_counts[rows]
        rates = (
            -1 / (16 + 2 * np.sqrt(new_counts) + (new_counts - old_counts) / 2)
        ).astype(np.float32)
        for feature_rows, feature_rates in zip(rows, rates, strict=True):
            deltas = (gradients * feature_rates[:, None]).view(np.complex64)
            np.add.at(
                packed_weights,
                ((feature_rows * len(lanes))[:, None] + lanes).ravel(),
                deltas.ravel(),
            )


def _iter_softmax_batches(
    weights: np.ndarray, lexicon: Lexicon, tokens: TokenBatch
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Compute the class softmax and then the subclass softmax for each mini-batch of tokens.

    Yields the token slice, the features' weight row indices, the predicted probabilities, and
    the flat indices of the targets within those probabilities.
    """
    contexts = _hash_contexts(tokens)
    biases = lexicon.biases()
    shift = 33 - len(weights).bit_length()
    for start in range(0, len(tokens.ids), TOKENS_PER_STEP):
        batch_slice = slice(start, start + TOKENS_PER_STEP)
        classes, subclass_offsets = np.divmod(
            tokens.subclasses[batch_slice].astype(np.uint32), BRANCHES
        )
        for softmax_ids, targets in (
            (np.zeros_like(classes), classes),
            (classes + 1, subclass_offsets),
        ):
            rows = (
                (contexts[:, batch_slice] + softmax_ids) * _HASH_MULTIPLIER >> shift
            ).astype(np.intp)
            logits = biases.take(softmax_ids, 0)
            for feature_rows in rows:
                logits += weights.take(feature_rows, 0)
            probs = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
            probs /= (probs @ _ONES)[:, None]
            yield batch_slice, rows, probs, np.arange(len(targets)) * BRANCHES + targets


def _hash_contexts(tokens: TokenBatch) -> np.ndarray:
    """Return a context hash per feature and token. Positions before a text's start use ID 0."""
    offsets = tokens.words.offsets
    positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
    contexts = np.empty((len(CONTEXT_OFFSETS), len(positions)), np.uint32)
    for feature_index, distances in enumerate(CONTEXT_OFFSETS):
        hashes = np.uint32(feature_index << 28)
        for distance in distances:
            hashes = (
                hashes + np.roll(tokens.ids, distance) * (positions >= distance)
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 15
        contexts[feature_index] = hashes
    return contexts
