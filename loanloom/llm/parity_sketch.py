"""Parity sketches of shingle sets, used to bound Jaccard similarity.

Each shingle is XOR-ed into one bucket of a sketch. Shingles common to two sets cancel out, so the
number of differing buckets is a lower bound on the size of their symmetric difference. Buckets
are 64-bit segments in the sketch that generates join keys, and single bits in the compact sketch
that filters candidate pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from loanloom.llm.batches import (
    splitmix64,
    unique_with_counts,
    split_words,
    lengths_to_offsets,
)

FIRST_BAND_LIMIT = 96
BITS_PER_SHINGLE = 8

_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct `width`-word shingles.

    A text with fewer than `width` words forms a single shingle, or none if it has no words.
    """
    words = split_words(texts)
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    shingles = _hash_shingles(word_hashes, width)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            yield unique_with_counts(shingles[start : end - width + 1])[0]
        else:
            yield _hash_shingles(word_hashes[start:end], max(end - start, 1))


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    shingles = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingles = shingles * _HASH_STEP + word_hashes[offset : offset + len(shingles)]
    return splitmix64(shingles)


@dataclass(frozen=True)
class Similarity:
    """Match rule: Jaccard similarity of at least `percent` between `width`-word shingle sets."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")

    def within_reach(self, distance, size_a, size_b):
        """Return whether sets of these sizes match, given a symmetric difference of `distance`.

        Accepts numbers, arrays or columns. If `distance` is a lower bound, a true result only
        indicates a possible match.
        """
        return (100 + self.percent) * distance <= (100 - self.percent) * (
            size_a + size_b
        )

    @property
    def growth(self) -> int:
        """The growth factor between the size limits of consecutive bands."""
        return max(3, math.ceil(100 / self.percent))

    def bands(self, size: int) -> list[int]:
        """Return the size limit of a set's band, and of the next band if it may contain a match."""
        growth, limit = self.growth, FIRST_BAND_LIMIT
        while limit < size:
            limit *= growth
        return (
            [limit, limit * growth]
            if size + self._max_distance(size) > limit
            else [limit]
        )

    def keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Build a set's join keys in a band from its most populated segments and their indices.

        Matching sets differ in at most `_max_distance` segments and rank their identical segments
        in the same order. By the pigeonhole principle they share more keys than either may drop
        (see `spare`).
        """
        n_segments = self._n_keys(band) * 5 // 4
        segment_ids = ((shingles >> 32) * np.uint64(n_segments) >> 32).astype(np.intp)
        sketch = np.zeros(n_segments, np.uint64)
        np.bitwise_xor.at(sketch, segment_ids, shingles)
        counts = np.bincount(segment_ids, minlength=n_segments).astype(np.uint8)
        top_segments = np.argsort(~counts, kind="stable")[: self._n_keys(len(shingles))]
        return (
            sketch[top_segments]
            + (top_segments + n_segments).astype(np.uint64) * _HASH_STEP
        )

    def spare(self, size: int) -> int:
        """Return how many of its most frequent join keys a set can drop without missing a match."""
        return self._surplus(-(-size * self.percent // 100))

    def _max_distance(self, size: int) -> int:
        return size * (100 - self.percent) // self.percent

    def _n_keys(self, size: int) -> int:
        return self._max_distance(size) + 1 + self._surplus(size) if size else 0

    @staticmethod
    def _surplus(size: int) -> int:
        """Return the number of redundant keys, added so hot keys from common text can be dropped."""
        return min(size * 3 // 5, 12 + size // 20)


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """Return one parity bit per shingle bucket as 64-bit words, with a power-of-two bit count."""
    n_bits = max(64, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    counts = np.bincount(
        (shingles % np.uint64(n_bits)).astype(np.intp), minlength=n_bits
    )
    return np.packbits(counts & 1).view(np.uint64)


class BitSketches:
    """Variable-width bit sketches. XOR-folding a sketch gives a narrower one for the same set."""

    def __init__(self, sketches: pa.ListArray):
        self._sketches = sketches
        self._widths = sketches.value_lengths().to_numpy()
        self._folded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def distances(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return Hamming distances from one sketch to others, all folded to their minimum width."""
        row_indices, bits = self._at_width(
            min(self._widths[index], self._widths[other_indices].min())
        )
        differences = bits[row_indices[other_indices]] ^ bits[row_indices[index]]
        return np.bitwise_count(differences).sum(axis=1, dtype=np.int64)

    def _at_width(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Fold all sufficiently wide sketches to `width`; return their row indices and the matrix."""
        if width not in self._folded:
            is_foldable = self._widths >= width
            words = (
                self._sketches.filter(is_foldable).flatten().to_numpy().view(np.uint64)
            )
            fold_offsets = lengths_to_offsets(self._widths[is_foldable] // width)[:-1]
            bits = np.bitwise_xor.reduceat(words.reshape(-1, width), fold_offsets)
            self._folded[width] = is_foldable.cumsum() - 1, bits
        return self._folded[width]
