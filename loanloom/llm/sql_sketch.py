"""Spark SQL expressions for the shingle sets and parity sketches of `parity_sketch`.

The hash functions differ, but the pairwise guarantees are the same, so both find the same matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.llm.columns import let
from loanloom.llm.parity_sketch import Similarity

# Gives a bit sketch at least four bits per shingle, even at the band's size limit.
SHINGLES_PER_WORD = 16

_MAX_ARRAY_SIZE = 2**31
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def shingle_set(text: Column, width: int) -> Column:
    """Return the sorted, distinct 64-bit hashes of a text's `width`-word shingles.

    A text with fewer than `width` words yields a single shingle, or none if it has no words.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        hashes = F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, width))
        )
        return F.when(
            F.size(words) > 0, F.sort_array(F.array_distinct(hashes))
        ).otherwise(words)

    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return let(
        F.transform(words, lambda word: F.xxhash64(_ascii_lower(word))), hash_shingles
    )


def size_band(size: Column, similarity: Similarity) -> Column:
    """Return the upper limit of the size band that contains `size`."""
    limits = similarity.bands(0)
    while limits[-1] < _MAX_ARRAY_SIZE:
        limits.append(limits[-1] * similarity.growth)
    return F.filter(F.array(*map(F.lit, limits)), lambda limit: limit >= size)[0]


def map_bands(
    shingles: Column, similarity: Similarity, sketch: Callable[[Column], Column]
) -> Column:
    """Apply `sketch` to the set's size band, and to the next band if it could contain a match."""
    size = F.size(shingles).cast("bigint")

    def get_candidate_bands(band: Column) -> Column:
        overlaps_next = size + _max_distance(size, similarity) > band
        return F.when(overlaps_next, F.array(band, band * similarity.growth)).otherwise(
            F.array(band)
        )

    return F.transform(
        let(size_band(size, similarity), get_candidate_bands), lambda band: sketch(band)
    )


def keys(shingles: Column, band: Column, similarity: Similarity) -> Column:
    """Build join keys by hashing each of the set's largest segments in a band with its index."""
    n_keys = _n_keys(F.size(shingles).cast("bigint"), similarity).cast("int")

    def hash_largest_segments(offsets: Column) -> Column:
        n_segments = F.size(offsets).cast("bigint") - 1
        sort_keys = _map_segments(
            offsets, lambda i: i - (offsets[i + 1] - offsets[i]) * n_segments
        )
        top_sort_keys = F.slice(F.sort_array(sort_keys), 1, n_keys)
        indices = F.transform(
            top_sort_keys, lambda key: F.pmod(key, n_segments).cast("int")
        )
        return F.transform(
            indices,
            lambda i: F.xxhash64(n_segments, i, _slice_segment(shingles, offsets, i)),
        )

    return let(
        _segment_offsets(shingles, _div(_n_keys(band, similarity) * 5, 4)),
        hash_largest_segments,
    )


def spare(size: Column, similarity: Similarity) -> Column:
    """Return how many of its most frequent join keys a set can drop without missing a match."""
    return _surplus(_div(size * similarity.percent + 99, 100))


def bit_sketch(shingles: Column, band: Column) -> Column:
    """Return the parity of the shingle count at each bit of a band, packed into 64-bit words."""

    def toggle_bit(bits: Column, shingle: Column) -> Column:
        bit_index = shingle.bitwiseAND(63).cast("int")
        return bits.bitwiseXOR(F.call_function("shiftleft", _long(1), bit_index))

    def pack_words(offsets: Column) -> Column:
        return _map_segments(
            offsets,
            lambda i: F.aggregate(
                _slice_segment(shingles, offsets, i), _long(0), toggle_bit
            ),
        )

    return let(_segment_offsets(shingles, _div(band, SHINGLES_PER_WORD)), pack_words)


def hamming_distance(left: Column, right: Column) -> Column:
    differences = F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(differences, _long(0), lambda total, n_bits: total + n_bits)


def _ascii_lower(word: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster, but is only safe for pure ASCII words."""
    translated = F.translate(word, _UPPER_CASE, _UPPER_CASE.lower())
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
        translated
    )


def _segment_offsets(shingles: Column, n_segments: Column) -> Column:
    """Return the offset of each equal-width hash range in sorted shingles, plus the end offset.

    Each range gets an even marker, which sorts just before the odd markers of its shingles.
    """

    def compute_offsets(n: Column) -> Column:
        def to_odd_marker(shingle: Column) -> Column:
            return F.shiftright((F.shiftright(shingle, 32) + 2**31) * n, 32) * 2 + 1

        even_markers = F.sequence(_long(0), 2 * n, _long(2))
        markers = F.sort_array(
            F.concat(F.transform(shingles, to_odd_marker), even_markers)
        )
        offsets = F.transform(
            markers,
            lambda marker, i: F.when(marker % 2 == 0, i - F.shiftright(marker, 1)),
        )
        return F.filter(offsets, lambda offset: offset.isNotNull()).cast("array<int>")

    return let(n_segments, compute_offsets)


def _map_segments(offsets: Column, func: Callable[[Column], Column]) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size(offsets) - 2), func)


def _slice_segment(shingles: Column, offsets: Column, index: Column) -> Column:
    return F.slice(shingles, offsets[index] + 1, offsets[index + 1] - offsets[index])


def _max_distance(size: Column, similarity: Similarity) -> Column:
    return _div(size * (100 - similarity.percent), similarity.percent)


def _n_keys(size: Column, similarity: Similarity) -> Column:
    return F.when(
        size > 0, _max_distance(size, similarity) + 1 + _surplus(size)
    ).otherwise(0)


def _surplus(size: Column) -> Column:
    return F.least(_div(size * 3, 5), 12 + _div(size, 20))


def _div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, _long(divisor))


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")
