"""License detection using the Dice coefficient between passage and template word bigrams."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql import text_literal
from loanloom.llm.columns import let, text_or_empty, expand_struct
from loanloom.llm.license_templates import TEMPLATES, LicenseTemplate

MIN_DICE = 0.8

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Zero-width match after a sentence or line, so splitting on it preserves every character.
_SEGMENT_BOUNDARY_PATTERN = r"(?<=[.!?]\s|\n)"
_TRIM_CHARS = " \t\n\x0b\x0c\r"
_ROUNDING_TOLERANCE = 1e-9

# A span covers segments `first` through `last`, or word offsets [`begin`, `end`). Its distinct
# bigrams are split into `known` (found in any template) and `foreign` (found in none).
_SPANS_SCHEMA = """array<struct<first: int, last: int, begin: int, end: int,
    known: array<string>, foreign: array<string>>>"""
# Field order makes matches sort by Dice descending, then license name, then length descending.
_MATCHES_SCHEMA = """array<struct<order: double, license: string, brevity: int, dice: double,
    first: int, last: int, begin: int, end: int>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add each document's `license_matches`, plus the `license` and `dice` of its best match.

    Text is split into segments at line and sentence boundaries. Every span of consecutive
    segments, up to the whole text, is lowercased, tokenized and compared with the templates. A
    span matches its most similar template if their Dice coefficient is at least `min_dice`.
    Matches are structs of `license`, `dice` and `passage`, sorted by Dice descending and then by
    license name. Null, empty and unmatched texts get nulls and an empty array.

    Overlapping matches are deduplicated: a match is dropped if a higher-ranked one covers at
    least half of its words, or overlaps it and has the same license.

    Pruning is lossless. Texts with no anchor words are skipped, and the rest are compared only
    with templates that share enough bigrams. A span is compared only with templates whose size
    allows `min_dice`, and is discarded once too many of its bigrams appear in no template.
    The scan is a single projection with no shuffle; rows are independent regardless of ID.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    template_rows = _compute_template_bigrams(docs.sparkSession, templates)
    anchors = sorted(
        {
            word
            for row in template_rows
            for word in _select_anchor_words(row.bigrams, min_dice)
        }
    )
    template_bigrams = sorted(
        {bigram for row in template_rows for bigram in row.bigrams}
    )
    template_array = _build_template_array(template_rows, min_dice)
    text = text_or_empty()

    def search_templates(known_bigrams: Column) -> Column:
        def match_candidates(candidates: Column) -> Column:
            matches = _find_text_matches(text, known_bigrams, candidates, min_dice)
            return F.when(F.size(candidates) > 0, matches).otherwise(F.array())

        return let(
            F.filter(
                template_array,
                lambda t: _count_shared_bigrams(known_bigrams, t) >= t.min_size,
            ),
            match_candidates,
        )

    def scan_words(words: Column) -> Column:
        known_bigrams = F.array_intersect(
            _words_to_bigrams(words), F.expr(_string_array_literal(template_bigrams))
        )
        has_anchor = F.arrays_overlap(words, F.expr(_string_array_literal(anchors)))
        return F.when(has_anchor, let(known_bigrams, search_templates)).otherwise(
            F.array()
        )

    return expand_struct(docs, let(let(_words(text), scan_words), _summarise_matches))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _words_to_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(next_words, lambda word, i: F.concat_ws(" ", words[i], word))


def _distinct_bigrams(text: Column) -> Column:
    return F.array_distinct(let(_words(text), _words_to_bigrams))


def _count_shared_bigrams(bigrams: Column, template: Column) -> Column:
    return F.size(F.array_intersect(template.bigrams, bigrams))


def _size(span: Column) -> Column:
    return F.size(span.known) + F.size(span.foreign)


def _find_text_matches(
    text: Column, known_bigrams: Column, templates: Column, min_dice: float
) -> Column:
    """Return a text's deduplicated matches. `known_bigrams` are those it shares with templates."""

    def match_segments(raw_segments: Column) -> Column:
        def format_match(match: Column) -> Column:
            matched_segments = F.slice(
                raw_segments, match.first + 1, match.last - match.first + 1
            )
            passage = F.btrim(F.array_join(matched_segments, ""), F.lit(_TRIM_CHARS))
            return F.struct(
                match.license.alias("license"),
                match.dice.alias("dice"),
                passage.alias("passage"),
            )

        matches = _find_span_matches(
            _pieces(raw_segments, known_bigrams), templates, min_dice
        )
        return F.array_distinct(
            F.transform(_deduplicate_overlapping_matches(matches), format_match)
        )

    return let(F.split(text, _SEGMENT_BOUNDARY_PATTERN), match_segments)


def _pieces(raw_segments: Column, known_bigrams: Column) -> Column:
    """Return the index, word count and bigrams of each segment that contains words.

    `alone` holds the segment's own bigrams; `joined` adds the one formed with the preceding word.
    """

    def classify_bigrams(bigrams: Column) -> Column:
        return F.struct(
            F.array_intersect(bigrams, known_bigrams).alias("known"),
            F.array_except(bigrams, known_bigrams).alias("foreign"),
        )

    def build_segment(segment: Column, previous: Column) -> Column:
        boundary_bigram = F.concat_ws(
            " ", F.element_at(previous.words, -1), segment.words[0]
        )
        return let(
            _words_to_bigrams(segment.words),
            lambda bigrams: F.struct(
                segment.no.alias("no"),
                F.size(segment.words).alias("n_words"),
                classify_bigrams(bigrams).alias("alone"),
                classify_bigrams(F.concat(bigrams, F.array(boundary_bigram))).alias(
                    "joined"
                ),
            ),
        )

    indexed_segments = F.transform(
        raw_segments,
        lambda segment, i: F.struct(i.alias("no"), _words(segment).alias("words")),
    )
    return let(
        F.filter(indexed_segments, lambda segment: F.size(segment.words) > 0),
        lambda segments: F.transform(
            segments, lambda segment, i: build_segment(segment, F.get(segments, i - 1))
        ),
    )


def _find_span_matches(segments: Column, templates: Column, min_dice: float) -> Column:
    """Find matches in a single pass, tracking the spans that end at the current segment."""
    foreign_limit = F.array_max(
        F.transform(templates, lambda t: t.max_size - F.size(t.bigrams))
    )

    def accumulate_matches(state: Column) -> Column:
        best_matches = F.transform(
            state.runs, lambda span: _best_template_match(span, templates)
        )
        matches = F.filter(best_matches, lambda match: match.dice >= min_dice)
        return F.concat(state.found, _deduplicate_overlapping_matches(matches))

    def scan_segments(max_foreign: Column) -> Column:
        def update_state(state: Column, segment: Column) -> Column:
            return F.struct(
                (state.n_words + segment.n_words).alias("n_words"),
                _extend_spans(state.runs, segment, state.n_words, max_foreign).alias(
                    "runs"
                ),
                accumulate_matches(state).alias("found"),
            )

        initial_state = F.struct(
            F.lit(0).alias("n_words"),
            F.array().cast(_SPANS_SCHEMA).alias("runs"),
            F.array().cast(_MATCHES_SCHEMA).alias("found"),
        )
        return F.aggregate(segments, initial_state, update_state, accumulate_matches)

    return let(foreign_limit, scan_segments)


def _extend_spans(
    runs: Column, segment: Column, word_offset: Column, max_foreign: Column
) -> Column:
    """Return the spans that end at `segment` and can still match, longest first.

    Each span's bigrams are a superset of the next span's, so equal sizes imply equal sets and only
    the shorter span is kept. This bounds the number of spans even for highly repetitive text.
    """

    def build_span(
        first: Column, begin: Column, known_bigrams: Column, foreign_bigrams: Column
    ) -> Column:
        return F.struct(
            first.alias("first"),
            segment.no.alias("last"),
            begin.alias("begin"),
            (word_offset + segment.n_words).alias("end"),
            known_bigrams.alias("known"),
            foreign_bigrams.alias("foreign"),
        )

    def extend_span(span: Column) -> Column:
        known_bigrams = F.array_union(span.known, segment.joined.known)
        return build_span(
            span.first,
            span.begin,
            known_bigrams,
            F.array_union(span.foreign, segment.joined.foreign),
        )

    def deduplicate_spans(spans: Column) -> Column:
        last_index = F.size(spans) - 1
        return F.filter(
            spans,
            lambda span, i: (i == last_index)
            | (_size(span) > _size(F.get(spans, i + 1))),
        )

    new_span = build_span(
        segment.no, word_offset, segment.alone.known, segment.alone.foreign
    )
    candidates = F.concat(F.transform(runs, extend_span), F.array(new_span))
    return let(
        F.filter(candidates, lambda span: F.size(span.foreign) <= max_foreign),
        deduplicate_spans,
    )


def _best_template_match(span: Column, templates: Column) -> Column:
    """Return the span's best match among size-compatible templates, or null if there are none."""

    def is_size_compatible(template: Column) -> Column:
        return (F.size(span.known) >= template.min_size) & (
            _size(span) <= template.max_size
        )

    def score_template(template: Column) -> Column:
        return let(
            2
            * _count_shared_bigrams(span.known, template)
            / (_size(span) + F.size(template.bigrams)),
            lambda dice: F.struct(
                (-dice).alias("order"),
                template.license.alias("license"),
                (span.begin - span.end).alias("brevity"),
                dice.alias("dice"),
                *(
                    span[field].alias(field)
                    for field in ("first", "last", "begin", "end")
                ),
            ),
        )

    return F.array_min(
        F.transform(F.filter(templates, is_size_compatible), score_template)
    )


def _deduplicate_overlapping_matches(matches: Column) -> Column:
    """Sort matches best first and drop those that duplicate a better match of the same notice."""

    def append_if_distinct(acc: Column, match: Column) -> Column:
        def supersedes_match(better: Column) -> Column:
            overlap = F.least(match.end, better.end) - F.greatest(
                match.begin, better.begin
            )
            is_covered = 2 * overlap >= match.end - match.begin
            return is_covered | ((overlap > 0) & (match.license == better.license))

        return F.when(F.exists(acc, supersedes_match), acc).otherwise(
            F.concat(acc, F.array(match))
        )

    return F.aggregate(
        F.sort_array(matches), F.array().cast(_MATCHES_SCHEMA), append_if_distinct
    )


def _summarise_matches(matches: Column) -> Column:
    best = F.get(matches, 0)
    return F.struct(
        best.license.alias("license"),
        best.dice.alias("dice"),
        matches.alias("license_matches"),
    )


def _compute_template_bigrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[Row]:
    """Collect each template's distinct bigrams, using the same normalization as for documents."""
    if not templates:
        raise ValueError("a scan needs at least one template")
    values = ", ".join(
        f"({text_literal(name)}, {text_literal(text)})" for name, text in templates
    )
    templates_df = spark.sql(f"VALUES {values}").toDF("license", "text")
    rows = templates_df.select(
        "license", _distinct_bigrams(F.col("text")).alias("bigrams")
    ).collect()
    if not all(row.bigrams for row in rows):
        raise ValueError("a template needs at least two words")
    return rows


def _min_overlap(template_size: int, min_dice: float) -> int:
    """Return the minimum bigram overlap with a template, which is also the minimum match size."""
    return max(
        1, math.ceil(template_size * min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE)
    )


def _build_template_array(templates: Sequence[Row], min_dice: float) -> Column:
    """Build a constant array of templates, each with the size bounds for a matching passage."""
    entries = (
        f"""struct({text_literal(name)} AS license, {_string_array_literal(bigrams)} AS bigrams,
        {_min_overlap(len(bigrams), min_dice)} AS min_size,
        {math.floor(len(bigrams) * (2 - min_dice) / min_dice + _ROUNDING_TOLERANCE)} AS max_size)"""
        for name, bigrams in templates
    )
    return F.expr(f"array({', '.join(entries)})")


def _select_anchor_words(bigrams: Sequence[str], min_dice: float) -> list[str]:
    """Select template words, longest first, until any match must contain at least one of them."""
    uncovered = [bigram.split(" ") for bigram in bigrams]
    anchors = []
    while len(uncovered) >= _min_overlap(len(bigrams), min_dice):
        anchors.append(max((word for pair in uncovered for word in pair), key=len))
        uncovered = [pair for pair in uncovered if anchors[-1] not in pair]
    return anchors


def _string_array_literal(values: Sequence[str]) -> str:
    """Return SQL for a constant array of words or bigrams, adding only one literal to the plan."""
    return f"split({text_literal(','.join(values))}, ',')"
