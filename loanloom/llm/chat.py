"""Format chat turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.columns import let, text_or_empty, expand_struct

# Process long arrays in blocks of this many elements to avoid quadratic copying.
_BLOCK_SIZE = 128


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `start`, the role, a newline, the turns joined by `separator`, and `end`.

    Roles and texts are escaped by replacing the first character of a marker or `reserved` string
    with a character entity such as `&#60;`. The `&` of any existing `&#` is escaped the same way.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[<\[][^<\[&\n]*[>\]]", token)
            for token in self.control_strings
        ):
            raise ValueError(
                "a control string must be one tag in angle or square brackets"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (self.start, self.separator, self.end, *self.reserved)

    def escape(self, text: Column, *extra_tokens: str) -> Column:
        for token in ("&#", *self.control_strings, *extra_tokens):
            text = F.replace(
                text, F.lit(token), F.lit(_to_char_entity(token[0]) + token[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        for character in "\n<[&":
            text = F.replace(text, F.lit(_to_char_entity(character)), F.lit(character))
        return text


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into one row per conversation.

    Returns `conv_id`, the formatted `text`, `n_messages` and `loss_spans`: the zero-based `start`
    and the `length`, in code points, of each turn's text whose role is in `trained_roles`.
    Consecutive turns with the same role are merged into one message, delimited by the separator.

    Null roles and texts are treated as empty. Turns with the same number are sorted by role and
    text, null turn numbers sort last, and duplicate rows are preserved. Null ids are grouped into
    one conversation. Other columns are ignored, and empty input returns no rows.

    Each row holds a whole conversation. If one could be too large for a task, set `turns_per_row`
    to emit one row per turn-number range of that size, indexed by the `part` column.
    """
    group_keys = [F.col("conv_id")]
    if turns_per_row:
        group_keys.append(F.floor(F.col("turn") / turns_per_row).alias("part"))
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    chats_df = turns_df.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def render(messages: Column) -> Column:
        segments = F.transform(
            messages, lambda msg: _build_segments(msg, template, trained_roles)
        )
        return let(
            F.flatten(segments),
            lambda flat_segments: F.struct(
                F.array_join(flat_segments.text, "").alias("text"),
                F.size(messages).cast("bigint").alias("n_messages"),
                _compute_loss_spans(flat_segments).alias("loss_spans"),
            ),
        )

    return expand_struct(
        chats_df, let(_merge_adjacent_turns(F.col("turns")), render)
    ).drop("turns")


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into its original turns: an array of `role` and `text`."""

    def parse_message(header_and_body: Column) -> Column:
        role = template.unescape(header_and_body[0]).alias("role")
        texts = F.split(header_and_body[1], re.escape(template.separator))
        return F.transform(
            texts, lambda turn: F.struct(role, template.unescape(turn).alias("text"))
        )

    message_pattern = f"(?s){re.escape(template.start)}(.*?){re.escape(template.end)}"
    messages = F.regexp_extract_all(text, F.lit(message_pattern), 1)
    return F.flatten(
        F.transform(messages, lambda msg: let(F.split(msg, "\n", 2), parse_message))
    )


def extract_loss_text(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract, unescape and concatenate the text covered by the loss spans."""

    def extract_spans(block: Column) -> Column:
        offset = block[0].start
        last_span = F.element_at(block, -1)
        return let(
            F.substr(text, offset + 1, last_span.start + last_span.length - offset),
            lambda chunk: F.transform(
                block,
                lambda span: template.unescape(
                    F.substr(chunk, span.start - offset + 1, span.length)
                ),
            ),
        )

    return F.array_join(
        F.flatten(F.transform(_split_into_blocks(spans), extract_spans)), ""
    )


def _to_char_entity(character: str) -> str:
    return f"&#{ord(character)};"


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages of `role` and `texts`."""

    def is_boundary(i: Column) -> Column:
        return ~F.get(turns, i).role.eqNullSafe(F.get(turns, i - 1).role)

    def build_messages(boundaries: Column) -> Column:
        return F.transform(
            F.slice(boundaries, 2, F.size(boundaries)),
            lambda end, i: F.struct(
                turns[boundaries[i]].role.alias("role"),
                F.slice(turns, boundaries[i] + 1, end - boundaries[i]).text.alias(
                    "texts"
                ),
            ),
        )

    return let(
        F.filter(F.sequence(F.lit(0), F.size(turns)), is_boundary), build_messages
    )


def _build_segments(
    message: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Return a message's markers and escaped texts in order, each with a `trained` flag."""

    def make_segment(text: Column, is_trained: Column = F.lit(False)) -> Column:
        return F.struct(text.alias("text"), is_trained.alias("trained"))

    def render_turn(text: Column, i: Column) -> Column:
        is_last = i == F.size(message.texts) - 1
        suffix = F.when(is_last, f"{template.end}\n").otherwise(template.separator)
        is_trained = message.role.isin(*trained_roles)
        return F.array(
            make_segment(template.escape(text), is_trained), make_segment(suffix)
        )

    header = F.concat(
        F.lit(template.start), template.escape(message.role, "\n"), F.lit("\n")
    )
    return F.concat(
        F.array(make_segment(header)),
        F.flatten(F.transform(message.texts, render_turn)),
    )


def _compute_loss_spans(segments: Column) -> Column:
    def build_spans(lengths: Column) -> Column:
        spans = F.zip_with(
            _exclusive_prefix_sum(lengths),
            lengths,
            lambda start, length: F.struct(
                start.alias("start"), length.alias("length")
            ),
        )
        return F.filter(spans, lambda _, i: segments[i].trained)

    return let(
        F.transform(segments, lambda segment: F.length(segment.text)), build_spans
    )


def _exclusive_prefix_sum(lengths: Column) -> Column:
    """Return the sum of all preceding lengths at each position."""

    def append_sum(acc: Column, value: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + value)

    def prefix_sum(values: Column, initial: Column) -> Column:
        return F.slice(
            F.aggregate(values, F.array(initial), append_sum), 1, F.size(values)
        )

    def blockwise_prefix_sum(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)
        )
        return F.flatten(F.zip_with(blocks, prefix_sum(totals, F.lit(0)), prefix_sum))

    return let(_split_into_blocks(lengths), blockwise_prefix_sum)


def _split_into_blocks(items: Column) -> Column:
    placeholders = F.array_repeat(
        F.lit(0), F.ceil(F.size(items) / _BLOCK_SIZE).cast("int")
    )
    return F.transform(
        placeholders, lambda _, i: F.slice(items, i * _BLOCK_SIZE + 1, _BLOCK_SIZE)
    )
