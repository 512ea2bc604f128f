"""Pack documents into training sequences of several context sizes, grouped into balanced steps.

This follows hierarchical balance packing (Yao et al., 2025). Short documents avoid the attention
cost of a long context window, and the sequences in a step cost about the same on every device.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import concat_ranges, lengths_to_offsets, slice_text_batches
from loanloom.llm.columns import text_or_empty
from loanloom.llm.grouping import hashed_shards, compute_shard_count
from loanloom.llm.tokenizing import BatchTokenizer, default_tokenizer_file

ID_TYPE = np.dtype("<u4")
IDS_PER_SHARD = 1 << 32
PIECES_PER_BATCH = 512
BYTES_PER_ENCODING = 2 * 1024 * 1024
# Estimated per-row overhead on top of the text, which bounds the size of shards of tiny documents.
ROW_BYTES = 256

_PIECES_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, context_size bigint, step_id bigint, ids binary"""


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    Each step holds `tokens_per_step` tokens in sequences of a single tier (context size). Each
    task packs about `shard_bytes` of text.
    """

    tiers: tuple[int, ...] = (256, 512, 1024)
    tokens_per_step: int = 8192
    end_id: int = 0
    shard_bytes: int = 20 * 1024 * 1024

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError("tiers must be positive sizes in rising order")


class Piece(NamedTuple):
    doc_no: int
    start: int
    length: int


class PackedWindow(NamedTuple):
    size: int
    pieces: list[Piece]

    @property
    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenise documents, append `end_id` to each, and return one row per packed piece.

    A piece covers `length` of its document's `doc_tokens` tokens from `start`, encoded in `ids`
    as little-endian 32-bit integers. It begins at `offset` in sequence `sequence_id`, which has a
    `context_size` and belongs to `step_id`. Sequence and step ids are unique but not consecutive.
    Every token is in exactly one piece, and at most one sequence per shard is not full.

    Null or empty text yields only the end token, and long text spans as many sequences as needed.
    Duplicate rows and null ids are packed like any others. Other columns are ignored, and empty
    input returns no rows. Documents are hash-partitioned into shards, so the result is independent
    of input order and partitioning.
    """
    with open(tokenizer_file or default_tokenizer_file(), encoding="utf-8") as file:
        broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack_shard(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        documents, token_ids = _tokenise_shard(
            batches, BatchTokenizer(broadcast_tokenizer.value), settings.end_id
        )
        windows = pack_windows(documents["doc_tokens"].to_pylist(), settings.tiers)
        steps = build_balanced_steps(windows, settings.tokens_per_step)
        yield from _iter_piece_batches(
            steps, documents, token_ids, shard_key[0].as_py() * IDS_PER_SHARD
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    n_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("bigint") + ROW_BYTES)).first()[0]
        or 0
    )
    hashed_docs = texts.withColumn("luck", F.xxhash64("doc_id", "text"))
    shards = hashed_shards(
        hashed_docs, F.col("luck"), compute_shard_count(n_bytes, settings.shard_bytes)
    )
    return shards.applyInArrow(pack_shard, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with `piece_lengths` and `ids` padded to the context size."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("step_id", "sequence_id", "context_size").agg(
        sorted_pieces
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    n_bytes = (F.col("context_size") * ID_TYPE.itemsize).cast("int")
    padded = F.rpad(concatenated, n_bytes, F.lit(np.array(pad_id, ID_TYPE).tobytes()))
    lengths = F.col("pieces.length")
    return sequences.withColumns({"ids": padded, "piece_lengths": lengths}).drop(
        "pieces"
    )


def pack_windows(lengths: Sequence[int], tiers: Sequence[int]) -> list[PackedWindow]:
    """Bin-pack documents of the given lengths into windows, starting with the largest tier.

    Documents longer than the largest tier are split into full windows. Each remaining piece is
    queued in the smallest tier it fits. A window is filled with the longest pieces that fit, first
    from its own tier and then from smaller ones. Any leftover capacity is filled with a prefix of
    the shortest queued piece.
    """
    queues = [_TierQueue() for _ in tiers]

    def enqueue(piece: Piece) -> None:
        queues[bisect_left(tiers, piece.length)].add(piece)

    for doc_no, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            enqueue(Piece(doc_no, start, min(tiers[-1], length - start)))

    windows = []
    for tier_no in reversed(range(len(tiers))):
        while queues[tier_no]:
            capacity, pieces = tiers[tier_no], []
            for queue in queues[tier_no::-1]:
                while piece := queue.take_longest(capacity):
                    pieces.append(piece)
                    capacity -= piece.length
            if capacity and any(queues):
                doc_no, start, length = next(filter(None, queues)).take_shortest()
                pieces.append(Piece(doc_no, start, capacity))
                enqueue(Piece(doc_no, start + capacity, length - capacity))
            windows.append(PackedWindow(tiers[tier_no], pieces))
    return windows


def build_balanced_steps(
    windows: Sequence[PackedWindow], tokens_per_step: int
) -> list[list[PackedWindow]]:
    """Group windows of equal size and similar attention cost into steps to avoid stragglers."""
    sorted_windows = sorted(
        windows, key=lambda window: (window.size, window.attention_cost), reverse=True
    )
    steps = []
    for size, group in groupby(sorted_windows, key=lambda window: window.size):
        tier_windows, per_step = list(group), max(1, tokens_per_step // size)
        steps += [
            tier_windows[start : start + per_step]
            for start in range(0, len(tier_windows), per_step)
        ]
    return steps


class _TierQueue:
    """The pending pieces of one tier, indexed by length."""

    def __init__(self) -> None:
        self._lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = defaultdict(list)

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def add(self, piece: Piece) -> None:
        if not self._pieces[piece.length]:
            insort(self._lengths, piece.length)
        self._pieces[piece.length].append(piece)

    def take_longest(self, max_length: int) -> Piece | None:
        n_fitting = bisect_right(self._lengths, max_length)
        return self._take(n_fitting - 1) if n_fitting else None

    def take_shortest(self) -> Piece:
        return self._take(0)

    def _take(self, index: int) -> Piece:
        bucket = self._pieces[self._lengths[index]]
        if len(bucket) == 1:
            del self._lengths[index]
        return bucket.pop()


def _tokenise_shard(
    batches: Iterator[pa.RecordBatch], tokenizer: BatchTokenizer, end_id: int
) -> tuple[pa.Table, np.ndarray]:
    """Tokenise a shard and return its document metadata and concatenated token ids.

    Documents are sorted by hash for determinism. `first` is each document's offset into the ids.
    """
    doc_batches, token_ids = [], []
    for batch in slice_text_batches(batches, BYTES_PER_ENCODING):
        encoded, offsets = tokenizer.encode(batch["text"])
        encoded = encoded.astype(
            np.promote_types(encoded.dtype, np.min_scalar_type(end_id)), copy=False
        )
        token_ids.append(np.insert(encoded, offsets[1:], end_id))
        keys = batch.select(["doc_id", "luck"]).take(np.arange(batch.num_rows))
        doc_batches.append(
            keys.append_column("doc_tokens", pa.array(np.diff(offsets) + 1))
        )
    table = pa.Table.from_batches(doc_batches)
    table = table.append_column(
        "first", [lengths_to_offsets(table["doc_tokens"].to_numpy())[:-1]]
    )
    return table.sort_by("luck"), np.concatenate(token_ids)


def _iter_piece_batches(
    steps: list[list[PackedWindow]],
    documents: pa.Table,
    token_ids: np.ndarray,
    base_id: int,
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple[int, ...]]:
        windows = (
            (step_id, window)
            for step_id, step in enumerate(steps, base_id)
            for window in step
        )
        for sequence_id, (step_id, window) in enumerate(windows, base_id):
            offset = 0
            for piece in window.pieces:
                yield *piece, sequence_id, offset, window.size, step_id
                offset += piece.length

    piece_rows = np.fromiter(iter_rows(), np.dtype((np.int64, 7)))
    for batch_start in range(0, len(piece_rows), PIECES_PER_BATCH):
        doc_nos, starts, lengths, *layout_cols = piece_rows[
            batch_start : batch_start + PIECES_PER_BATCH
        ].T
        piece_docs = documents.take(doc_nos).combine_chunks().to_batches()[0]
        tokens = token_ids[
            concat_ranges(piece_docs["first"].to_numpy() + starts, lengths)
        ].astype(ID_TYPE)
        byte_offsets = (lengths_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens)]
        yield pa.record_batch(
            {
                "doc_id": piece_docs["doc_id"],
                "start": starts,
                "length": lengths,
                "doc_tokens": piece_docs["doc_tokens"],
                **dict(
                    zip(
                        ("sequence_id", "offset", "context_size", "step_id"),
                        layout_cols,
                    )
                ),
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )
