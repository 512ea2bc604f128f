import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanloom.llm import queries
from loanloom.llm.packing import (
    PackingSettings,
    assemble_sequences,
    build_balanced_steps,
    pack_documents,
    pack_windows,
)
from loanloom.llm.tokenizing import BatchTokenizer, default_tokenizer_file
from tests.llm.corpora import (
    make_documents,
    random_text,
    to_sorted_tuples,
    with_clashing_columns,
)

FRAGMENTS = (
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "\u2028",
    "\x1c",
    "\x00",
    "\x7f",
    "word",
    "É",
    "日本",
    "😀",
    "42",
    "'s",
    "'",
    "!?",
    ".",
    ",",
    "—",
    "<|endoftext|>",
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def sequence_lengths(pieces):
    """Assert that each sequence is contiguous from offset 0; return its length and context size."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id, piece.context_size]
        lengths[piece.sequence_id, piece.context_size] += piece.length
    return [(length, size) for (_, size), length in lengths.items()]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_tokenizer_matches_reference_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    batched = BatchTokenizer(tokenizer_json)
    rng = random.Random(1)
    for n_texts in (0, 1, 3000, 3000):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(n_texts)
        ]
        for _ in range(2):
            ids, offsets = batched.encode(pa.array(["skipped", *texts])[1:])
            assert [
                ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
            ] == [
                encoding.ids
                for encoding in reference.encode_batch(texts, add_special_tokens=False)
            ]


def test_windows_are_filled_from_shorter_tiers_and_steps_are_balanced():
    lengths = np.random.default_rng(1).lognormal(4.8, 1.2, 5000).astype(int) + 1
    windows = pack_windows(lengths.tolist(), (256, 512, 1024))
    assert {window.size for window in windows} == {256, 512, 1024}
    assert all(
        sum(piece.length for piece in pieces) == size for size, pieces in windows[:-1]
    )
    assert any(
        size == 1024 and lengths[pieces[-1].doc_no] <= 256 for size, pieces in windows
    )
    min_pieces = np.ceil(lengths / 1024).sum()
    assert sum(len(window.pieces) for window in windows) < 1.05 * min_pieces

    steps = build_balanced_steps(windows, 8192)
    assert all(len({window.size for window in step}) == 1 for step in steps)
    costs = [[window.attention_cost for window in step] for step in steps]
    assert sum(map(max, costs)) < 1.02 * sum(map(np.mean, costs))


def test_query_packs_every_token_exactly_once(spark, data_dir, ids_of):
    docs = queries.read_documents(spark, data_dir).collect()
    expected = {doc.doc_id: np.array(ids_of(doc.text), "<u4") for doc in docs}
    pieces = queries.packed_pieces(spark, data_dir).orderBy("start").collect()
    token_counts = defaultdict(int)
    for piece in pieces:
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (token_counts[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    lengths = sequence_lengths(pieces)
    assert all(length <= size <= 1024 for length, size in lengths)
    padding = sum(1024 - length for length, size in lengths if length < size)
    assert padding < 0.01 * sum(token_counts.values())


def test_edge_case_rows_pack_identically_regardless_of_partitioning(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(1, 30_000)),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    settings = PackingSettings(tiers=(8, 64), shard_bytes=100_000)
    packed = pack_documents(docs, settings=settings)
    pieces = packed.collect()
    repacked = pack_documents(docs.repartition(4), settings=settings)
    assert to_sorted_tuples(pieces) == to_sorted_tuples(repacked.collect())
    assert [piece.ids for piece in pieces if piece.doc_id in (1, 2)] == [bytes(4)] * 2

    actual_ids = []
    for sequence in assemble_sequences(packed, pad_id=60_000).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == sequence.context_size
        assert (ids[sum(sequence.piece_lengths) :] == 60_000).all()
        actual_ids += ids[: sum(sequence.piece_lengths)].tolist()
    assert sorted(actual_ids) == sorted(
        token_id for _, text in rows for token_id in ids_of(text)
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_documents(spark, [])).count() == 0
