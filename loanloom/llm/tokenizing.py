"""Batch encoding of text to token ids, using a tokenizer loaded from its JSON definition."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from loanloom.llm.batches import concat_ranges, lengths_to_offsets

DEFAULT_FILE = "byte_bpe_50k.json"
TEXTS_PER_CALL = 32
WORDS_PER_RUN = 64

_BREAKS, _STOPS = b" \n", b".,"
# Bytes that cannot start UTF-8 whitespace or an added token such as `<|endoftext|>`.
_IS_VISIBLE = np.array(
    [byte > 0x20 and byte not in b"<\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level BPE vocabulary in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class BatchTokenizer:
    """Batch encoder whose ids match `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level BPE always starts a new token at a space or newline followed by a visible
    character, and at a period or comma after a letter. With such a tokenizer, texts are split at
    these boundaries and each distinct word is encoded only once, which is several times faster.
    Encoded words are cached for the lifetime of the instance.
    """

    def __init__(self, definition: str):
        # A task has one core, and each extra thread would hold its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._id_type = np.min_scalar_type(max(vocabulary.values()))
        self._token_bytes = _token_bytes(self._tokenizer, vocabulary)
        self._words = pa.chunked_array([], pa.large_string())
        self._ids = np.empty(0, self._id_type)
        self._lengths = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the n + 1 offsets that delimit the texts."""
        if self._token_bytes is None:
            return self._encode_each(texts)
        data, offsets = _get_bytes_and_offsets(texts)
        is_boundary = _find_token_boundaries(data, offsets)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = _build_string_array(data, word_offsets).dictionary_encode()
        cache_indices = self._remember(encoded.dictionary)[encoded.indices.to_numpy()]
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        return ids, lengths_to_offsets(lengths)[np.searchsorted(word_offsets, offsets)]

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct words, encoding and caching any new ones."""
        matches = pc.index_in(self._words, words).combine_chunks()
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        ids, lengths = self._encode_words(new_words)
        self._words = pa.chunked_array([*self._words.chunks, new_words])
        self._ids, self._lengths = np.append(self._ids, ids), np.append(
            self._lengths, lengths
        )
        return indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated runs to save calls, then map ids to words by byte offset."""
        data, offsets = _get_bytes_and_offsets(words)
        is_run_start = ~_find_token_boundaries(data, offsets)[offsets]
        is_run_start[::WORDS_PER_RUN] = True
        ids, _ = self._encode_each(_build_string_array(data, offsets[is_run_start]))
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, self._id_type)], []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts.slice(start, TEXTS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), self._id_type))
            lengths.extend(map(len, batch_ids))
        return np.concatenate(ids), lengths_to_offsets(lengths)


def _token_bytes(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> np.ndarray | None:
    """Return each token's byte length by id, or None if splitting texts into words is unsafe."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    delimiters = set((_BREAKS + _STOPS).decode())
    if not (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and all(t.content.startswith("<") for t in added_tokens.values())
        and not any(
            delimiters & set(t.content) or t.lstrip or t.rstrip
            for t in added_tokens.values()
        )
    ):
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    sizes[list(added_tokens)] = [len(t.content.encode()) for t in added_tokens.values()]
    return sizes


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the n + 1 offsets that delimit the texts."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def _find_token_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token starts, with one entry per byte and one for the end."""
    before, after = data[:-1], data[1:]
    whitespace_indices = np.flatnonzero((before == _BREAKS[0]) | (before == _BREAKS[1]))
    punctuation_indices = np.flatnonzero((after == _STOPS[0]) | (after == _STOPS[1]))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace_indices] = _IS_VISIBLE[after[whitespace_indices]]
    # Ignore the lookahead at each text's last byte, since it reads into the next text.
    is_boundary[offsets - 1] = False
    is_boundary[punctuation_indices + 1] = _IS_LETTER[before[punctuation_indices]]
    return is_boundary
