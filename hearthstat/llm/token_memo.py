"""Batch text encoding with a cache, so that each distinct word is tokenized only once.

Token IDs are packed into binary values as little-endian unsigned 32-bit integers, the format that trainers read.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from hearthstat.llm.words import (
    split_bytes,
    flatten_bytes,
    hash_spans,
    is_ascii_whitespace,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 64 * 2**20
SLOT_BITS = 22
CHUNKS_PER_CALL = 2_000

# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# Maps texts to their packed token IDs.
TokenizeFn = Callable[[list[bytes]], pa.Array]


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename)


def pack_ids(id_lists: Sequence[Sequence[int]]) -> pa.Array:
    """Pack each list of token IDs into a binary value."""
    bounds = np.cumsum([0, *map(len, id_lists)]) * TOKEN_ID_DTYPE.itemsize
    return split_bytes(
        np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE), bounds
    )


def find_chunk_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level split pattern always starts a pre-token and splits each side independently.

    Boundaries fall before the last whitespace character preceding a word, also after that character unless it is a
    space, and between an ASCII letter and a following ASCII punctuation mark or digit.
    """
    is_whitespace = is_ascii_whitespace(data)
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_visible = data > 0x20
    for lead_byte in UNICODE_SPACE_LEAD_BYTES:
        is_visible &= data != lead_byte
    precedes_word = is_whitespace[:-1] & is_visible[1:]
    precedes_word[text_bounds[(text_bounds > 0) & (text_bounds < len(data))] - 1] = (
        False
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = precedes_word
    is_boundary[1:-1] |= (precedes_word & (data[:-1] != 0x20)) | (
        is_letter[:-1] & (~is_letter & is_visible & (data < 0x80))[1:]
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def encode_by_chunks(
    texts: pa.Array, tokenize: TokenizeFn, cache: TokenCache
) -> pa.Array:
    """Return the packed token IDs of each text. The tokenizer must use the byte-level split pattern."""
    data, text_bounds = flatten_bytes(texts)
    bounds = find_chunk_boundaries(data, text_bounds)
    chunks = split_bytes(data, bounds).dictionary_encode()
    ids, id_bounds = flatten_bytes(
        cache.recall(chunks.dictionary, tokenize).take(chunks.indices)
    )
    return split_bytes(ids, id_bounds[np.searchsorted(bounds, text_bounds)]).cast(
        pa.binary()
    )


class TokenCache:
    """Cache of token IDs per chunk, stored in flat arrays and indexed by a direct-mapped hash table.

    Hits are verified by comparing bytes. The whole cache is cleared once it exceeds ``max_bytes``.
    """

    def __init__(self, max_bytes: int = MAX_CACHE_BYTES):
        self._max_bytes = max_bytes
        self._forget()

    def recall(self, chunks: pa.Array, tokenize: TokenizeFn) -> pa.Array:
        """Return the packed token IDs of distinct ``chunks``, calling ``tokenize`` only for cache misses."""
        if self._chunks.values.nbytes + self._ids.values.nbytes > self._max_bytes:
            self._forget()
        data, bounds = flatten_bytes(chunks)
        slots = hash_spans(data, bounds[:-1], np.diff(bounds)) >> (64 - SLOT_BITS)
        entry_idx = self._rows[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._chunks.values.take(entry_idx), chunks)
        )
        entry_idx[misses] = self._rows[slots[misses]] = len(
            self._chunks.values
        ) + np.arange(len(misses))
        for offset in range(0, len(misses), CHUNKS_PER_CALL):
            batch = chunks.take(misses[offset : offset + CHUNKS_PER_CALL])
            self._ids.extend(tokenize(batch.to_pylist()))
            self._chunks.extend(batch)
        return self._ids.values.take(entry_idx)

    def _forget(self) -> None:
        self._rows, self._chunks, self._ids = (
            np.zeros(1 << SLOT_BITS, np.int32),
            _BinaryArrayBuffer(),
            _BinaryArrayBuffer(),
        )


class _BinaryArrayBuffer:
    """An append-only binary array that grows in place, initialized with a single empty value."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = bytearray(np.zeros(2, np.int64))

    @property
    def values(self) -> pa.Array:
        return split_bytes(
            np.frombuffer(self._data, np.uint8), np.frombuffer(self._bounds, np.int64)
        )

    def extend(self, values: pa.Array) -> None:
        data, bounds = flatten_bytes(values)
        self._bounds += (bounds[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()


class BroadcastVocabulary:
    """A vocabulary broadcast to each worker once, with a per-worker ``TokenCache`` that is reused across tasks."""

    def __init__(self, spark: SparkSession, vocabulary: object):
        self._broadcast = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def open(self) -> tuple[Any, TokenCache]:
        """Return the vocabulary and this worker's token cache. Call from inside a task."""
        state = self._broadcast.value
        if "memo" not in state:
            state["memo"] = TokenCache()
        return state["vocabulary"], state["memo"]
