"""Vectorized tokenization and 64-bit hashing of words and n-grams, operating directly on Arrow buffers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since intermediate arrays are many times the text size."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a zero-copy Arrow binary array."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes (0x20 and 0x09 to 0x0D)."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, for contiguous groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data`` by summing the hashes of all its eight-byte lanes."""
    lanes = sliding_uint64(data)

    def hash_lane(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        return mix64(
            (lanes[start] << excess_bits)
            + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_lane(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_lane_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_lane_counts)
    lane_offsets = 8 + 8 * positions_within_groups(extra_lane_counts)
    np.add.at(
        hashes,
        span_idx,
        hash_lane(starts[span_idx] + lane_offsets, lengths[span_idx] - lane_offsets),
    )
    return hashes


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts, delimited by ASCII whitespace."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = False) -> WordSpans:
        """Tokenize ``texts``, optionally lowercasing ASCII letters first. ``counts`` holds the word count per text."""
        data, offsets = flatten_bytes(texts)
        if fold_case:
            data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(
                ord("a") - ord("A")
            )
        is_word_byte = ~is_ascii_whitespace(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def ngrams(self, n: int) -> list[np.ndarray]:
        """Return the word n-gram hashes of each text, in order.

        A text with fewer than ``n`` words yields a single n-gram, and a text with no words yields none.
        """
        word_hashes = self.hashes()
        text_starts = np.cumsum(self.counts) - self.counts
        ngram_hashes = np.zeros_like(word_hashes)
        for step in range(min(n, len(word_hashes))):
            short_text_starts = text_starts[(self.counts > 0) & (self.counts <= step)]
            short_text_hashes = ngram_hashes[short_text_starts]
            ngram_hashes ^= ngram_hashes >> 29
            ngram_hashes[: len(word_hashes) - step] += word_hashes[step:]
            ngram_hashes *= MIX_MULTIPLIERS[0]
            ngram_hashes[short_text_starts] = short_text_hashes
        ngram_counts = np.maximum(self.counts - n + 1, self.counts > 0)
        return [
            ngram_hashes[start : start + count]
            for start, count in zip(text_starts.tolist(), ngram_counts.tolist())
        ]
