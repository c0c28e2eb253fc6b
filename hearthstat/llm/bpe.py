"""Byte-level BPE encoding and decoding, using a hierarchical-bitmap priority queue of merge ranks.

Both are narrow transformations over Arrow batches: the vocabulary is broadcast and no text is shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.frames import AliasedInput
from hearthstat.llm.token_memo import (
    TOKEN_ID_DTYPE,
    BroadcastVocabulary,
    encode_by_chunks,
)
from hearthstat.llm.words import split_bytes, flatten_bytes, limit_arrow_batch_size

# Pre-tokenization regex for byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Sentinel for a missing token or rank.
NONE = -1


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary from a rank file. Each line holds a Base64 token and its id, which is also its merge rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(
    docs: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text, packed as little-endian unsigned 32-bit integers.

    No special tokens are used. Null or empty text yields no ids, and duplicate rows are encoded identically. Empty
    input gives empty output, and an existing ``ids`` column is replaced. Each text is loaded in full, using memory
    linear in its length.
    """
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(f"the vocabulary lacks {len(missing)} of the 256 single bytes")
    limit_arrow_batch_size(docs.sparkSession)
    vocabulary = BroadcastVocabulary(docs.sparkSession, dict(ranks))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_ranks, cache = vocabulary.open()
        encoder = BytePairEncoder(token_ranks)
        for texts in batches:
            yield encode_by_chunks(texts, encoder.encode, cache)

    inputs = AliasedInput(docs)
    return inputs.restore(inputs.rows, ids=encode(inputs[text_col].cast("binary")))


def decode_ids(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode the packed ``ids`` into a binary ``decoded`` column. Null ids decode as empty; unknown ids raise."""
    limit_arrow_batch_size(df.sparkSession)
    id_to_token = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
    )
    vocabulary = df.sparkSession.sparkContext.broadcast(tokens)

    # Returning the ids makes this UDF their only consumer, so Spark can chain it in the worker that produced them.
    @F.arrow_udf("ids binary, decoded binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed_ids in batches:
            data, offsets = flatten_bytes(packed_ids)
            pieces = vocabulary.value.take(data.view(TOKEN_ID_DTYPE))
            if pieces.null_count or np.any(offsets % TOKEN_ID_DTYPE.itemsize):
                raise ValueError("the ids are not those of this vocabulary")
            text, piece_offsets = flatten_bytes(pieces)
            decoded = split_bytes(
                text, piece_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
            ).cast(pa.binary())
            yield pa.StructArray.from_arrays([packed_ids, decoded], ["ids", "decoded"])

    inputs = AliasedInput(df)
    decoded_df = inputs.rows.withColumn("both", decode(inputs["ids"]))
    return inputs.restore(decoded_df, ids="both.ids", decoded="both.decoded")


class RankQueue:
    """A bucket priority queue of candidate merge positions, with one bucket per rank.

    A bitmap marks the non-empty buckets. Two further levels mark the non-zero 64-bit words of the level below, so
    three find-first-set operations locate the lowest rank regardless of queue size.
    """

    def __init__(self, num_ranks: int):
        self._buckets: list[list[int]] = [[] for _ in range(num_ranks)]
        self._sorted: set[int] = set()
        self._leaves = [0] * ((num_ranks >> 6) + 1)
        self._branches = [0] * ((num_ranks >> 12) + 1)
        self._root = 0

    def push(self, rank: int, position: int) -> None:
        """Add a position to the bucket for ``rank``, which must not be one that is already being consumed."""
        bucket = self._buckets[rank]
        if not bucket:
            self._leaves[rank >> 6] |= 1 << (rank & 63)
            self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
            self._root |= 1 << (rank >> 12)
        bucket.append(position)

    def lowest_buckets(self) -> Iterator[tuple[int, list[int]]]:
        """Yield the lowest rank and its bucket until the queue is empty. Buckets pop their leftmost position first.

        A partially consumed bucket is yielded again once its rank is the lowest.
        """
        while self._root:
            branch = _lowest_set_bit(self._root)
            leaf = branch << 6 | _lowest_set_bit(self._branches[branch])
            rank = leaf << 6 | _lowest_set_bit(self._leaves[leaf])
            bucket = self._buckets[rank]
            if rank not in self._sorted:
                self._sorted.add(rank)
                bucket.sort(reverse=True)
            yield rank, bucket
            if not bucket:
                self._sorted.remove(rank)
                self._leaves[leaf] ^= 1 << (rank & 63)
                if not self._leaves[leaf]:
                    self._branches[branch] ^= 1 << (leaf & 63)
                    if not self._branches[branch]:
                        self._root ^= 1 << branch


class BytePairEncoder:
    """Encodes a pre-token by vocabulary lookup, or else by repeatedly merging its lowest-ranked, leftmost pair."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._queue = RankQueue(max(ranks.values()) + 1)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pair_ranks = np.full((256, 256), NONE)
        for token, rank in ranks.items():
            if len(token) == 2:
                self._pair_ranks[token[0], token[1]] = rank

    def encode(self, texts: Sequence[bytes]) -> pa.Array:
        """Return the packed ids of each text. All pre-tokens are processed in one buffer, with separators between."""
        pieces, text_starts = [], [0]
        for text in texts:
            for pre_token in self._split(text.decode("utf-8", "surrogateescape")):
                pieces.append(pre_token.encode("utf-8", "surrogateescape"))
            text_starts.append(len(pieces))
        data = b"\0".join([b"", *pieces, b""])
        seps = np.cumsum([0, *map(len, pieces)]) + np.arange(len(pieces) + 1)
        codes = np.frombuffer(data, np.uint8)
        tokens = self._byte_ranks[codes]
        tokens[seps] = NONE
        for piece, sep in zip(pieces, seps.tolist()):
            if piece in self._ranks:
                tokens[sep + 1], tokens[sep + 2 : sep + 1 + len(piece)] = (
                    self._ranks[piece],
                    NONE,
                )
        pairs = np.where(
            np.minimum(tokens[:-1], tokens[1:]) == NONE,
            NONE,
            self._pair_ranks[codes[:-1], codes[1:]],
        )
        merged = np.array(self._merge(data, tokens.tolist(), pairs.tolist()))
        offsets = np.cumsum(merged != NONE)[seps[text_starts]] * TOKEN_ID_DTYPE.itemsize
        return split_bytes(merged[merged != NONE].astype(TOKEN_ID_DTYPE), offsets)

    def _merge(self, data: bytes, tokens: list[int], pairs: list[int]) -> list[int]:
        """Apply BPE merges in place. ``pairs`` holds the merge rank of each token with its successor.

        Tokens form a doubly linked list indexed by start offset. A merge leaves stale queue entries for its neighbours,
        which are skipped when their rank no longer matches the pair's (lazy deletion). Runs in near-linear time.
        """
        get_rank, push = self._ranks.get, self._queue.push
        next_pos = list(range(1, len(data) + 1))
        prev_pos = list(range(-1, len(data)))
        for start, rank in enumerate(pairs):
            if rank != NONE:
                push(rank, start)
        for rank, bucket in self._queue.lowest_buckets():
            while bucket:
                if pairs[start := bucket.pop()] != rank:
                    continue
                removed, before = next_pos[start], prev_pos[start]
                after = next_pos[start] = next_pos[removed]
                prev_pos[after], tokens[start] = start, rank
                tokens[removed] = pairs[removed] = NONE
                left = pairs[before] = (
                    NONE
                    if tokens[before] == NONE
                    else get_rank(data[before:after], NONE)
                )
                right = pairs[start] = (
                    NONE
                    if tokens[after] == NONE
                    else get_rank(data[start : next_pos[after]], NONE)
                )
                if left != NONE:
                    push(left, before)
                if right != NONE:
                    push(right, start)
                # A new pair is longer than this token, so its rank differs. If it is lower, it must be merged first.
                if NONE < left < rank or NONE < right < rank:
                    break
        return tokens


def _lowest_set_bit(word: int) -> int:
    return (word & -word).bit_length() - 1
