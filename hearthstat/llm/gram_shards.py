"""Sharded counts of hashed n-grams, and the binary format used to shuffle them.

A shard is a key range. A task serializes its records into one binary cell per shard, and deserializes all cells of an
Arrow batch as one array, so the per-record overhead stays low regardless of the number of shards.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from hearthstat.llm.words import split_bytes, flatten_bytes

KEY_BITS = 52
# Columns: the n-gram's count, the total count of its followers, and the number of followers with count 1, 2 and 3+.
# float32 is exact up to 2^24, with a relative error below 1e-7 beyond that.
COUNTS_DTYPE = np.dtype((np.float32, 5))
ENTRY_DTYPE = np.dtype([("key", np.int64), ("counts", COUNTS_DTYPE)])
# Nearly all counts fit a one-byte code. Exclusive limits on the n-gram's count and its followers with count 1 and 2.
CODE_LIMITS = (4, 21, 3)
ESCAPE_CODE = 255
COUNTS_CODEBOOK = np.zeros(ESCAPE_CODE + 1, COUNTS_DTYPE)
COUNTS_CODEBOOK[: np.prod(CODE_LIMITS)] = [
    (count, n1 + 2 * n2, n1, n2, 0) for count, n1, n2 in np.ndindex(CODE_LIMITS)
]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in ascending key order, and the inverse indices.

    Equivalent to ``np.unique`` for non-negative keys. Sorting values is several times faster than an argsort, so the
    indices are packed into the low bits. If that drops key bits and breaks the order, a stable sort corrects it.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 63, 0)
    order = np.sort(keys >> dropped_bits << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )
    sorted_keys = keys.take(order)
    if dropped_bits and (sorted_keys[1:] < sorted_keys[:-1]).any():
        sorted_keys = keys.take(order := order.take(sorted_keys.argsort(kind="stable")))
    is_first = np.ones(len(keys), bool)
    inverse = np.empty(len(keys), np.intp)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse[order] = is_first.cumsum() - 1
    return order.compress(is_first), inverse


def build_entries(
    keys: np.ndarray, counts: np.ndarray, first_column: int = 0
) -> np.ndarray:
    """Sum ``counts`` by key into entries sorted by key, filling the count columns starting at ``first_column``."""
    first_indices, inverse = distinct(keys)
    entries = np.zeros(len(first_indices), ENTRY_DTYPE)
    entries["key"] = keys.take(first_indices)
    for column, values in enumerate(counts.T, first_column):
        entries["counts"][:, column] = np.bincount(inverse, values)
    return entries


def find_shard_bounds(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the shards that the sorted keys fall into, and the offsets of the shard boundaries."""
    shard_ids = (keys // (2**KEY_BITS // shards + 1)).astype(np.int32)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=np.int32(-1)) != 0)
    return shard_ids[starts], np.append(starts, len(keys))


def serialize_by_shard(
    keys: np.ndarray, records: np.ndarray, shards: int
) -> dict[str, pa.Array]:
    """Serialize records into ``shard`` and ``cell`` columns. The records must be sorted by key."""
    shard_ids, bounds = find_shard_bounds(keys, shards)
    return {"shard": pa.array(shard_ids), "cell": split_records(records, bounds)}


def split_records(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split records into one binary cell per pair of consecutive ``bounds``."""
    return split_bytes(
        records.ravel().view(np.uint8), bounds * records[:1].nbytes
    ).cast(pa.binary())


def deserialize_records(
    cells: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    """Deserialize all cells into a single array of records."""
    data, _ = flatten_bytes(
        cells.combine_chunks() if isinstance(cells, pa.ChunkedArray) else cells
    )
    return np.frombuffer(data, dtype)


def compress(arrays: Sequence[np.ndarray]) -> bytes:
    """Compress arrays into one cell. Integers are byte-shuffled so that their zero high bytes are contiguous."""
    parts = []
    for array in arrays:
        raw = np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize)
        compressed = pa.compress(
            (raw.T if array.dtype.kind in "iu" else raw).ravel(), "zstd", asbytes=True
        )
        parts.append((array.dtype, array.shape, array.nbytes, compressed))
    return pickle.dumps(parts)


def decompress(cell: pa.Scalar) -> list[np.ndarray]:
    """Decompress a cell into its arrays."""
    arrays = []
    for dtype, shape, size, compressed in pickle.loads(cell.as_buffer()):
        raw = np.frombuffer(
            pa.decompress(compressed, size, "zstd", asbytes=True), np.uint8
        )
        raw = (
            np.column_stack(raw.reshape(dtype.itemsize, -1))
            if dtype.kind in "iu"
            else raw
        )
        arrays.append(raw.view(dtype).reshape(shape))
    return arrays


def encode_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a one-byte code for each row of counts, and the overflow rows that were assigned ``ESCAPE_CODE``."""
    count, _, n1, n2, n3_plus = counts.T
    fits = (
        (count < CODE_LIMITS[0])
        & (n1 < CODE_LIMITS[1])
        & (n2 < CODE_LIMITS[2])
        & (n3_plus == 0)
    )
    codes = np.where(
        fits, (count * CODE_LIMITS[1] + n1) * CODE_LIMITS[2] + n2, ESCAPE_CODE
    )
    return codes.astype(np.uint8), counts[~fits]


def decode_counts(
    codes: np.ndarray, overflow: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a lookup table of counts, and each code's row index in it."""
    rows = codes.astype(np.int32)
    rows[np.flatnonzero(codes == ESCAPE_CODE)] = len(COUNTS_CODEBOOK) + np.arange(
        len(overflow)
    )
    return np.vstack([COUNTS_CODEBOOK, overflow]), rows


def pack_entries(keys: np.ndarray, codes: np.ndarray, overflow: np.ndarray) -> bytes:
    """Delta-encode sorted keys and compress them with their encoded counts, to about four bytes per entry."""
    deltas = np.diff(keys)
    return compress(
        [
            keys[:1],
            deltas.astype(np.min_scalar_type(deltas.max(initial=0))),
            codes,
            overflow,
        ]
    )


def unpack_entries(cell: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a cell into its keys and their encoded counts."""
    first_key, deltas, codes, overflow = decompress(cell)
    return np.concatenate([first_key, deltas], dtype=np.int64).cumsum(), codes, overflow


def merge_entries(
    keys: np.ndarray, codes: np.ndarray, overflow: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sums of their encoded counts.

    Most keys occur once, or twice (with the n-gram count and with the follower counts). These are never decoded.
    """
    first_indices, inverse = distinct(keys)
    duplicate_indices = np.flatnonzero(
        first_indices.take(inverse) != np.arange(len(keys))
    )
    second_codes = np.zeros(len(first_indices), np.uint8)
    second_codes[inverse.take(duplicate_indices)] = codes.take(duplicate_indices)
    sums = _build_code_sum_table()[codes.take(first_indices), second_codes]
    sums[np.bincount(inverse) > 2] = ESCAPE_CODE
    (table, rows), escaped = decode_counts(codes, overflow), np.flatnonzero(
        sums.take(inverse) == ESCAPE_CODE
    )
    return (
        keys.take(first_indices),
        sums,
        build_entries(inverse.take(escaped), table.take(rows.take(escaped), axis=0))[
            "counts"
        ],
    )


def lookup_counts(
    shard: pa.ChunkedArray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up the encoded counts of ``keys`` in a shard's packed cell, if it has one. Missing keys get zero counts."""
    if not (len(shard) and len(keys)):
        return encode_counts(np.zeros(len(keys), COUNTS_DTYPE))
    shard_keys, codes, overflow = unpack_entries(shard[0])
    positions = _interpolation_search(shard_keys, keys)
    matched_codes = codes.take(positions) * (shard_keys.take(positions) == keys)
    table, rows = decode_counts(codes, overflow)
    return matched_codes, table.take(
        rows.take(positions.compress(matched_codes == ESCAPE_CODE)), axis=0
    )


def _build_code_sum_table() -> np.ndarray:
    """Build a lookup table that maps each pair of codes to the code of their summed counts."""
    sums, _ = encode_counts(np.concatenate(COUNTS_CODEBOOK[:, None] + COUNTS_CODEBOOK))
    sums = sums.reshape(len(COUNTS_CODEBOOK), -1)
    sums[ESCAPE_CODE] = sums[:, ESCAPE_CODE] = ESCAPE_CODE
    return sums


def _interpolation_search(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Locate ``keys`` in ``sorted_keys``. Hashes are uniform, so their high bits give the index to within a few slots."""
    keys = keys.clip(sorted_keys[0], sorted_keys[-1])
    low_bits = (int(sorted_keys[-1] - sorted_keys[0]) // len(sorted_keys)).bit_length()
    bucket_sizes = np.bincount((sorted_keys - sorted_keys[0]) >> low_bits)
    positions = (bucket_sizes.cumsum() - bucket_sizes).take(
        (keys - sorted_keys[0]) >> low_bits
    )
    pending = np.flatnonzero(sorted_keys.take(positions) < keys)
    while len(pending):
        positions[pending] = next_positions = positions.take(pending) + 1
        pending = pending.compress(
            sorted_keys.take(next_positions) < keys.take(pending)
        )
    return positions
