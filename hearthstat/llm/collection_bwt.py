"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Each iteration prepends one more symbol of every string, which inserts one suffix per string into the sorted order.
The order is stored on disk: an iteration reads the previous file sequentially, writes the next, and holds one block
in memory (Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP construction for very large collections of strings",
2016).

Each file entry describes one suffix. The low byte is the symbol preceding the suffix, and the remaining bits are
the length of its longest common prefix (LCP) with the previous entry.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem

from hearthstat.llm.words import flatten_bytes

BLOCK_ENTRIES = 1 << 17
ALPHABET = np.arange(256, dtype=np.uint8)


@dataclass(frozen=True)
class CollectionBwt:
    """The BWT (``symbols``) and LCP array (``common_prefixes``) of all suffixes in sorted order.

    ``whole_rows`` holds the row of each complete string, where the symbol represents the end marker.
    """

    symbols: np.ndarray
    common_prefixes: np.ndarray
    whole_rows: np.ndarray

    def suffix_rows(self, num_offsets: int) -> np.ndarray:
        """Return the inverse suffix array for each string's first ``num_offsets`` offsets, clamped to the empty suffix."""
        proper_suffix_rows = np.delete(
            np.arange(len(self.symbols), dtype=np.int32), self.whole_rows
        )
        rows_by_symbol = proper_suffix_rows[
            np.argsort(self.symbols[proper_suffix_rows], kind="stable")
        ]
        next_suffix_row = np.concatenate(
            [np.arange(len(self.whole_rows), dtype=np.int32), rows_by_symbol]
        )
        rows = [self.whole_rows.astype(np.int32)]
        while len(rows) < num_offsets:
            rows.append(next_suffix_row[rows[-1]])
        return np.column_stack(rows)


class _Insertions(NamedTuple):
    """The suffixes to insert in one iteration, sorted by row, with their string indices and LCPs with both neighbours."""

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_collection_bwt(
    strings: pa.Array, folder: str, block_entries: int = BLOCK_ENTRIES
) -> CollectionBwt:
    """Build the BWT of one or more binary strings, writing intermediate files to a temporary subfolder of ``folder``.

    Shorter strings are added in later iterations, so all strings finish in the last one and early files stay small.
    """
    data, offsets = flatten_bytes(strings)
    lengths = np.diff(offsets)
    max_length = int(lengths.max())
    entry_dtype = np.min_scalar_type(max(max_length, 1) << 8)
    pending = _Insertions(*np.zeros((4, 0), np.int64))
    num_entries = 0
    with _temp_subfolder(folder) as temp_fs:
        temp_fs.open_output_stream(f"column-{max_length + 1}").close()
        for column in range(max_length, -1, -1):
            pending = _add_empty_suffixes(pending, np.flatnonzero(lengths == column))
            num_entries += len(pending.rows)
            symbols = (
                data[offsets[pending.strings] + column - 1]
                if column
                else np.zeros(len(lengths), np.uint8)
            )
            scan = _InsertionScan(len(symbols), entry_dtype)
            prev_file, next_file = f"column-{column + 1}", f"column-{column}"
            with temp_fs.open_input_stream(
                prev_file
            ) as source, temp_fs.open_output_stream(next_file) as sink:
                for block, inserted_idx in _merge(
                    source, pending, symbols, num_entries, entry_dtype, block_entries
                ):
                    sink.write(block)
                    scan.read(block, inserted_idx)
            temp_fs.delete_file(prev_file)
            if column:
                pending = scan.next_insertions(pending.strings, symbols)
        with temp_fs.open_input_stream("column-0") as source:
            entries = np.frombuffer(source.read(), entry_dtype)
    return CollectionBwt(
        entries.astype(np.uint8),
        entries >> 8,
        pending.rows[np.argsort(pending.strings)],
    )


def _add_empty_suffixes(pending: _Insertions, string_ids: np.ndarray) -> _Insertions:
    """Add the empty suffixes of new strings. They sort after those of earlier strings and before all other suffixes."""
    rows = len(pending.strings) + np.arange(len(string_ids))
    zero_lcps = np.zeros_like(string_ids)
    shifted = pending._replace(rows=pending.rows + len(string_ids))
    return _Insertions(
        *map(np.concatenate, zip((string_ids, rows, zero_lcps, zero_lcps), shifted))
    )


def _merge(
    source: pa.NativeFile,
    pending: _Insertions,
    symbols: np.ndarray,
    num_entries: int,
    dtype: np.dtype,
    block_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge pending insertions into the existing entries, yielding each block and the indices of its new entries."""
    successor_rows = pending.rows + 1
    for start in range(0, num_entries, block_size):
        block = np.empty(min(block_size, num_entries - start), dtype)
        new_slice = slice(*np.searchsorted(pending.rows, (start, start + len(block))))
        inserted_idx = pending.rows[new_slice] - start
        is_existing = np.ones(len(block), bool)
        is_existing[inserted_idx] = False
        block[is_existing] = np.frombuffer(
            source.read((len(block) - len(inserted_idx)) * block.itemsize), dtype
        )
        # An entry that follows an insertion has a new predecessor, so its LCP must be updated.
        successor_slice = slice(
            *np.searchsorted(successor_rows, (start, start + len(block)))
        )
        successor_idx = successor_rows[successor_slice] - start
        block[successor_idx] = (
            pending.below[successor_slice] << 8 | block[successor_idx] & 0xFF
        )
        block[inserted_idx] = pending.above[new_slice] << 8 | symbols[new_slice]
        yield block, inserted_idx


class _InsertionScan:
    """Computes the next iteration's ranks and LCPs in a single pass over the merged blocks.

    An extended suffix is ranked by the position of its symbol among equal symbols. Its neighbours come from the
    nearest entries with the same symbol, and its LCP with each is one more than the minimum LCP over the range
    between them. The last entry of each symbol is carried into the next block, so both work across block boundaries.
    """

    def __init__(self, num_insertions: int, entry_dtype: np.dtype):
        self._ranks, self._above, self._below = np.zeros((3, num_insertions), np.int64)
        self._counts = np.zeros(len(ALPHABET), np.int64)
        self._surveyed = 0
        self._carried = np.zeros(0, entry_dtype)
        self._carried_owners = np.zeros(0, np.int64)

    def read(self, block: np.ndarray, inserted_idx: np.ndarray) -> None:
        entries = np.concatenate([self._carried, block, block[:1]])
        unresolved = np.flatnonzero(self._carried_owners >= 0)
        symbols = entries[:-1].astype(np.uint8)
        order = np.argsort(symbols, kind="stable")
        starts = np.searchsorted(symbols, ALPHABET, sorter=order)
        ends = np.append(starts[1:], len(symbols))

        positions = np.concatenate([unresolved, inserted_idx + len(self._carried)])
        insertion_ids = np.concatenate(
            [
                self._carried_owners[unresolved],
                self._surveyed + np.arange(len(inserted_idx)),
            ]
        )
        is_new = np.zeros(len(symbols), bool)
        new_symbols = symbols[positions]
        sorted_idx = np.empty_like(positions)
        is_new[positions] = True
        sorted_idx[np.argsort(new_symbols, kind="stable")] = np.flatnonzero(
            is_new.take(order)
        )

        prior_counts = self._counts - (self._counts > 0)
        self._ranks[insertion_ids] = sorted_idx + (prior_counts - starts).take(
            new_symbols
        )
        has_prev = sorted_idx > starts.take(new_symbols)
        has_next = sorted_idx + 1 < ends.take(new_symbols)
        self._above[insertion_ids[has_prev]] = 1 + _compute_lcp(
            entries, order[sorted_idx[has_prev] - 1], positions[has_prev]
        )
        self._below[insertion_ids[has_next]] = 1 + _compute_lcp(
            entries, positions[has_next], order[sorted_idx[has_next] + 1]
        )

        last_idx = np.sort(order[ends[ends > starts] - 1])
        min_entries = np.minimum.reduceat(entries[:-1], np.append(0, last_idx[:-1] + 1))
        self._carried, self._carried_owners = min_entries >> 8 << 8 | symbols[
            last_idx
        ], np.full(len(last_idx), -1)
        self._carried_owners[np.searchsorted(last_idx, positions[~has_next])] = (
            insertion_ids[~has_next]
        )
        self._counts, self._surveyed = (
            prior_counts + ends - starts,
            self._surveyed + len(inserted_idx),
        )

    def next_insertions(
        self, string_ids: np.ndarray, symbols: np.ndarray
    ) -> _Insertions:
        rows = (
            len(string_ids)
            + (np.cumsum(self._counts) - self._counts)[symbols]
            + self._ranks
        )
        order = np.argsort(symbols, kind="stable")
        return _Insertions(
            string_ids[order], rows[order], self._above[order], self._below[order]
        )


def _compute_lcp(
    entries: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of rows. Pairs are reversed so ``reduceat`` does not scan the gaps between them."""
    bounds = np.column_stack([start_rows[::-1], end_rows[::-1]]).ravel() + 1
    return np.minimum.reduceat(entries, bounds)[-2::-2] >> 8


@contextmanager
def _temp_subfolder(folder: str) -> Iterator[FileSystem]:
    """Create a unique temporary subfolder for a single build attempt and delete it on exit."""
    file_system, parent = FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    path = f"{parent}/bwt-{uuid.uuid4().hex}"
    file_system.create_dir(path)
    try:
        yield SubTreeFileSystem(path, file_system)
    finally:
        file_system.delete_dir(path)
