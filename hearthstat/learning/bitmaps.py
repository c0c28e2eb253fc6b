"""Row bitmaps for traversing the top levels of a tree, processing eight rows per byte instead of one row at a time.

A level is represented by each node's split feature and *jump* offset. Adding a bin index to the offset and shifting
right by ``BIN_BITS`` gives the index of the child node for that bin.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

BIN_BITS = 16
LAST_BIN = (1 << BIN_BITS) - 1
# Each level doubles the number of bitmaps. Beyond this depth, routing rows individually is cheaper.
TOP_LEVELS = 6
# Maximum number of split bitmaps cached per block. A full cache uses 64 bytes per row.
MAX_BITMAPS = 2**9


class DecisionPaths(NamedTuple):
    """Paths through the top levels: each path's end node and row bitmap, and the path index ``taken`` by each row."""

    nodes: np.ndarray
    members: np.ndarray
    taken: np.ndarray

    def reach(self, node_mask: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows that reach any node selected by ``node_mask``."""
        return _union_mask(self.members[node_mask[self.nodes]], len(self.taken)).view(
            bool
        )


class BitmapIndex:
    """Bitmap index over a block's ``bins``, shaped (features, rows). Split bitmaps are cached and shared by trees."""

    def __init__(self, bins: np.ndarray):
        self.bins = bins
        self._above = lru_cache(MAX_BITMAPS)(
            lambda feature, split_bin: np.packbits(bins[feature] > split_bin)
        )

    def descend(
        self, root: int, levels: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> DecisionPaths:
        """Route all rows from ``root`` through at most ``TOP_LEVELS`` levels."""
        num_rows = self.bins.shape[1]
        nodes = np.array([root])
        bitmaps = np.empty((1 << len(levels), -(-num_rows // 8)), np.uint8)
        bitmaps[0] = 0xFF
        # A path index fits in one byte, so eight rows can be shifted at once as a 64-bit word.
        path_ids = np.zeros(bitmaps.shape[1], np.uint64)
        for level, (features, jumps) in enumerate(levels):
            left = bitmaps[: len(nodes)]
            right = bitmaps[len(nodes) : 2 * len(nodes)]
            node_jumps = jumps[nodes]
            split_bitmaps = map(
                self._above, features[nodes].tolist(), (~node_jumps & LAST_BIN).tolist()
            )
            np.concatenate(list(split_bitmaps), out=right.ravel())
            right &= left
            left ^= right
            path_ids |= _union_mask(right, path_ids.nbytes).view(np.uint64) << level
            nodes = np.concatenate([node_jumps, node_jumps + LAST_BIN]) >> BIN_BITS
        return DecisionPaths(nodes, bitmaps, path_ids.view(np.uint8)[:num_rows])


def _union_mask(bitmaps: np.ndarray, num_rows: int) -> np.ndarray:
    return np.unpackbits(np.bitwise_or.reduce(bitmaps), count=num_rows)
