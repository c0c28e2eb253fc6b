"""Histogram-based, level-wise training of a batch of decision trees.

Each row's gradient and Hessian are packed into one complex number (gradient + i * Hessian), so a single addition
accumulates both. Splits and leaf values use Newton steps (Chen and Guestrin, 2016). Histograms are built only for
open nodes, using histogram subtraction: the sibling with the smaller Hessian sum is aggregated from the rows, and
the other is derived by subtracting it from the parent.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from hearthstat.learning.bitmaps import BIN_BITS, TOP_LEVELS, BitmapIndex
from hearthstat.learning.ensemble import Tree

# Evaluate candidate splits in chunks that fit in the CPU cache.
CELLS_PER_CHUNK = 2**14

# (payload, bytes per count). A width of 0 means the payload is in the sparse format of pack_histogram.
CompressedHistogram = tuple[bytes, int]


class GrowthParams(NamedTuple):
    """Tree growth hyperparameters. Setting ``columns_per_node`` enables per-node feature subsampling."""

    max_depth: int
    penalty: float
    min_curvature: float
    min_gain: float
    columns_per_node: int | None = None


class Splits(NamedTuple):
    """Per-node gradient/Hessian ``total``, with the best split's last left ``cell``, ``left_total`` and ``gain``."""

    total: np.ndarray
    cell: np.ndarray
    left_total: np.ndarray
    gain: np.ndarray


class TraversalState:
    """Tracks the current node of each row of a block, in every tree.

    ``bins`` has shape (features, rows). ``slopes`` (the gradient/Hessian pairs) and ``nodes`` have shape (trees, rows).
    """

    def __init__(
        self,
        bins: np.ndarray,
        grad_hess: np.ndarray,
        sample_mask: np.ndarray | bool = True,
    ):
        self.bins = bins
        self.slopes = grad_hess
        self.sampled = sample_mask
        self.nodes, self.rows = np.indices(grad_hess.shape)

    def descend(self, tree_batch: TreeBatch) -> None:
        """Move every row down one level. Rows already at a leaf stay there."""
        self.nodes = tree_batch.below(self.nodes, self.bins, self.rows, 1)


class Splitter:
    """Finds the best splits over ``columns``. A histogram has one cell per bin; ``starts`` holds the column offsets.

    With per-node feature subsampling, ``drawn`` holds each open node's sorted indices into ``columns``.
    """

    def __init__(
        self,
        columns: np.ndarray,
        starts: np.ndarray,
        params: GrowthParams,
        sampled_columns: np.ndarray | None = None,
    ):
        self.columns = columns
        self.starts = starts
        self.growth = params
        self.drawn = sampled_columns

    @property
    def cells(self) -> int:
        """The number of cells in a node's histogram."""
        return int(self.starts[-1])

    def locate(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature index and bin index of each cell."""
        column_idx = np.searchsorted(self.starts, cells, "right") - 1
        return self.columns[column_idx], cells - self.starts[column_idx]

    def count(
        self,
        sums: np.ndarray,
        bins: np.ndarray,
        rows: np.ndarray,
        hist_idx: np.ndarray,
        grad_hess: np.ndarray,
    ) -> None:
        """Accumulate the rows' gradients and Hessians into the histograms at ``hist_idx``, concatenated in ``sums``."""
        offsets = hist_idx * self.cells
        cells = np.empty_like(hist_idx)
        for column, start in zip(self.columns.tolist(), self.starts.tolist()):
            np.add.at(
                sums[start:],
                np.add(offsets, take_flat(bins[column], rows), out=cells),
                grad_hess,
            )

    def cumulate(self, histograms: np.ndarray) -> np.ndarray:
        """Convert histograms in place to per-column prefix sums: the left-child total of a split after each cell."""
        histograms[:, self.starts[1:-1]] -= histograms[:, : self.starts[1]].sum(
            axis=1, keepdims=True
        )
        return np.cumsum(histograms, axis=1, out=histograms)

    def best_splits(self, prefix_sums: np.ndarray, open_idx: np.ndarray) -> Splits:
        """Return the best split of each node at the given indices of ``open``. Ties go to the first candidate."""
        if self.drawn is None:
            return self.splits_at(*self._best(prefix_sums))
        cells = np.minimum(
            self.starts[:-1, None] + np.arange(np.diff(self.starts).max()),
            self.starts[1:, None] - 1,
        )
        offsets = self.cells * np.arange(len(open_idx))[:, None, None]
        return self.best_drawn_splits(
            take_flat(prefix_sums, offsets + cells[self.drawn[open_idx]]), open_idx
        )

    def best_drawn_splits(
        self, prefix_sums: np.ndarray, open_idx: np.ndarray
    ) -> Splits:
        """Return the best splits from prefix sums of shape (nodes, sampled columns, bins).

        Columns with fewer bins are padded with their last sum.
        """
        num_nodes, num_columns, num_bins = prefix_sums.shape
        total, best, left_total = self._best(
            prefix_sums.reshape(num_nodes, num_columns * num_bins)
        )
        return self.splits_at(
            total,
            self.starts[self.drawn[open_idx, best // num_bins]] + best % num_bins,
            left_total,
        )

    def splits_at(
        self, total: np.ndarray, cell: np.ndarray, left_total: np.ndarray
    ) -> Splits:
        """Return the given splits with their gains. The gain is 0 if a split is invalid or does not exceed ``min_gain``."""
        penalty = self.growth.penalty
        splittable = self._divisible(total)
        gain = np.zeros(len(total))
        hessian = total.imag + 2 * penalty
        gain[splittable] = (
            self._merits(total[splittable], left_total[splittable])
            * hessian[splittable]
        )
        if penalty:
            gain -= penalty * total.real**2 / (hessian * (hessian - penalty))
        return Splits(total, cell, left_total, gain * (gain > self.growth.min_gain))

    def _best(
        self, prefix_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's total, and the index and left-child total of its best split."""
        total = prefix_sums[:, -1]
        best = np.zeros(len(prefix_sums), np.intp)
        splittable = self._divisible(total)
        chunk_size = CELLS_PER_CHUNK // prefix_sums.shape[1] + 1
        for start in range(0, len(splittable), chunk_size):
            nodes = splittable[start : start + chunk_size]
            best[nodes] = self._merits(total[nodes, None], prefix_sums[nodes]).argmax(
                axis=1
            )
        return total, best, prefix_sums[np.arange(len(total)), best]

    def _divisible(self, total: np.ndarray) -> np.ndarray:
        penalty = self.growth.penalty
        return np.flatnonzero(
            total.imag + 2 * penalty >= 2 * (self.growth.min_curvature + penalty)
        )

    def _merits(self, total: np.ndarray, left_total: np.ndarray) -> np.ndarray:
        penalty = self.growth.penalty
        min_hessian = self.growth.min_curvature + penalty
        total_hessian = total.imag + 2 * penalty
        # With regularised child Hessians a and b, the children's scores sum to a constant plus
        # (a + b) * (left gradient - its proportional share of the total gradient)^2 / (a * b).
        left_hessian = left_total.imag + penalty
        hessian_product = left_hessian * (total_hessian - left_hessian)
        scores = np.square(
            left_total.real - left_hessian * (total.real / total_hessian)
        )
        scores *= hessian_product >= min_hessian * (total_hessian - min_hessian)
        hessian_product += np.finfo(float).tiny
        scores /= hessian_product
        return scores


class TreeBatch(Splitter):
    """Several trees stored in shared node arrays, in level order. A leaf is its own ``left`` child.

    All trees split on the same ``columns``. ``open`` holds the nodes of the deepest level. The histograms of the
    first ``counted`` of them are aggregated from the rows; the rest come from histogram subtraction.
    """

    _NUMBERINGS = "tree", "parent", "left", "feature", "cut", "open"

    def __init__(
        self,
        trees: int,
        columns: np.ndarray,
        bins: np.ndarray,
        params: GrowthParams,
        rng: np.random.Generator,
    ):
        super().__init__(columns, np.append(0, np.cumsum(bins[columns])), params)
        self.trees, self._chance = trees, rng
        self.row_seeds = rng.integers(2**64, size=trees, dtype=np.uint64) | np.uint64(1)
        self.tree = self.parent = self.left = self.feature = self.cut = np.zeros(
            0, np.intp
        )
        self.total = np.zeros(0, complex)
        self.gain = np.zeros(0)
        self.levels = []
        self._add_level(np.arange(trees), np.arange(trees), np.zeros(trees))
        self._open(np.arange(trees), trees)

    def __getstate__(self) -> dict:
        """Downcast the index arrays for pickling, since finished batches are sent to every task."""
        state = vars(self)
        return state | {
            name: _downcast_counts(state[name]) for name in self._NUMBERINGS
        }

    def __setstate__(self, state: dict) -> None:
        vars(self).update(
            state | {name: state[name].astype(np.intp) for name in self._NUMBERINGS}
        )

    @property
    def depth(self) -> int:
        """The number of levels below the roots."""
        return len(self.levels) - 1

    @property
    def growing(self) -> bool:
        """Whether any node may still be split."""
        return len(self.open) > 0 and self.depth < self.growth.max_depth

    @property
    def splitter(self) -> Splitter:
        """A standalone ``Splitter`` for the open nodes, without the tree arrays."""
        return Splitter(self.columns, self.starts, self.growth, self.drawn)

    def histograms(self, traversals: Iterable[TraversalState]) -> np.ndarray:
        """Build the gradient/Hessian histograms of the first ``counted`` open nodes, with shape (nodes, cells)."""
        is_counted = np.zeros(len(self.left), bool)
        open_idx = np.zeros(len(self.left), np.intp)
        is_counted[self.open[: self.counted]] = True
        open_idx[self.open] = np.arange(len(self.open))
        sums = np.zeros(self.counted * self.cells, complex)
        for state in traversals:
            selected = np.flatnonzero(
                take_flat(is_counted, state.nodes) & state.sampled
            )
            hist_idx = take_flat(open_idx, take_flat(state.nodes, selected))
            self.count(
                sums,
                state.bins,
                take_flat(state.rows, selected),
                hist_idx,
                take_flat(state.slopes, selected),
            )
        return sums.reshape(self.counted, -1)

    def split(self, splits: Splits) -> np.ndarray:
        """Split the open nodes with positive gain and open their children. Return a mask of the nodes that were split."""
        self.total[self.open] = splits.total
        has_gain = splits.gain > 0
        parents, (total, cell, left_total, gain) = self.open[has_gain], (
            field[has_gain] for field in splits
        )
        left = len(self.left) + 2 * np.arange(len(parents))
        right_total = total - left_total
        self.left[parents], self.gain[parents] = left, gain
        self.feature[parents], self.cut[parents] = self.locate(cell)
        self._add_level(
            self.tree[parents].repeat(2),
            parents.repeat(2),
            np.array([left_total, right_total]).T.ravel(),
        )
        right_is_smaller = right_total.imag < left_total.imag
        self._open(
            np.concatenate([left + right_is_smaller, left + ~right_is_smaller]),
            len(parents),
        )
        return has_gain

    def below(
        self, nodes: np.ndarray, bins: np.ndarray, rows: np.ndarray, num_levels: int
    ) -> np.ndarray:
        """Return the nodes that the rows reach after descending ``num_levels`` levels from ``nodes``."""
        feature_offsets = self.feature * bins.shape[1]
        jump_table = self._jumps
        for _ in range(num_levels):
            flat_idx = take_flat(feature_offsets, nodes)
            nodes = take_flat(jump_table, nodes)
            flat_idx += rows
            nodes += take_flat(bins, flat_idx)
            nodes >>= BIN_BITS
        return nodes

    def leaves(self, block: BitmapIndex) -> np.ndarray:
        """Return the leaf index of each row in a block, with shape (trees, rows)."""
        rows = np.arange(block.bins.shape[1])
        top_levels = [(self.feature, self._jumps)] * min(self.depth, TOP_LEVELS)
        reached = (
            take_flat(paths.nodes, paths.taken)
            for paths in (block.descend(root, top_levels) for root in range(self.trees))
        )
        return np.array(
            [
                self.below(nodes, block.bins, rows, self.depth - len(top_levels))
                for nodes in reached
            ]
        )

    def ancestors(self, depth: int) -> np.ndarray:
        """Map each node to its ancestor at ``depth``, or to itself if it is no deeper than that."""
        nodes = np.arange(len(self.left))
        for level in self.levels[depth + 1 :]:
            nodes[level] = nodes[self.parent[level]]
        return nodes

    def summed_upwards(self, leaf_values: np.ndarray) -> np.ndarray:
        """Return the sum of ``leaf_values`` over each node's subtree."""
        sums = leaf_values.copy()
        for level in reversed(self.levels[1:]):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def to_tree(
        self,
        tree_id: int,
        bin_edges: Sequence[np.ndarray],
        values: np.ndarray,
        covers: np.ndarray,
    ) -> Tree:
        """Extract one tree, converting its bin indices to thresholds on raw feature values."""
        nodes = np.flatnonzero(self.tree == tree_id)
        is_split = self.left[nodes] != nodes
        left = np.searchsorted(nodes, self.left[nodes])
        threshold = np.zeros(len(nodes))
        feature = self.feature[nodes]
        threshold[is_split] = [
            bin_edges[column][cut]
            for column, cut in zip(feature[is_split], self.cut[nodes[is_split]])
        ]
        index_arrays = (
            np.where(is_split, indices, -1) for indices in (left, left + 1, feature)
        )
        return Tree(
            *index_arrays,
            threshold,
            values[nodes],
            covers[nodes].astype(np.int64),
            self.gain[nodes],
        )

    @property
    def _jumps(self) -> np.ndarray:
        # Branchless child lookup: adding a bin carries into the right child's index if and only if the bin exceeds the cut.
        return ((self.left + 1) << BIN_BITS) - 1 - self.cut

    def _add_level(
        self, tree_ids: np.ndarray, parents: np.ndarray, totals: np.ndarray
    ) -> None:
        self.levels.append(slice(len(self.left), len(self.left) + len(tree_ids)))
        nodes = len(self.left) + np.arange(len(tree_ids))
        self.tree, self.parent = np.concatenate([self.tree, tree_ids]), np.concatenate(
            [self.parent, parents]
        )
        self.left, self.feature = np.concatenate([self.left, nodes]), np.concatenate(
            [self.feature, 0 * nodes]
        )
        self.total, self.gain = np.concatenate([self.total, totals]), np.concatenate(
            [self.gain, 0.0 * nodes]
        )
        self.cut = np.concatenate(
            [self.cut, np.full(len(tree_ids), (1 << BIN_BITS) - 1)]
        )

    def _open(self, nodes: np.ndarray, num_counted: int) -> None:
        self.open, self.counted, self.drawn = nodes, num_counted, None
        if self.growth.columns_per_node and self.growing:
            num_columns = len(self.columns)
            flat_idx = np.flatnonzero(
                self._chance.random((len(nodes), num_columns)).argsort()
                < self.growth.columns_per_node
            )
            self.drawn = (
                (flat_idx % num_columns)
                .astype(np.min_scalar_type(num_columns))
                .reshape(len(nodes), -1)
            )


def pack_histogram(histogram: np.ndarray) -> bytes:
    """Encode a histogram as a bitmap of its non-zero cells followed by their values, since deep nodes are sparse."""
    is_nonzero = (histogram.view(float) != 0).view(np.uint16) != 0
    return b"".join(
        [np.packbits(is_nonzero), take_flat(histogram, np.flatnonzero(is_nonzero))]
    )


def compress_histograms(histograms: np.ndarray) -> list[CompressedHistogram]:
    """Compress histograms for transfer. Integer counts, such as class counts, usually need only two bytes per cell."""
    components = histograms.view(float)
    if (
        (total := components.sum()).is_integer()
        and total < 2**53
        and components.min(initial=0) >= 0
    ):
        if np.array_equal(counts := _downcast_counts(components), components):
            return [(node_counts.tobytes(), counts.itemsize) for node_counts in counts]
    return [(pack_histogram(histogram), 0) for histogram in histograms]


def add_histogram(sums: np.ndarray, payload: bytes, bytes_per_count: int = 0) -> None:
    """Add a packed or downcast histogram to ``sums`` in place. Both must have the same number of cells."""
    if bytes_per_count:
        np.add(
            components := sums.view(float),
            np.frombuffer(payload, f"u{bytes_per_count}"),
            out=components,
        )
        return
    bitmap = np.frombuffer(payload, np.uint8, -(-len(sums) // 8))
    np.add.at(
        sums,
        np.unpackbits(bitmap).view(bool).nonzero()[0],
        np.frombuffer(payload[len(bitmap) :], complex),
    )


def take_flat(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather elements by flat index. Indices must be in range; ``wrap`` is used only because it is the fastest mode."""
    return values.take(indices, mode="wrap")


def take_rows(values: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
    """Select ``rows`` along the last axis of ``values``."""
    return (
        values[..., rows]
        if isinstance(rows, slice)
        else values.take(rows, axis=-1, mode="wrap")
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
