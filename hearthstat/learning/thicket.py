"""Joint training of tree batches on the same gradients, building the histograms of shared nodes only once.

Forests that differ only in minimum leaf size mostly choose the same splits. A *region* is the set of rows selected by
one sequence of splits, in any of the batches. Each level stores its distinct splits, and the split in *slot* s routes
its rows to regions 2s and 2s + 1 of the next level. Only the lower-weight one is *counted*, meaning that its histogram
is aggregated from the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from hearthstat.learning.bitmaps import BIN_BITS, TOP_LEVELS, BitmapIndex
from hearthstat.learning.bundles import FeatureBundle, HistogramLayout
from hearthstat.learning.grove import TreeBatch, Splits, Splitter, take_flat


class LevelSplits(NamedTuple):
    """The distinct splits of a level, sorted by ``region``."""

    region: np.ndarray
    feature: np.ndarray
    cut: np.ndarray


class Frontier(NamedTuple):
    """The state that tasks need to split the open nodes of a ``TreeBatchGroup``.

    ``counted`` holds the lower-weight region of each slot; each root has its own slot. ``splitters`` and ``slots``
    have one entry per growing batch: its splitter and the slots of its counted nodes.
    """

    row_seeds: np.ndarray
    layout: HistogramLayout
    levels: Sequence[LevelSplits]
    counted: np.ndarray
    splitters: Sequence[Splitter]
    slots: Sequence[np.ndarray]

    @property
    def cells(self) -> int:
        """The number of cells in a region's raw histogram."""
        return self.layout.counter.cells

    @property
    def goes_deeper(self) -> bool:
        """Whether the depth limit allows the children of the open nodes to be split."""
        return any(
            len(self.levels) + 1 < splitter.growth.max_depth
            for splitter in self.splitters
        )

    def nodes(
        self, first_slot: int, num_slots: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per batch, the indices of its open nodes in a slot range and their offsets among the range's regions.

        A range lists its counted regions first, followed by their siblings.
        """
        for batch_slots in self.slots:
            indices = np.flatnonzero(
                (first_slot <= batch_slots) & (batch_slots < first_slot + num_slots)
            )
            offsets = batch_slots[indices] - first_slot
            if self.levels:
                indices = np.append(indices, indices + len(batch_slots))
                offsets = np.append(offsets, offsets + num_slots)
            yield indices, offsets


class RowRouter:
    """Routes rows from the roots to a frontier's counted regions. Rows that reach a leaf continue in a sentinel slot.

    A tree's top levels are traversed with bitmaps, down to the first level where the batches split a region differently.
    """

    def __init__(self, frontier: Frontier):
        self._steps = []
        num_regions = len(frontier.row_seeds)
        self._top_levels = np.full(num_regions, TOP_LEVELS)
        tree_ids = np.arange(num_regions)
        for level, (region, feature, cut) in enumerate(frontier.levels):
            slots = np.arange(len(region))
            is_repeat = np.diff(region, prepend=-1) == 0
            np.minimum.at(self._top_levels, tree_ids[region[is_repeat]], level)
            first_slot = np.full(num_regions, len(region))
            next_copy = np.zeros(len(region) + 1, np.intp)
            first_slot[region[~is_repeat]] = slots[~is_repeat]
            # Each additional split of a region gets a copy of its rows, with an id above those of the real regions.
            next_copy[slots[is_repeat] - 1] = num_regions + np.arange(is_repeat.sum())
            region_slot = np.append(first_slot, slots[is_repeat])
            # Adding a bin index carries into the high bits, giving the right child's id, only if it exceeds the cut.
            jumps = (
                ((2 * region_slot + 1) << BIN_BITS)
                - 1
                - np.append(cut, (1 << BIN_BITS) - 1)[region_slot]
            )
            has_copy = next_copy[region_slot] > 0 if is_repeat.any() else None
            self._steps.append(
                (
                    np.append(feature, 0)[region_slot],
                    jumps,
                    has_copy,
                    next_copy[region_slot],
                )
            )
            num_regions = 2 * len(region) + 1
            tree_ids = tree_ids[region].repeat(2)
        self._slots = np.full(num_regions, -1)
        self._slots[frontier.counted] = np.arange(len(frontier.counted))
        self._counted = self._slots >= 0

    def counted_rows(
        self, block: BitmapIndex, tree: int, sample_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a tree's sampled rows that fall in counted regions, once per region, and those regions' slots."""
        top_steps = [step[:2] for step in self._steps[: self._top_levels[tree]]]
        paths = block.descend(tree, top_steps)
        if len(top_steps) == len(self._steps):
            rows = np.flatnonzero(paths.reach(self._counted) & sample_mask)
            return rows, take_flat(
                self._slots[paths.nodes], take_flat(paths.taken, rows)
            )
        rows = np.flatnonzero(sample_mask)
        return self.follow(
            block.bins,
            take_flat(paths.nodes, take_flat(paths.taken, rows)),
            rows,
            len(top_steps),
        )

    def follow(
        self,
        bins: np.ndarray,
        regions: np.ndarray | int,
        rows: np.ndarray,
        start_level: int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``counted_rows``, but route rows individually from their regions at ``start_level``."""
        regions = np.broadcast_to(regions, rows.shape)
        for features, jumps, has_copy, next_copy in self._steps[start_level:]:
            if has_copy is not None:
                copies = [(rows, regions)]
                while len(
                    to_copy := np.flatnonzero(take_flat(has_copy, copies[-1][1]))
                ):
                    copies.append(
                        (copies[-1][0][to_copy], next_copy[copies[-1][1][to_copy]])
                    )
                if len(copies) > 1:
                    rows, regions = map(np.concatenate, zip(*copies))
            flat_indices = take_flat(features * bins.shape[1], regions)
            regions = take_flat(jumps, regions)
            flat_indices += rows
            regions += take_flat(bins, flat_indices)
            regions >>= BIN_BITS
        counted = np.flatnonzero(take_flat(self._counted, regions))
        return take_flat(rows, counted), take_flat(
            self._slots, take_flat(regions, counted)
        )


class SplitSelector:
    """Finds the best splits for a frontier's nodes. With per-node column sampling, only sampled columns are evaluated.

    Otherwise each region is searched once, using the smallest minimum leaf size. The resulting split is also optimal
    for every batch whose constraint it satisfies, so only the remaining batches repeat the search.
    """

    def __init__(self, frontier: Frontier):
        self._splitters = frontier.splitters
        self._draws = frontier.splitters[0].drawn is not None
        self._work_out = (
            frontier.layout.cumulation() if self._draws else frontier.layout.expansion()
        )

    def best_splits(
        self, histograms: np.ndarray, nodes: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[Splits]:
        """Yield each batch's best splits, given the raw histograms and the frontier's ``nodes`` for a slot range."""
        if self._draws:
            for splitter, (indices, offsets) in zip(self._splitters, nodes):
                yield splitter.best_drawn_splits(
                    self._work_out(histograms, offsets, splitter.drawn[indices]),
                    indices,
                )
            return
        least_constrained = min(
            self._splitters, key=lambda splitter: splitter.growth.min_curvature
        )
        cumulative = least_constrained.cumulate(self._work_out(histograms))
        shared = least_constrained.best_splits(cumulative, np.arange(len(cumulative)))
        for splitter, (indices, offsets) in zip(self._splitters, nodes):
            splits = splitter.splits_at(
                shared.total[offsets], shared.cell[offsets], shared.left_total[offsets]
            )
            invalid = np.flatnonzero(splits.gain != shared.gain[offsets])
            for field, recomputed in zip(
                splits,
                splitter.best_splits(cumulative[offsets[invalid]], indices[invalid]),
            ):
                field[invalid] = recomputed
            yield splits


class TreeBatchGroup:
    """New tree batches that share columns and gradients. ``groves`` holds the batches that are still growing."""

    def __init__(self, batches: Sequence[TreeBatch], bundles: Sequence[FeatureBundle]):
        self._layout = HistogramLayout(batches[0], bundles)
        self.groves = [batch for batch in batches if batch.growing]
        self._levels = []
        self._counted, self._regions = np.arange(batches[0].trees), [
            batch.open for batch in self.groves
        ]

    @property
    def frontier(self) -> Frontier:
        """The frontier of the level to be split next."""
        counted = (
            regions[: batch.counted].astype(np.int32)
            for batch, regions in zip(self.groves, self._regions)
        )
        slots = [regions // 2 if self._levels else regions for regions in counted]
        splitters = [batch.splitter for batch in self.groves]
        return Frontier(
            self.groves[0].row_seeds,
            self._layout,
            tuple(self._levels),
            self._counted,
            splitters,
            slots,
        )

    def split(self, splits: Sequence[Splits]) -> None:
        """Split the open nodes of each batch and deduplicate the resulting child regions across batches."""
        layout, split_keys = self.groves[0], []
        for batch, regions, batch_splits in zip(
            self.groves, self._regions, splits, strict=True
        ):
            selected = batch.split(batch_splits)
            if batch.growing:
                split_keys.append(
                    regions[selected] * layout.cells + batch_splits.cell[selected]
                )
        self.groves = [batch for batch in self.groves if batch.growing]
        if not self.groves:
            return
        distinct_keys = np.unique(np.concatenate(split_keys))
        region, cell = np.divmod(distinct_keys, layout.cells)
        self._levels.append(
            LevelSplits(
                *(field.astype(np.int32) for field in (region, *layout.locate(cell)))
            )
        )
        self._counted, self._regions = np.zeros(len(distinct_keys), np.int32), []
        for batch, batch_keys in zip(self.groves, split_keys):
            slots = np.searchsorted(distinct_keys, batch_keys)
            self._regions.append(
                2 * np.tile(slots, 2)
                + batch.open
                - batch.left[batch.parent[batch.open]]
            )
            self._counted[slots] = self._regions[-1][: batch.counted]
