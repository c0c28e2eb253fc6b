"""Feature bundling for features with few distinct bin combinations, such as flags or county-level attributes.

A bundle's histogram has one cell per combination, so each row is accumulated once for all of the bundle's features.
Per-feature histograms are sums of these cells and are computed only during split selection. Features that fit no
bundle are accumulated individually.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from hearthstat.learning.grove import Splitter, take_flat

MAX_COMBINATIONS = 2**8


class FeatureBundle(NamedTuple):
    """A group of features and their distinct observed bin combinations, encoded as sorted byte strings."""

    features: list[int]
    combinations: np.ndarray

    @property
    def bins(self) -> np.ndarray:
        """The decoded bin indices, shaped (features, combinations)."""
        num_features = len(self.features)
        return (
            self.combinations.view(f"u{self.combinations.itemsize // num_features}")
            .reshape(-1, num_features)
            .T
        )

    def codes(self, bins: np.ndarray) -> np.ndarray:
        """Return the index of each row's bin combination."""
        return np.searchsorted(
            self.combinations, _encode_bin_combinations(bins[self.features])
        ).astype(bins.dtype)


def find_bundles(bins: RDD) -> list[FeatureBundle]:
    """Find feature bundles in an RDD of binned blocks. Candidates from the first block are validated on all rows."""
    groups = [
        group
        for candidates in bins.map(_group_features).take(1)
        for group in candidates
    ]
    if not groups:
        return []

    def capped_union(*combinations: np.ndarray) -> np.ndarray:
        return np.unique(np.concatenate(combinations))[: MAX_COMBINATIONS + 1]

    block_combinations = bins.map(
        lambda block: [
            capped_union(_encode_bin_combinations(block[group])) for group in groups
        ]
    )
    merged = block_combinations.treeReduce(
        lambda left, right: list(map(capped_union, left, right))
    )
    return [
        FeatureBundle(group, distinct)
        for group, distinct in zip(groups, merged)
        if len(distinct) <= MAX_COMBINATIONS
    ]


class HistogramLayout:
    """Histogram cell layout for a splitter's columns: unbundled columns first, followed by bundles.

    ``counter`` expects a block's bins to be followed by its codes for each bundle.
    """

    def __init__(self, splitter: Splitter, bundles: Sequence[FeatureBundle]):
        self._columns = splitter.columns
        self._starts = splitter.starts
        bundle_masks = [np.isin(self._columns, bundle.features) for bundle in bundles]
        used_indices = [
            index - len(bundles)
            for index, mask in enumerate(bundle_masks)
            if mask.sum() > 1
        ]
        self._bundles, self._single = [
            bundles[index] for index in used_indices
        ], np.ones(len(self._columns), bool)
        for index in used_indices:
            self._single &= ~bundle_masks[index]
        sizes = [
            0,
            *np.diff(self._starts)[self._single],
            *(len(bundle.combinations) for bundle in self._bundles),
        ]
        self.counter = Splitter(
            np.array([*self._columns[self._single], *used_indices]),
            np.cumsum(sizes),
            splitter.growth,
        )

    def expansion(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that expands bundled histograms into new arrays in the splitter's per-feature layout."""
        unbundled_mask, projection = self._single.repeat(np.diff(self._starts)), []
        for bundle in self._bundles:
            projection.append(np.zeros((len(bundle.combinations), len(unbundled_mask))))
            for feature, bins in zip(bundle.features, bundle.bins):
                for start in self._starts[:-1][self._columns == feature]:
                    projection[-1][np.arange(len(bins)), start + bins] = 1
        if not projection:
            return np.copy
        projection, num_unbundled = (
            np.vstack(projection)[:, ~unbundled_mask],
            unbundled_mask.sum(),
        )
        order = np.argsort(~unbundled_mask, kind="stable").argsort()

        def expand(histograms: np.ndarray) -> np.ndarray:
            cells = np.empty((len(histograms), len(order)), complex)
            bundled = histograms[:, num_unbundled:]
            cells[:, :num_unbundled] = histograms[:, :num_unbundled]
            cells.real[:, num_unbundled:], cells.imag[:, num_unbundled:] = (
                np.array([bundled.real, bundled.imag]) @ projection
            )
            return cells.take(order, axis=1)

        return expand

    def cumulation(self) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that computes prefix sums for selected nodes and columns, shaped (nodes, columns, bins)."""
        sizes = np.diff(self._starts)
        starts = iter(self.counter.starts)
        column_layouts = {}
        for column, size in zip(self._columns[self._single], sizes[self._single]):
            column_layouts[column] = next(starts), np.arange(size)
        for bundle, start in zip(self._bundles, starts):
            column_layouts |= {
                feature: (start, bins)
                for feature, bins in zip(bundle.features, bundle.bins)
            }
        # For each column: its histogram cell indices sorted by bin, and the cumulative cell count at each bin.
        cell_indices = np.zeros(
            (len(sizes), np.diff(self.counter.starts).max()), np.intp
        )
        bin_ends = np.zeros((len(sizes), sizes.max()), np.intp)
        for index, (start, bins) in enumerate(map(column_layouts.get, self._columns)):
            cell_indices[index, : len(bins)] = start + bins.argsort()
            bin_ends[index] = np.bincount(bins, minlength=sizes.max()).cumsum()

        def compute_prefix_sums(
            histograms: np.ndarray, nodes: np.ndarray, columns: np.ndarray
        ) -> np.ndarray:
            cell_values = take_flat(
                histograms,
                histograms.shape[1] * nodes.astype(np.intp)[:, None, None]
                + cell_indices[columns],
            )
            sums = np.zeros((*columns.shape, cell_indices.shape[1] + 1), complex)
            np.cumsum(cell_values, axis=2, out=sums[..., 1:])
            return take_flat(
                sums,
                np.arange(0, sums.size, sums.shape[2]).reshape(*columns.shape, 1)
                + bin_ends[columns],
            )

        return compute_prefix_sums


def _encode_bin_combinations(bins: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(bins.T).view(f"S{len(bins) * bins.itemsize}").ravel()


def _group_features(bins: np.ndarray) -> list[list[int]]:
    """Greedily add each feature to the group whose cardinality grows by the smallest factor.

    Groups are capped at half of ``MAX_COMBINATIONS`` to leave room for combinations found only in other blocks.
    """
    groups, group_codes = [], []
    for feature, feature_bins in enumerate(bins.astype(np.intp)):
        merged_codes = [
            np.unique(
                codes * (feature_bins.max() + 1) + feature_bins, return_inverse=True
            )[1]
            for codes in group_codes
        ]
        candidates = [
            index
            for index, codes in enumerate(merged_codes)
            if codes.max() < MAX_COMBINATIONS // 2
        ]
        if candidates:
            best_index = min(
                candidates,
                key=lambda index: (merged_codes[index].max() + 1)
                / (group_codes[index].max() + 1),
            )
            groups[best_index].append(feature)
            group_codes[best_index] = merged_codes[best_index]
        elif (
            feature_codes := np.unique(feature_bins, return_inverse=True)[1]
        ).max() < MAX_COMBINATIONS // 2:
            groups.append([feature])
            group_codes.append(feature_codes)
    return [group for group in groups if len(group) > 1]
