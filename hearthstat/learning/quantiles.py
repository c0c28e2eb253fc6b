"""A mergeable weighted quantile sketch, used to compute bin edges for the features of a training set."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hearthstat.learning.batches import aggregate_batches
from hearthstat.learning.tuning import TrainingSet

SKETCH_CAPACITY = 2**14


class QuantileSketch(NamedTuple):
    """Sorted ``values`` with their ``weights``. The cumulative weight at any value is underestimated by at most ``error``.

    The sketch is exact while the number of distinct values is within its capacity. Each compaction adds
    total weight / capacity to the error, so sketches should be merged in a balanced tree.
    """

    values: np.ndarray
    weights: np.ndarray
    error: float

    @classmethod
    def of(
        cls, values: np.ndarray, weights: np.ndarray, capacity: int, error: float = 0.0
    ) -> QuantileSketch:
        """Build a sketch from weighted values. The weight of a dropped value is added to the next retained value."""
        distinct, inverse_idx = np.unique(values, return_inverse=True)
        exact = cls(distinct, np.bincount(inverse_idx, weights), error)
        if len(distinct) <= capacity:
            return exact
        retained_idx = np.append(exact._quantile_places(capacity), len(distinct) - 1)
        cum_weights = exact.weights.cumsum()
        return cls(
            distinct[retained_idx],
            np.diff(cum_weights[retained_idx], prepend=0),
            error + cum_weights[-1] / capacity,
        )

    def merged(self, other: QuantileSketch, capacity: int) -> QuantileSketch:
        """Return a new sketch that combines this one with ``other``."""
        values = np.append(self.values, other.values)
        weights = np.append(self.weights, other.weights)
        return QuantileSketch.of(values, weights, capacity, self.error + other.error)

    def edges(self, max_bins: int) -> np.ndarray:
        """Return the interior bin edges: between all values if there are at most ``max_bins``, else after each quantile."""
        split_idx = (
            np.arange(len(self.values) - 1)
            if len(self.values) <= max_bins
            else self._quantile_places(max_bins)
        )
        lower = self.values[split_idx]
        upper = self.values[split_idx + 1]
        return np.maximum(lower / 2 + upper / 2, np.nextafter(lower, upper))

    def _quantile_places(self, num_buckets: int) -> np.ndarray:
        """Return the distinct indices of the weighted quantiles at multiples of ``1 / num_buckets``, excluding the maximum."""
        cum_weights = self.weights.cumsum()
        indices = np.unique(
            np.searchsorted(
                cum_weights, np.arange(1, num_buckets) * cum_weights[-1] / num_buckets
            )
        )
        return indices[indices < len(cum_weights) - 1]


def sketch_columns(
    df: DataFrame,
    num_features: int,
    capacity: int = SKETCH_CAPACITY,
    expected_rows: int | None = None,
) -> list[QuantileSketch]:
    """Build one sketch per array position in a single pass over (array, weight) rows. Empty input gives an empty list."""

    def summarise_batch(features: np.ndarray, weights: np.ndarray) -> list[tuple]:
        return [
            tuple(QuantileSketch.of(values, weights, capacity)) for values in features.T
        ]

    def merge(left: list[tuple], right: list[tuple]) -> list[tuple]:
        return [
            tuple(QuantileSketch(*a).merged(QuantileSketch(*b), capacity))
            for a, b in zip(left, right)
        ]

    summary_bytes = 2 * np.dtype(float).itemsize * capacity * num_features
    return [
        QuantileSketch(*fields)
        for fields in aggregate_batches(
            df, summarise_batch, merge, summary_bytes, expected_rows
        )
        or []
    ]


def sketch_features(
    train: TrainingSet, capacity: int = SKETCH_CAPACITY
) -> list[QuantileSketch]:
    """Build one weighted quantile sketch per feature over all training rows."""
    return sketch_columns(
        train.rows.select("features", "weight"), len(train.names), capacity, train.size
    )


def compute_bin_edges(train: TrainingSet, max_bins: int) -> list[np.ndarray]:
    """Compute each feature's edges for at most ``max_bins`` bins of roughly equal weight."""
    return [sketch.edges(max_bins) for sketch in sketch_features(train)]
