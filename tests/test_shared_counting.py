"""Tests that sharing histograms across bundled features and grouped tree batches produces the same trees."""

import numpy as np
import pytest

from hearthstat.learning.binned_rows import BinnedDataset
from hearthstat.learning.bitmaps import TOP_LEVELS, BitmapIndex
from hearthstat.learning.boosting import fit_boosting
from hearthstat.learning.bundles import FeatureBundle, find_bundles
from hearthstat.learning.grove import (
    TreeBatch,
    GrowthParams,
    Splitter,
    TraversalState,
    add_histogram,
    compress_histograms,
)
from hearthstat.learning.thicket import SplitSelector, RowRouter, TreeBatchGroup
from hearthstat.learning.tuning import training_set
from tests.plain_trees import find_best_split
from tests.support import make_training_df, to_sorted_tuples


def test_tree_batches_share_histogram_slot_only_for_identical_splits():
    bins = np.arange(8)[None]
    grad_hess = np.array([[9, 9, 0, 0, 0, 0, 0, 0]]) + 1j
    param_grid = [GrowthParams(2, 0, min_leaf_size, 0) for min_leaf_size in (1, 2, 3)]
    batches = [
        TreeBatch(1, np.array([0]), np.array([8]), params, np.random.default_rng(0))
        for params in param_grid
    ]
    group = TreeBatchGroup(batches, [])
    cumulative_sums = batches[0].cumulate(
        batches[0].histograms([TraversalState(bins, grad_hess)])
    )
    group.split([batch.best_splits(cumulative_sums, np.arange(1)) for batch in batches])
    rows, slots = RowRouter(group.frontier).follow(bins, 0, np.arange(8))
    assert [batch_slots.tolist() for batch_slots in group.frontier.slots] == [
        [0],
        [0],
        [1],
    ]
    assert sorted(zip(slots, rows)) == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 2)]


def test_bundle_merges_combinations_across_blocks_or_is_dropped_if_too_large(spark):
    correlated = np.tile(np.arange(20, dtype=np.uint8), (2, 1))
    independent = np.indices((20, 20), np.uint8).reshape(2, -1)
    (bundle,) = find_bundles(
        spark.sparkContext.parallelize([correlated, independent[:, :20]], 2)
    )
    assert len(bundle.combinations) == 39
    np.testing.assert_array_equal(
        bundle.bins[:, bundle.codes(independent[:, :20])], independent[:, :20]
    )
    assert (
        find_bundles(spark.sparkContext.parallelize([correlated, independent], 2)) == []
    )


def test_bundled_features_give_the_same_trees(spark, spread_fits):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(30, 5))[rng.integers(30, size=900)]
    features[:, 1] = rng.normal(size=900)
    train = training_set(
        make_training_df(spark, features, features.sum(axis=1)),
        tuple("abcde"),
        "label",
        classify=False,
    )
    params = {"learning_rate": 0.3, "max_depth": 3, "column_share": 0.8, "rounds": 2}
    expected_nodes = to_sorted_tuples(
        fit_boosting(train, BinnedDataset.of(train, 300), params, seed=1).node_table
    )
    spread_fits()
    dataset = BinnedDataset.of(train, 300)
    assert [bundle.features for bundle in dataset.bundles] == [[0, 2, 3, 4]]
    assert (
        to_sorted_tuples(fit_boosting(train, dataset, params, seed=1).node_table)
        == expected_nodes
    )


@pytest.mark.parametrize("leaf_sizes", [(1,), (1, 4, 40)])
def test_bitmap_routing_matches_stepwise_traversal(leaf_sizes):
    rng = np.random.default_rng(4)
    bins = rng.integers(16, size=(4, 1003), dtype=np.uint8)
    sample_masks = rng.random((3, 1003)) < 0.7
    grad_hess = bins.sum(axis=0) + rng.integers(9, size=sample_masks.shape) + 1j
    param_grid = [
        GrowthParams(TOP_LEVELS + 2, 0, min_leaf_size, 0)
        for min_leaf_size in leaf_sizes
    ]
    batches = [
        TreeBatch(3, np.arange(4), np.full(4, 16), params, rng) for params in param_grid
    ]
    group = TreeBatchGroup(batches, [])
    bitmap_index = BitmapIndex(bins)
    states = {batch: TraversalState(bins, grad_hess, sample_masks) for batch in batches}

    def compute_best_splits(batch):
        histograms = np.zeros((len(batch.left), batch.cells), complex)
        batch.count(
            histograms.ravel(),
            bins,
            sample_masks.nonzero()[1],
            states[batch].nodes[sample_masks],
            grad_hess[sample_masks],
        )
        return batch.best_splits(
            batch.cumulate(histograms[batch.open]), np.arange(len(batch.open))
        )

    while active_batches := group.groves:
        router = RowRouter(group.frontier)
        for tree, mask in enumerate(sample_masks):
            expected = router.follow(bins, tree, np.flatnonzero(mask))
            np.testing.assert_array_equal(
                router.counted_rows(bitmap_index, tree, mask), expected
            )
        group.split(list(map(compute_best_splits, active_batches)))
        for batch in active_batches:
            states[batch].descend(batch)
            np.testing.assert_array_equal(
                batch.leaves(bitmap_index), states[batch].nodes
            )
    assert batches[0].depth > TOP_LEVELS and batches[0].leaves(
        BitmapIndex(bins[:, :0])
    ).shape == (3, 0)


@pytest.mark.parametrize(
    "cell, size",
    [(3 + 7j, 16), (3 + 256j, 32), (70_000j, 64), (0.5 + 1j, 129), (-1 + 2j, 129)],
)
def test_histogram_compression_downcasts_counts_and_preserves_other_sums(cell, size):
    histogram, (compressed,) = np.ones(8, complex), compress_histograms(
        np.full((1, 8), cell)
    )
    add_histogram(histogram, *compressed)
    assert set(histogram) == {cell + 1} and len(compressed[0]) == size


def test_best_split_uses_only_columns_sampled_for_node():
    rng = np.random.default_rng(5)
    bin_counts = np.array([9, 3, 12, 5])
    bins = rng.integers(bin_counts[:, None], size=(4, 500)).astype(np.uint8)
    labels = bins.sum(axis=0) + rng.normal(size=500) > 12
    weights = rng.integers(1, 9, size=(30, 500))
    bundle = FeatureBundle([1, 3], np.unique(bins[[1, 3]].T.copy().view("S2")))
    batch = TreeBatch(
        30, np.arange(4), bin_counts, GrowthParams(1, 0, 5, 0, columns_per_node=2), rng
    )
    frontier, (trees, rows) = (
        TreeBatchGroup([batch], [bundle]).frontier,
        weights.nonzero(),
    )
    histograms = np.zeros((30, frontier.cells), complex)
    encoded_bins = np.vstack([bins, bundle.codes(bins)])
    frontier.layout.counter.count(
        histograms.ravel(), encoded_bins, rows, trees, (weights * (labels + 1j)).ravel()
    )
    (splits,) = SplitSelector(frontier).best_splits(
        histograms, list(frontier.nodes(0, 30))
    )
    for columns, tree_weights, gain, *actual_split in zip(
        batch.drawn, weights, splits.gain, *batch.locate(splits.cell), strict=True
    ):
        expected_gain, column_index, split_bin = find_best_split(
            bins[columns].T, tree_weights * labels, tree_weights, 0, 5
        )
        assert actual_split == [
            columns[column_index],
            split_bin,
        ] and gain == pytest.approx(expected_gain)


def test_split_search_reruns_only_when_best_split_violates_min_leaf_size(monkeypatch):
    bins = np.arange(8)[None]
    grad_hess = np.array([[9, 9, 9, 0, 0, 0, 0, 0]]) + 1j
    param_grid = [
        GrowthParams(2, 0, min_leaf_size, 0) for min_leaf_size in (4, 1, 2, 3)
    ]
    batches = [
        TreeBatch(1, np.array([0]), np.array([8]), params, np.random.default_rng(0))
        for params in param_grid
    ]
    frontier = TreeBatchGroup(batches, []).frontier
    histograms = batches[0].histograms([TraversalState(bins, grad_hess)])
    expected = [
        batch.best_splits(batch.cumulate(histograms.copy()), np.arange(1))
        for batch in batches
    ]
    original_best_splits = Splitter.best_splits
    search_counts = []

    def spy_best_splits(splitter, cumulative_sums, node_indices):
        search_counts.append(len(node_indices))
        return original_best_splits(splitter, cumulative_sums, node_indices)

    monkeypatch.setattr(Splitter, "best_splits", spy_best_splits)
    actual = list(
        SplitSelector(frontier).best_splits(histograms, list(frontier.nodes(0, 1)))
    )
    np.testing.assert_array_equal(actual, expected)
    assert [splits.cell[0] for splits in actual] == [3, 2, 2, 2] and sum(
        search_counts
    ) == 2
