"""Tests for the weighted quantile sketch against exact weighted quantiles."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthstat.learning.batches import tree_merge
from hearthstat.learning.quantiles import (
    QuantileSketch,
    compute_bin_edges,
    sketch_features,
)
from hearthstat.learning.tuning import training_set
from tests.support import make_training_df


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a dataset in which a heavily weighted minority class has the high feature values."""
    rng = np.random.default_rng(2)
    labels = rng.random(9000) < 0.1
    features = np.c_[
        rng.normal(size=9000) + 3 * labels, rng.integers(0, 5, 9000), np.ones(9000)
    ]
    train = training_set(
        make_training_df(spark, features, labels),
        "abc",
        "label",
        classify=True,
        weight="1 + 8 * label",
    )
    return features, 1 + 8.0 * labels, train


def cumulative_weight(values, weights, thresholds):
    return (values <= thresholds[:, None]) @ weights


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 60), st.integers(1, 50)), min_size=1),
        min_size=1,
        max_size=16,
    )
)
def test_merged_sketch_is_within_reported_error_bound(partitions):
    sketches = [
        QuantileSketch.of(*np.array(partition, float).T, capacity=8)
        for partition in partitions
    ]
    merged = tree_merge(lambda left, right: left.merged(right, capacity=8), sketches)
    (values, weights), thresholds = np.vstack(partitions).T, np.arange(61)
    rank_errors = cumulative_weight(values, weights, thresholds) - cumulative_weight(
        merged.values, merged.weights, thresholds
    )
    assert len(merged.values) <= 8 and rank_errors[-1] == 0
    assert (
        0
        <= rank_errors.min()
        <= rank_errors.max()
        <= merged.error
        <= 5 * weights.sum() / 8
    )


def test_bin_edges_match_exact_weighted_quantiles(skewed):
    features, weights, train = skewed
    continuous_edges, discrete_edges, constant_edges = compute_bin_edges(train, 16)
    expected = np.quantile(
        features[:, 0], np.arange(1, 16) / 16, weights=weights, method="inverted_cdf"
    )
    assert [
        features[features[:, 0] < edge, 0].max() for edge in continuous_edges
    ] == expected.tolist()
    assert expected[7] > np.quantile(features[:, 0], 0.8)
    assert (
        discrete_edges.tolist() == [0.5, 1.5, 2.5, 3.5]
        and constant_edges.tolist() == []
    )


def test_small_sketch_merged_across_partitions_gives_balanced_bins(skewed):
    features, weights, train = skewed
    sketch = sketch_features(train, capacity=512)[0]
    cdf = cumulative_weight(features[:, 0], weights, sketch.edges(16)) / weights.sum()
    assert 0 < sketch.error / weights.sum() <= 4 / 512
    np.testing.assert_allclose(cdf, np.arange(1, 16) / 16, atol=5 / 512)


def test_adjacent_doubles_fall_in_separate_bins():
    values = np.array([1.0, np.nextafter(1.0, 2)])
    assert np.searchsorted(
        QuantileSketch.of(values, np.ones(2), 8).edges(4), values, "right"
    ).tolist() == [0, 1]


def test_sketch_features_raises_on_row_count_mismatch(skewed):
    train = skewed[-1]
    with pytest.raises(RuntimeError, match="but there are 9000"):
        sketch_features(replace(train, rows=train.rows.filter("fold > 0")))
