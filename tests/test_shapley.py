"""Tests for each explainer against brute-force Shapley values computed over all feature subsets."""

from itertools import permutations

import numpy as np
import pytest

from hearthstat.learning import shapley
from hearthstat.learning.ensemble import Tree, TreeEnsemble
from hearthstat.learning.kernel import KernelModel
from hearthstat.learning.linear import LinearModel
from hearthstat.learning.shapley import explain_kernel, explain_linear, explain_trees
from tests.support import to_pandas, make_training_df, to_sorted_tuples

FEATURE_NAMES = tuple("abcde")


def exact_shapley(value_fn, num_features=len(FEATURE_NAMES)):
    """Return each feature's marginal contribution to `value_fn`, averaged over all permutations."""
    values = [
        value_fn(
            np.array(
                [coalition >> feature & 1 for feature in range(num_features)], bool
            )
        )
        for coalition in range(1 << num_features)
    ]
    phi = np.zeros(num_features)
    orderings = list(permutations(range(num_features)))
    for ordering in orderings:
        coalition = 0
        for feature in ordering:
            phi[feature] += values[coalition | 1 << feature] - values[coalition]
            coalition |= 1 << feature
    return phi / len(orderings)


def random_tree(rng, depth):
    """Build a random full binary tree over the first four features, allowing repeated splits on a feature."""
    num_nodes = 2 ** (depth + 1) - 1
    left = np.where(
        np.arange(num_nodes) < num_nodes // 2, 2 * np.arange(num_nodes) + 1, -1
    )
    cover = rng.integers(1, 50, num_nodes)
    for node in reversed(range(num_nodes // 2)):
        cover[node] = cover[left[node]] + cover[left[node] + 1]
    thresholds = rng.integers(1, 4, num_nodes).astype(float)
    right = np.where(left < 0, -1, left + 1)
    return Tree(
        left,
        right,
        rng.integers(0, 4, num_nodes),
        thresholds,
        rng.normal(size=num_nodes),
        cover,
    )


def tree_expected_value(tree, row, coalition, node=0):
    left, right = tree.left[node], tree.right[node]
    if left < 0:
        return tree.value[node]
    if coalition[tree.feature[node]]:
        return tree_expected_value(
            tree,
            row,
            coalition,
            left if row[tree.feature[node]] < tree.threshold[node] else right,
        )
    return (
        sum(
            tree_expected_value(tree, row, coalition, child) * tree.cover[child]
            for child in (left, right)
        )
        / tree.cover[node]
    )


@pytest.fixture(scope="module")
def ensemble():
    rng = np.random.default_rng(9)
    return TreeEnsemble(
        FEATURE_NAMES, tuple(random_tree(rng, depth) for depth in (0, 1, 3, 5, 5))
    )


@pytest.fixture(scope="module")
def matrix():
    return (
        np.random.default_rng(10).integers(0, 4, (40, len(FEATURE_NAMES))).astype(float)
    )


@pytest.fixture(scope="module")
def rows(spark, matrix):
    return make_training_df(spark, matrix, np.zeros(len(matrix)))


@pytest.mark.parametrize("partitions", [1, 16], ids=["large batch", "small batches"])
def test_tree_shap_values_are_exact(ensemble, rows, partitions):
    for row in explain_trees(
        ensemble, ensemble.score(rows.repartition(partitions))
    ).collect():
        expected = exact_shapley(
            lambda coalition: sum(
                tree_expected_value(tree, row.features, coalition)
                for tree in ensemble.trees
            )
        )
        np.testing.assert_allclose(row.phi, expected, atol=1e-12)
        assert row.phi[4] == 0 and row.base + sum(row.phi) == pytest.approx(row.score)


def test_linear_shap_values_are_exact(rows, matrix):
    model = LinearModel(FEATURE_NAMES, np.array([1.0, -2.0, 0.5, 3.0, 0.0]), 7.0)
    row = explain_linear(model, model.score(rows), matrix.mean(axis=0)).first()
    expected = exact_shapley(
        lambda coalition: model.predict(
            np.where(coalition, row.features, matrix)
        ).mean()
    )
    np.testing.assert_allclose(row.phi, expected, atol=1e-12)
    assert row.base + sum(row.phi) == pytest.approx(row.score)


def test_kernel_model_shap_values_use_every_background_row(rows, matrix):
    rng = np.random.default_rng(11)
    model = KernelModel(
        rng.normal(0, 0.3, (len(FEATURE_NAMES), 16)), rng.normal(size=32), 0.5
    )
    for row in explain_kernel(model, model.score(rows), rows, orders=200, seed=1).take(
        5
    ):
        expected = exact_shapley(
            lambda coalition: model.predict(
                np.where(coalition, row.features, matrix)
            ).mean()
        )
        np.testing.assert_allclose(row.phi, expected, atol=0.005)
        assert row.base == pytest.approx(model.predict(matrix).mean())
        assert row.base + sum(row.phi) == pytest.approx(row.score)


@pytest.mark.parametrize("spread", [0.05, 1, 45])
def test_kernel_class_predictions_match_double_precision_near_decision_boundary(spread):
    rng = np.random.default_rng(12)
    frequencies = rng.normal(0, spread, (23, 256))
    coefficients = rng.normal(0, 30, 512)
    boundary_point = rng.random((1, 23))
    model = KernelModel(
        frequencies,
        coefficients,
        -KernelModel(frequencies, coefficients, 0).predict(boundary_point)[0],
    )
    features = (
        boundary_point
        + rng.normal(size=(3000, 23)) * np.logspace(-10, 0, 3000)[:, None]
    )
    assert np.array_equal(model.calls(features), model.predict(features) > 0)


def test_tree_shap_builds_lookup_tables_once_for_large_inputs(
    spark, ensemble, matrix, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    call_count = spark.sparkContext.accumulator(0)
    original_add_leaf = shapley._add_leaf
    monkeypatch.setattr(
        shapley,
        "_add_leaf",
        lambda *args: (call_count.add(1), original_add_leaf(*args)),
    )
    large_df = make_training_df(
        spark, np.tile(matrix, (250, 1)), np.zeros(250 * len(matrix))
    ).coalesce(1)
    explained = to_pandas(explain_trees(ensemble, large_df)).sort_values("rank")
    expected = [
        exact_shapley(
            lambda coalition: sum(
                tree_expected_value(tree, row, coalition) for tree in ensemble.trees
            )
        )
        for row in matrix
    ]
    np.testing.assert_allclose(
        np.vstack(explained.phi), np.tile(expected, (250, 1)), atol=1e-12
    )
    assert call_count.value == 2 + 8 + 32 + 32
