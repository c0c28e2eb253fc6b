"""Test random forests against MLlib, and incremental scores against separately fitted forests."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor

from hearthstat.learning import binned_rows
from hearthstat.learning.binned_rows import BinnedDataset
from hearthstat.learning.ensemble import load_ensemble
from hearthstat.learning.forest import fit_forest, tune_forest
from hearthstat.learning.tuning import build_param_grid, training_set
from tests.support import to_pandas, make_training_df, to_sorted_tuples

FEATURE_NAMES = ("a", "b", "c")


@pytest.fixture(scope="module")
def features():
    return np.random.default_rng(5).uniform(-1, 1, (600, 3))


def make_labels(features, classify):
    return (
        np.hypot(features[:, 0], features[:, 1]) < 0.8
        if classify
        else 4 * features[:, 0] ** 2 + features[:, 1]
    )


@pytest.mark.parametrize("classify", [True, False])
def test_incremental_scores_match_separately_fitted_forests(spark, features, classify):
    labels = make_labels(features, classify)
    val_mask = np.arange(600) % 5 == 2
    train = training_set(
        make_training_df(spark, features, labels), FEATURE_NAMES, "label", classify
    )
    param_grid = build_param_grid(max_depth=(1, 6), min_leaf=(1, 9), trees=(3, 12))
    binned = BinnedDataset.of(train, 32)
    search = tune_forest(train, param_grid, seed=1)
    for params, scores in zip(param_grid, search.fold_scores):
        forest = fit_forest(train, binned, params, seed=1, without_fold=2).ensemble
        predictions = forest.predict(features[val_mask])
        val_labels = labels[val_mask]
        expected = (
            np.mean((predictions > 0.5) == val_labels)
            if classify
            else 1 - np.mean((predictions - val_labels) ** 2) / val_labels.var()
        )
        assert (
            scores[2] == pytest.approx(expected)
            and len(scores) == 5
            and len(forest.trees) == params["trees"]
        )
        assert min(tree.cover.min() for tree in forest.trees) >= params["min_leaf"]
    assert search.settings["max_depth"] == 6 and max(search.mean_scores) > 0.9


@pytest.mark.parametrize("classify", [True, False])
def test_forest_matches_mllib_and_reloads_from_node_table(spark, features, classify):
    df = make_training_df(spark, features, make_labels(features, classify))
    train = training_set(df, FEATURE_NAMES, "label", classify)
    model = fit_forest(
        train,
        BinnedDataset.of(train, 32),
        {"max_depth": 4, "min_leaf": 5, "trees": 60},
        seed=1,
    )
    estimator, strategy = (
        (RandomForestClassifier, "sqrt") if classify else (RandomForestRegressor, "all")
    )
    vector_columns = {"features": array_to_vector("features")}
    mllib_model = estimator(
        maxDepth=4,
        minInstancesPerNode=5,
        numTrees=60,
        featureSubsetStrategy=strategy,
        seed=1,
    )
    mllib_model = mllib_model.fit(df.withColumns(vector_columns))
    scored_df = mllib_model.transform(model.score(df).withColumns(vector_columns))
    expected = vector_to_array("probability")[1] if classify else scored_df.prediction
    scored_pdf = to_pandas(
        scored_df.select("rank", "score", expected.alias("expected"))
    ).sort_values("rank")
    assert np.corrcoef(scored_pdf.score, scored_pdf.expected)[0, 1] > 0.98
    np.testing.assert_allclose(
        list(model.importances().values()),
        mllib_model.featureImportances.toArray(),
        atol=0.04,
    )
    np.testing.assert_allclose(
        load_ensemble(model.node_table, FEATURE_NAMES).predict(features),
        scored_pdf.score,
        atol=1e-12,
    )
    assert np.mean([tree.cover[0] for tree in model.ensemble.trees]) == pytest.approx(
        600, rel=0.02
    )


def test_distributed_fit_gives_same_forest(spark, features, spread_fits):
    train = training_set(
        make_training_df(spark, features, make_labels(features, True)),
        FEATURE_NAMES,
        "label",
        classify=True,
    )
    param_grid = build_param_grid(max_depth=(1, 2), min_leaf=(3,), trees=(2, 7))
    baseline = tune_forest(train, param_grid, seed=1)
    expected_nodes = to_sorted_tuples(baseline.model.node_table)
    spread_fits()
    distributed = tune_forest(train, param_grid, seed=1)
    assert (
        distributed.fold_scores == baseline.fold_scores
        and to_sorted_tuples(distributed.model.node_table) == expected_nodes
    )


@pytest.mark.parametrize("size", [2, 10, 29])
def test_bootstrapping_small_datasets_produces_no_empty_trees(spark, features, size):
    labels = 5 + features[:size, 0]
    train = training_set(
        make_training_df(spark, features[:size], labels),
        FEATURE_NAMES,
        "label",
        classify=False,
    )
    forest = tune_forest(
        train, [{"max_depth": 3, "min_leaf": 1, "trees": 40}], seed=1
    ).model.ensemble
    assert (
        len(forest.trees) == 40
        and len({tree.value.tobytes() for tree in forest.trees}) > size
    )
    assert all(tree.cover[0] for tree in forest.trees)
    assert (
        labels.min()
        <= forest.predict(features).min()
        < forest.predict(features).max()
        <= labels.max()
    )


def test_constant_labels_produce_no_splits(spark, features):
    train = training_set(
        make_training_df(spark, features, np.full(600, 0.1)),
        FEATURE_NAMES,
        "label",
        classify=False,
    )
    forest = tune_forest(
        train, [{"max_depth": 3, "min_leaf": 1, "trees": 7}], seed=1
    ).model
    assert forest.node_table.count() == 7 and set(
        to_pandas(forest.score(train.rows)).score
    ) == {0.1}


@pytest.mark.parametrize("classify", [True, False])
def test_forests_with_different_leaf_sizes_share_passes(
    spark, features, spread_fits, monkeypatch, classify
):
    noisy_features = features + np.random.default_rng(6).normal(0, 0.3, features.shape)
    train = training_set(
        make_training_df(spark, features, make_labels(noisy_features, classify)),
        FEATURE_NAMES,
        "label",
        classify,
    )
    param_grid = build_param_grid(
        max_depth=(2, 5), min_leaf=(1, 4, 30), trees=(3, 12)
    ) + [{"max_depth": 3, "min_leaf": 2, "trees": 4}]
    baseline = tune_forest(train, param_grid, seed=1)
    expected_nodes = to_sorted_tuples(baseline.model.node_table)
    spread_fits()
    monkeypatch.setattr(binned_rows, "HISTOGRAM_BYTES_PER_TASK", 2**20)
    monkeypatch.setattr(binned_rows, "CELLS_PER_PORTION", 1000)
    monkeypatch.setattr(
        binned_rows, "scratch_space", round_spy := Mock(wraps=binned_rows.scratch_space)
    )
    distributed = tune_forest(train, param_grid, seed=1)
    np.testing.assert_allclose(
        distributed.fold_scores, baseline.fold_scores, rtol=1e-12
    )
    assert (
        to_sorted_tuples(distributed.model.node_table) == expected_nodes
        and round_spy.call_count == 2
    )
