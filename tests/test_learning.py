"""Test fitting and tuning against direct NumPy solutions and synthetic data with known signals."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor

from hearthstat.learning import batches, boosting, kernel, linear, trees
from hearthstat.learning.diagnostics import build_train_test_histogram
from hearthstat.learning.ensemble import load_ensemble
from hearthstat.learning.moments import compute_moments
from hearthstat.learning.scaling import fit_scaler
from hearthstat.learning.tuning import build_param_grid, training_set
from tests.support import to_pandas, make_training_df, to_sorted_tuples

FEATURE_NAMES = ("a", "b", "c")
PARAMS = {"learning_rate": 0.1, "max_depth": 2, "column_share": 0.9, "row_share": 0.9}


@pytest.fixture(scope="module")
def features():
    return np.random.default_rng(5).uniform(-1, 1, (600, 3))


@pytest.fixture(scope="module")
def ring(spark, features):
    """Return a training set whose classes are not linearly separable."""
    inside_circle = np.hypot(features[:, 0], features[:, 1]) < 0.8
    return training_set(
        make_training_df(spark, features, inside_circle),
        FEATURE_NAMES,
        "label",
        classify=True,
    )


@pytest.fixture(scope="module")
def bowl(spark, features):
    return training_set(
        make_training_df(spark, features, 4 * features[:, 0] ** 2),
        FEATURE_NAMES,
        "label",
        classify=False,
    )


def test_summaries_are_merged_in_stages(spark, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_FAN_IN", 2)
    assert batches.aggregate_batches(spark.range(5, numPartitions=7), np.sum) == 10
    assert batches.aggregate_batches(spark.range(0), np.sum) is None


def test_driver_merges_at_most_two_large_summaries(spark):
    driver_merges = []

    def merge(left, right):
        driver_merges.append(right)
        return left + right

    assert (
        batches.aggregate_batches(
            spark.range(8, numPartitions=8), np.sum, merge, batches.MAX_MERGE_BYTES
        )
        == 28
    )
    assert len(driver_merges) <= 1


def test_moments_match_numpy_despite_large_offsets(spark, features):
    scaled = features * [1e-3, 1, 1e5] + [0, 1e6, 1e6]
    target = features @ [1, 2, 3] + np.sin(9 * features[:, 0])
    moments = compute_moments(
        make_training_df(spark, scaled, target), FEATURE_NAMES, "label"
    )
    correlations = [
        [moments.correlation(a, b) for a in moments.names] for b in moments.names
    ]
    np.testing.assert_allclose(correlations, np.corrcoef(scaled.T, target), atol=1e-9)
    design = np.c_[np.ones(len(target)), features]
    coefficients, intercept = moments.least_squares(FEATURE_NAMES, "label")
    np.testing.assert_allclose(
        scaled @ coefficients + intercept,
        design @ np.linalg.lstsq(design, target)[0],
        atol=1e-7,
    )


def test_collinear_and_constant_features(spark, features):
    x = features[:, 0]
    moments = compute_moments(
        make_training_df(spark, np.c_[x, 2 * x, 0.1 + 0 * x, 0 * x], 5 * x + 1),
        "abcd",
        "label",
    )
    coefficients, intercept = moments.least_squares("abcd", "label")
    np.testing.assert_allclose([*coefficients, intercept], [1, 2, 0, 0, 1], atol=1e-10)
    assert moments.correlation("c", "c") is None and moments.correlation("a", "a") == 1
    assert moments.variance_inflation("abcd") == {
        "a": np.inf,
        "b": np.inf,
        "c": pytest.approx(1, abs=0.02),
        "d": None,
    }


def test_variance_inflation_with_and_without_intercept(spark):
    moments = compute_moments(
        make_training_df(spark, np.array([[1, 1], [2, 1], [3, 2]]), np.zeros(3)),
        "xy",
        "label",
    )
    assert moments.variance_inflation("xy")["x"] == pytest.approx(28)
    assert moments.variance_inflation("xy", centred=True)["x"] == pytest.approx(4)


def test_scaler_fits_and_clips_only_training_rows(table):
    train_rows = [("train", [0.0, 0.1])] * 16 + [("train", [17.0, 0.1])]
    df = table(
        "split string, features array<double>", [*train_rows, ("test", [17.0, 1.1])]
    )
    scaled_df = fit_scaler(df.where("split = 'train'")).transform(df).distinct()
    test_row, train_low, train_high = (row[2:] for row in to_sorted_tuples(scaled_df))
    np.testing.assert_allclose(train_low, [[-0.25, 0], [-0.25, 0], [0, 0]])
    np.testing.assert_allclose(train_high, [[4, 0], [3, 0], [1, 0]])
    np.testing.assert_allclose(test_row, [[4, 1], [4, 1], [4.25 / 3.25, 1]])


def test_histogram_widens_range_for_constant_feature(table):
    df = table(
        "split string, features array<double>",
        [("train", [3.0]), ("test", [2.6]), ("test", [9.0])],
    )
    assert to_sorted_tuples(build_train_test_histogram(df, ["x"], bins=2)) == [
        ("x", 0, 2.5, 3.5, 0, 1),
        ("x", 1, 2.5, 3.5, 1, 0),
    ]


@pytest.mark.parametrize("noise", [1.0, 0.0], ids=["overlapping", "separable"])
def test_logistic_fit_reaches_the_optimum_on_unscaled_features(spark, features, noise):
    labels = (
        features[:, 0]
        + features[:, 2]
        + noise * np.random.default_rng(6).logistic(size=len(features))
        > 0
    )
    unscaled = np.c_[
        features * [1, 0.01, 1e5] + [0, 0, 1e6], np.full(len(features), 1e6)
    ]
    df = make_training_df(spark, unscaled, labels)
    model = linear.fit_logistic(df, "abcd", "label")
    residuals = 1 / (1 + np.exp(-model.predict(unscaled))) - labels
    assert residuals.sum() == pytest.approx(0, abs=1e-7)
    gradient = (unscaled - unscaled.mean(axis=0)).T @ residuals + model.slopes
    np.testing.assert_allclose(gradient / (1 + unscaled.std(axis=0)), 0, atol=1e-7)
    reloaded = linear.LinearModel.from_table(model.to_table(spark), "abcd")
    assert to_sorted_tuples(reloaded.score(df)) == to_sorted_tuples(model.score(df))


def test_kernel_models_learn_nonlinear_targets(ring, bowl):
    param_grid = build_param_grid(cost=(16.0,), gamma=(2.0**-10, 1.0))
    for train in (ring, bowl):
        search = kernel.tune_kernel(train, param_grid, seed=1)
        assert (
            search.settings == param_grid[1]
            and search.mean_scores[0] < 0.7 < 0.93 < search.mean_scores[1]
        )
    scored_pdf = to_pandas(
        kernel.fit_kernel(ring, param_grid[1], seed=1).score(ring.rows)
    )
    assert np.mean((scored_pdf.score > 0) == scored_pdf.label) > 0.95


def test_truncated_tree_scores_match_separately_fitted_trees(bowl):
    param_grid = build_param_grid(max_depth=(1, 4), min_leaf=(5,))
    search = trees.tune_tree(bowl, param_grid, seed=1)
    for params, scores in zip(param_grid, search.fold_scores):
        val_pdf = to_pandas(
            trees.fit_tree(bowl, params, seed=1, without_fold=2).score(
                bowl.rows.where("fold = 2")
            )
        )
        assert scores[2] == pytest.approx(
            1 - np.mean((val_pdf.label - val_pdf.score) ** 2) / np.var(val_pdf.label)
        )
    assert search.settings["max_depth"] == 4 and len(search.fold_scores[0]) == 5


@pytest.mark.parametrize("estimator", [DecisionTreeClassifier, DecisionTreeRegressor])
def test_tree_matches_mllib_and_reloads_from_node_table(spark, ring, bowl, estimator):
    train = ring if hasattr(estimator, "probabilityCol") else bowl
    model = trees.fit_tree(train, {"max_depth": 3, "min_leaf": 5}, seed=1)
    vector_columns = {"features": array_to_vector("features")}
    mllib_model = estimator(maxDepth=3, minInstancesPerNode=5, seed=1).fit(
        train.rows.withColumns(vector_columns)
    )
    reloaded = load_ensemble(model.node_table, FEATURE_NAMES)
    thresholds = np.concatenate([tree.threshold for tree in reloaded.trees])
    boundary_features = np.random.default_rng(7).choice(
        np.r_[thresholds, np.nextafter(thresholds, -np.inf)], (300, 3)
    )
    scored_df = model.score(
        make_training_df(spark, boundary_features, reloaded.predict(boundary_features))
    )
    scored_df = mllib_model.transform(scored_df.withColumns(vector_columns))
    expected = (
        vector_to_array("probability")[1] if train.classify else scored_df.prediction
    )
    scored_pdf = to_pandas(
        scored_df.select("label", "score", expected.alias("expected"))
    )
    np.testing.assert_allclose(
        scored_pdf[["label", "score"]], scored_pdf[["expected"] * 2], atol=1e-12
    )
    np.testing.assert_allclose(
        list(model.importances().values()),
        mllib_model.featureImportances.toArray(),
        atol=0.02,
    )
    assert sum(model.importances().values()) == pytest.approx(1)


def test_params_override_bin_and_fourier_feature_counts(bowl):
    coarse_tree = trees.fit_tree(
        bowl, {"max_depth": 4, "min_leaf": 1, "max_bins": 3}, seed=1
    ).ensemble.trees[0]
    assert len(set(coarse_tree.threshold[coarse_tree.feature == 0])) == 2
    assert (
        len(kernel.fit_kernel(bowl, {"cost": 1, "gamma": 1, "waves": 8}, seed=1).slopes)
        == 16
    )


def test_tuning_returns_model_with_too_few_rows_for_cross_validation(spark, features):
    train = training_set(
        make_training_df(spark, features[:1], [2.0]),
        FEATURE_NAMES,
        "label",
        classify=False,
    )
    param_grid = build_param_grid(max_depth=(3, 5), min_leaf=(1,))
    assert (
        train.folds == ()
        and trees.tune_tree(train, param_grid, seed=1).settings == param_grid[0]
    )
    search = boosting.tune_boosting(
        train, boosting.BoostingSearchConfig([PARAMS], 5, 2), seed=1
    )
    assert (
        search.settings["rounds"] == 1
        and search.model.score(train.rows).first().score == 2.0
    )
