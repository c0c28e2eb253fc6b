"""Check the town models' held-out accuracy and output invariants on the sample tables."""

import numpy as np
import pytest
from hearthstat.learning.tuning import build_param_grid
from hearthstat.operators.columns import derive_columns
from hearthstat.plans.towns import models, sales, training
from hearthstat.plans.towns.features import TOWN_FEATURES
from hearthstat.plans.towns.forecast import town_birth_rate_forecast, town_rise_forecast
from hearthstat.sources.store import TableStore
from tests.support import to_pandas

KEY_COLUMNS = ["year", "town_id"]
FAST_BOOSTING_GRID = build_param_grid(
    learning_rate=(0.1,), max_depth=(3,), column_share=(0.7, 0.9), row_share=(0.9,)
)
# Small grids for testing invariants that hold at any model size. The studies use the full grids.
SMALL_MODEL_OPTIONS = {
    "tree": {"points": build_param_grid(max_depth=(3, 5), min_leaf=(10,))},
    "forest": {"points": build_param_grid(max_depth=(3, 5), min_leaf=(5,), trees=(8,))},
    "kernel": {"points": build_param_grid(cost=(1, 16), gamma=(2**-4,))},
    "boosted": {
        "points": [models.PARAM_GRIDS["boosted"][0], FAST_BOOSTING_GRID[0]],
        "max_rounds": 5,
    },
}


@pytest.fixture(scope="module")
def panel(spark, data_dir, refreshed):
    return to_pandas(training.split_by_period(spark, data_dir, refreshed)).sort_values(
        KEY_COLUMNS, ignore_index=True
    )


def assert_shap_additivity(shap_values, key, total_column):
    grouped = shap_values.groupby(key)
    assert (
        grouped.size() == len(TOWN_FEATURES)
    ).all() and shap_values.base.nunique() == 1
    np.testing.assert_allclose(
        grouped.phi.sum() + grouped.base.first(),
        grouped[total_column].first(),
        atol=1e-9,
    )


def assert_params_in_grid(params, options):
    (best_params,) = params.drop_duplicates().to_dict("records") or [{}]
    if "max_rounds" in options:
        assert 1 <= best_params.pop("rounds") <= options["max_rounds"]
    assert list(best_params.items()) in [
        list(point.items()) for point in options.get("points", [{}])
    ]


def balanced_accuracy(predictions, label_column):
    return (
        (predictions.predicted == predictions[label_column])
        .groupby(predictions[label_column])
        .mean()
        .mean()
    )


def test_linear_regression_and_rmse_match_numpy(spark, data_dir, refreshed, panel):
    features = np.stack(panel.features)
    train_mask = (panel.split == "train").to_numpy()
    design_matrix = np.c_[
        np.ones(len(panel)), (features - features.mean(axis=0)) / features.std(axis=0)
    ]
    expected = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[train_mask], panel.birth_rate[train_mask])[0]
    )
    predictions = to_pandas(
        models.town_linear_regression(spark, data_dir, refreshed)
    ).sort_values(KEY_COLUMNS)
    np.testing.assert_allclose(predictions.prediction, expected, atol=1e-9)
    metrics = to_pandas(models.regression_rmse(spark, data_dir, refreshed)).set_index(
        "split"
    )
    assert metrics.rmse["test"] == pytest.approx(
        np.sqrt(np.mean((expected - panel.birth_rate)[~train_mask] ** 2))
    )
    assert metrics.baseline_rmse["train"] == pytest.approx(
        np.std(panel.birth_rate[train_mask])
    )


def test_year_ahead_forecast_beats_training_mean_baseline(
    spark, data_dir, refreshed, panel
):
    splits = dict(
        list(
            to_pandas(town_birth_rate_forecast(spark, data_dir, refreshed)).groupby(
                "split"
            )
        )
    )
    test_set = splits["test"]
    actuals = splits["test"].actual
    assert (test_set.forecast - actuals).abs().mean() < (
        splits["train"].actual.mean() - actuals
    ).abs().mean()
    assert splits["forecast"].actual.isna().all() and len(splits["forecast"]) >= sum(
        panel.split == "test"
    )
    joined = test_set.merge(panel[panel.split == "test"], on="town_id")
    assert joined.actual.tolist() == joined.birth_rate_y.tolist()


@pytest.mark.parametrize("kind", ["logistic", *SMALL_MODEL_OPTIONS])
def test_classifier_jobs_score_every_row_once(spark, data_dir, output_dir, panel, kind):
    job = getattr(models, f"town_{kind}_classification")
    options = SMALL_MODEL_OPTIONS.get(kind, {})
    predictions = to_pandas(job(spark, data_dir, output_dir, **options)).sort_values(
        KEY_COLUMNS
    )
    assert predictions.actual.tolist() == panel.rose.tolist()
    assert (
        predictions.predicted == (predictions.score > (0 if kind == "kernel" else 0.5))
    ).all()
    assert_params_in_grid(predictions.iloc[:, 6:], options)
    assert balanced_accuracy(predictions[predictions.split == "test"], "actual") > 0.55


@pytest.mark.parametrize("kind", ["forest", "kernel", "boosted"])
def test_regression_jobs_predict_every_row_once(
    spark, data_dir, output_dir, panel, kind
):
    job = getattr(models, f"town_{kind}_regression")
    predictions = to_pandas(
        job(spark, data_dir, output_dir, **SMALL_MODEL_OPTIONS[kind])
    ).sort_values(KEY_COLUMNS)
    assert predictions.actual.tolist() == panel.birth_rate.tolist()
    assert_params_in_grid(predictions.iloc[:, 5:], SMALL_MODEL_OPTIONS[kind])
    test_set = predictions[predictions.split == "test"]
    baseline = predictions[predictions.split == "train"].actual.mean()
    assert (test_set.prediction - test_set.actual).abs().mean() < (
        baseline - test_set.actual
    ).abs().mean()


def test_held_out_labels_do_not_leak_into_training(spark, refreshed):
    features_df = TableStore(spark, refreshed).read("town_features")
    relabeled_df = derive_columns(
        features_df,
        birth_rate="IF(year = 108, 99, birth_rate)",
        rose="IF(year = 108, 1 - rose, rose)",
    )
    datasets = [training.TownData(df) for df in (features_df, relabeled_df)]
    for kind, classify in (("forest", False), ("kernel", True), ("boosted", False)):
        original_model, relabeled_model = (
            models.fit_tuned(
                dataset,
                kind,
                models.TuningConfig(**SMALL_MODEL_OPTIONS[kind]),
                classify=classify,
            )
            for dataset in datasets
        )
        assert original_model.settings == relabeled_model.settings
        np.testing.assert_allclose(
            *(
                to_pandas(model.score(datasets[0].rows)).score
                for model in (original_model, relabeled_model)
            ),
            atol=1e-9,
        )


def test_rise_forecast_trains_on_balanced_classes(spark, data_dir, output_dir):
    rate_forecasts = to_pandas(town_birth_rate_forecast(spark, data_dir, output_dir))
    predictions = to_pandas(town_rise_forecast(spark, data_dir, output_dir)).merge(
        rate_forecasts, how="outer", validate="1:1"
    )
    labeled = predictions[predictions.split != "forecast"]
    assert (
        len(predictions) == len(rate_forecasts)
        and predictions.will_rise.count() == len(labeled)
        and predictions.score.notna().all()
    )
    assert (labeled.will_rise == (labeled.actual > labeled.birth_rate)).all()
    assert ((predictions.copies > 0) == (predictions.split == "train")).all()
    assert predictions.groupby("will_rise").copies.sum().nunique() == 1
    assert (
        balanced_accuracy(predictions[predictions.split == "test"], "will_rise") > 0.6
    )


def test_grid_search_selects_highest_mean_score(spark, data_dir, output_dir):
    report = to_pandas(
        models.tree_grid_search(spark, data_dir, output_dir)
    ).sort_values("ordinal")
    assert report.min_leaf.tolist() == [1, 3, 5, 10] * 4
    np.testing.assert_allclose(
        np.stack(report.fold_scores).mean(axis=1), report.mean_score
    )
    assert (
        report[report.chosen].mean_score.tolist() == [report.mean_score.max()]
        and report.mean_score.max() > 0.2
    )
    assert TableStore(spark, output_dir).has("models/town_tree")


def test_approx_medians_are_within_rank_tolerance(spark, data_dir):
    prices = to_pandas(
        sales.filter_home_sales(
            spark.read.parquet(f"{data_dir}/real_price_immovables.parquet")
        )
    ).dropna()
    joined = prices.merge(to_pandas(sales.approx_sale_medians(spark, data_dir)))
    comparisons = joined.assign(
        low=joined.total_price <= joined.approx_median,
        high=joined.total_price >= joined.approx_median,
    )
    assert len(joined) == len(prices)
    assert (
        comparisons.groupby(["year", "county", "town"])[["low", "high"]]
        .mean()
        .min(None)
        >= 0.49
    )
