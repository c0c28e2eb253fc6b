"""Forecast next year's birth rate, and whether it will rise, from the current year's features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.numbers import flag_above, sigmoid
from hearthstat.functions.syntax import all_not_null
from hearthstat.learning.batches import assemble_features
from hearthstat.learning.linear import LinearModel, fit_logistic
from hearthstat.learning.moments import compute_moments
from hearthstat.operators import sampling
from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.operators.columns import derive_columns
from hearthstat.plans.towns.features import TOWN_FEATURES, get_town_features
from hearthstat.plans.towns.panel import ID_COLUMNS, STUDY_YEAR
from hearthstat.plans.towns.training import ROW_KEY
from hearthstat.runtime import checkpoint, create_small_df
from hearthstat.workspace import Workspace

# The current year's birth rate is known at forecast time, so using it here does not leak the target.
PREDICTORS = (*TOWN_FEATURES, "birth_rate")


def build_forecast_panel(features_df: DataFrame, last_year: int) -> DataFrame:
    """Return each complete town-year up to ``last_year``, labeled with the next year's birth rate as ``actual``.

    Rows for ``last_year`` are unlabeled and form the ``forecast`` split. The previous year is the ``test`` split,
    and all earlier years are ``train``. A label comes only from the immediately following year, never across a gap.
    """
    history_df = features_df.filter(f"year <= {last_year}")
    labels_df = history_df.selectExpr(
        "year - 1 AS year", "town_id", "birth_rate AS actual"
    )
    labeled_df = history_df.filter(all_not_null(PREDICTORS)).join(
        labels_df, list(ROW_KEY), "left"
    )
    split_expr = f"CASE year WHEN {last_year} THEN 'forecast' WHEN {last_year - 1} THEN 'test' ELSE 'train' END"
    return checkpoint(
        assemble_features(labeled_df, PREDICTORS)
        .selectExpr(
            *ID_COLUMNS, f"{split_expr} AS split", "birth_rate", "actual", "features"
        )
        .filter("split = 'forecast' OR actual IS NOT NULL")
    )


def town_birth_rate_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    last_year: int = STUDY_YEAR,
) -> DataFrame:
    """Forecast each town's birth rate one year ahead using least-squares regression."""
    panel_df = build_forecast_panel(
        get_town_features(Workspace(spark, data_dir, output_dir)), last_year
    )
    train_df = panel_df.filter("split = 'train'")
    if train_df.isEmpty():
        return train_df.selectExpr("* EXCEPT (features)", "double(NULL) AS forecast")
    model = LinearModel(
        PREDICTORS,
        *compute_moments(train_df, PREDICTORS, "actual").least_squares(
            PREDICTORS, "actual"
        ),
    )
    return model.score(panel_df).selectExpr(
        "* EXCEPT (features, score)", "score AS forecast"
    )


def town_rise_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    last_year: int = STUDY_YEAR,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Forecast whether each town's birth rate will rise next year, using logistic regression with oversampling.

    ``copies`` is the number of times a row appears in the balanced training set. Class counts before and after
    oversampling, and the train and test accuracy, are stored under ``town_rise_forecast/``.
    """
    space = Workspace(spark, data_dir, output_dir)
    panel_df = derive_columns(
        build_forecast_panel(get_town_features(space), last_year),
        will_rise="int(actual > birth_rate)",
    )
    train_df = panel_df.filter("split = 'train'")
    if not all(sampling.class_sizes(train_df, "will_rise")):
        prediction_schema = "will_rise int, copies bigint, score double, predicted int"
        return create_small_df(
            spark, [], f"year int, town_id string, split string, {prediction_schema}"
        )
    balanced_df = checkpoint(
        sampling.oversample(train_df, "will_rise", ROW_KEY, seed).drop(
            "rank", "class_rows"
        )
    )
    model = fit_logistic(sampling.repeat_rows(balanced_df), PREDICTORS, "will_rise")
    logits_df = model.score(
        balanced_df.unionByName(
            derive_columns(panel_df.filter("split != 'train'"), copies="0L")
        )
    )
    probabilities_df = logits_df.selectExpr(
        *ROW_KEY, "split", "will_rise", "copies", f"{sigmoid('score')} AS score"
    )
    predictions_df = derive_columns(
        probabilities_df, predicted=flag_above("score", 0.5)
    )
    accuracy_aggs = {
        "row_count": "count(*)",
        "accuracy": "avg(int(predicted = will_rise))",
    }
    reports = {
        "class_counts": aggregate_by_keys(
            balanced_df,
            ["will_rise"],
            {"rows_before": "count(*)", "rows_after": "sum(copies)"},
        ),
        "accuracy": aggregate_by_keys(
            predictions_df.filter("split != 'forecast'"), ["split"], accuracy_aggs
        ),
    }
    space.store_all(
        {f"town_rise_forecast/{name}": report_df for name, report_df in reports.items()}
    )
    return predictions_df
