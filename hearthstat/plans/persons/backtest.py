"""Backtest the saved person model on every available year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.operators.evaluation import roc_auc
from hearthstat.plans.persons.features import (
    filter_complete_persons,
    build_enriched_cohort,
)
from hearthstat.plans.persons.scoring import load_saved_model, score_persons
from hearthstat.plans.reports.tidy import COUNTY_YEAR_KEYS
from hearthstat.runtime import run_concurrently
from hearthstat.workspace import Workspace

SCORES_TABLE = "person_scores_by_year"


def person_model_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each year's cohort on that year's features, and report accuracy and ROC AUC per year and county.

    All years are built in one pass, with the year as part of every join key. Features and scores are written to
    ``person_scores_by_year``, partitioned by year.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    model, cohorts_df = run_concurrently(
        spark,
        [
            lambda: load_saved_model(workspace),
            lambda: build_enriched_cohort(workspace, year=None),
        ],
    )
    scored_df = score_persons(model, filter_complete_persons(cohorts_df, also=["year"]))
    stored_df = workspace.store.replace(SCORES_TABLE, scored_df, partition_by=["year"])
    metrics_df = aggregate_by_keys(
        stored_df,
        COUNTY_YEAR_KEYS,
        {"mean_score": "avg(score)", "accuracy": "avg(int(predicted = have_child))"},
    )
    report_df = roc_auc(stored_df, "have_child", COUNTY_YEAR_KEYS).join(
        metrics_df, list(COUNTY_YEAR_KEYS)
    )
    return report_df.select(
        *COUNTY_YEAR_KEYS, "positives", "negatives", "mean_score", "accuracy", "roc_auc"
    )
