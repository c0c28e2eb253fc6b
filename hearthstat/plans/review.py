"""Profiling and diagnostic jobs for the input and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.learning.batches import assemble_features
from hearthstat.learning.diagnostics import build_correlation_table, build_vif_table
from hearthstat.learning.moments import Moments, compute_moments
from hearthstat.operators.aggregates import approx_deciles
from hearthstat.operators.joins import union_all
from hearthstat.operators.quality import profile_columns
from hearthstat.operators.sampling import DEFAULT_SEED, sample_rows
from hearthstat.plans.persons.features import (
    PERSON_FEATURES,
    LOCATION_COLUMNS,
    person_feature_table,
    reusable_person_features,
)
from hearthstat.plans.towns.features import TOWN_FEATURES, get_town_features
from hearthstat.plans.towns.training import TownData
from hearthstat.runtime import run_concurrently
from hearthstat.sources.inputs import input_path
from hearthstat.workspace import Workspace

LARGE_INPUTS = ("simulation", "demographic", "real_price_immovables")


def column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the stored data type and non-null count of every column in the three large input tables."""
    return union_all(
        profile_columns(spark.read.parquet(input_path(data_dir, table))).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table in LARGE_INPUTS
    )


def person_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a random sample of exactly ``rows`` records from the person feature table."""
    persons_df = person_feature_table(Workspace(spark, data_dir, output_dir))
    return sample_rows(
        persons_df.select("person_sn", "have_child", *LOCATION_COLUMNS, "age"),
        ["person_sn"],
        rows,
        seed,
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate deciles of every person feature, to reveal skew that equal-width bins hide."""
    return approx_deciles(
        person_feature_table(Workspace(spark, data_dir, output_dir)),
        PERSON_FEATURES,
        accuracy,
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute pairwise Pearson correlations of the person features and the label."""
    return build_correlation_table(
        spark, _compute_person_moments(Workspace(spark, data_dir, output_dir))
    )


def town_correlation_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute pairwise Pearson correlations of the town features and the birth rate on the training set."""
    return build_correlation_table(
        spark, TownData.load(spark, data_dir, output_dir).moments
    )


def variance_inflation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    centred: bool = False,
) -> DataFrame:
    """Compute variance inflation factors for the person and town features; ``centred`` fits an intercept."""
    space = Workspace(spark, data_dir, output_dir)
    features_by_study = {"person": PERSON_FEATURES, "town": TOWN_FEATURES}
    all_moments = run_concurrently(
        spark,
        [
            lambda: _compute_person_moments(space),
            lambda: TownData(get_town_features(space)).moments,
        ],
    )
    return union_all(
        build_vif_table(spark, moments, features, centred).selectExpr(
            f"'{study}' AS study", "*"
        )
        for moments, (study, features) in zip(all_moments, features_by_study.items())
    )


def _compute_person_moments(space: Workspace) -> Moments:
    persons_df = assemble_features(reusable_person_features(space), PERSON_FEATURES)
    return compute_moments(persons_df, PERSON_FEATURES, "have_child")
