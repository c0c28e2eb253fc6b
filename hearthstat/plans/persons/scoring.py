"""Batch scoring and evaluation of the saved person model.

The model is loaded from the ``model_nodes`` table that a training job saved in the output directory, falling
back to the one in the input directory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.functions.numbers import flag_above, sigmoid
from hearthstat.learning.attribution_reports import gain_ranking
from hearthstat.learning.batches import assemble_features
from hearthstat.learning.boosting import track_early_stopping, log_loss_by_round
from hearthstat.learning.ensemble import TreeEnsemble, load_ensemble
from hearthstat.operators import evaluation
from hearthstat.operators.evaluation import DEFAULT_CUTOFF
from hearthstat.operators.joins import LookupTable
from hearthstat.plans.persons.features import (
    PERSON_FEATURES,
    LOCATION_COLUMNS,
    build_labor_rates_by_age,
    person_feature_table,
    reusable_person_features,
    get_distinct_villages,
)
from hearthstat.runtime import run_concurrently, create_small_df
from hearthstat.workspace import Workspace

MODEL_TABLE = "model_nodes"
SCORE_COLUMNS = (
    "person_sn",
    "have_child",
    "county",
    "town",
    "margin",
    "score",
    "predicted",
)
DEFAULT_PROFILE = {
    "age": 26,
    "education_cd": 2,
    "living_type_cd": 0,
    "new_disability_category": 0,
    "low_type_cd": 0,
}


def model_nodes(workspace: Workspace) -> DataFrame:
    """Read the node table of the saved model."""
    return workspace.stored_or(MODEL_TABLE, lambda: workspace.input(MODEL_TABLE))


def load_saved_model(workspace: Workspace) -> TreeEnsemble:
    """Load the saved model, which outputs log-odds."""
    return load_ensemble(model_nodes(workspace), PERSON_FEATURES)


def score_persons(model: TreeEnsemble, persons_df: DataFrame) -> DataFrame:
    """Add the log-odds ``margin``, probability ``score`` and ``predicted`` class to any rows with the 14 features."""
    return (
        model.score(assemble_features(persons_df, PERSON_FEATURES))
        .selectExpr(
            "* EXCEPT (features, score)",
            "score AS margin",
            f"{sigmoid('score')} AS score",
        )
        .selectExpr("*", f"{flag_above('score', DEFAULT_CUTOFF)} AS predicted")
    )


def create_persons_from_entries(
    spark: SparkSession, entries: Sequence[Mapping[str, float]]
) -> DataFrame:
    """Create person rows from user-supplied values of the 14 features, with IDs from 1 and null label and location."""
    for entry in entries:
        if missing_features := [
            name for name in PERSON_FEATURES if entry.get(name) is None
        ]:
            raise ValueError(f"an entered person lacks {', '.join(missing_features)}")
    rows = [
        (person_sn, None, None, None, *(float(entry[name]) for name in PERSON_FEATURES))
        for person_sn, entry in enumerate(entries, start=1)
    ]
    features_ddl = "".join(f", {name} double" for name in PERSON_FEATURES)
    return create_small_df(
        spark,
        rows,
        f"person_sn bigint, have_child int, county string, town string{features_ddl}",
    )


def load_model_and_persons(
    workspace: Workspace,
    entries: Sequence[Mapping[str, float]] = (),
    reusable: bool = False,
) -> tuple[TreeEnsemble, DataFrame]:
    """Return the saved model and the rows to score: ``entries`` if provided, otherwise the feature table."""
    if entries:
        return load_saved_model(workspace), create_persons_from_entries(
            workspace.spark, entries
        )
    load_features = reusable_person_features if reusable else person_feature_table
    return tuple(
        run_concurrently(
            workspace.spark,
            [lambda: load_saved_model(workspace), lambda: load_features(workspace)],
        )
    )


def person_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    entries: Sequence[Mapping[str, float]] = (),
) -> DataFrame:
    """Score every person with the saved model, or score user-supplied ``entries`` of the 14 features."""
    model, persons_df = load_model_and_persons(
        Workspace(spark, data_dir, output_dir), entries
    )
    return score_persons(model, persons_df).selectExpr(*SCORE_COLUMNS)


def classification_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Report the accuracy, precision, recall, F1 and exact ROC AUC of the person scores."""
    return evaluation.classification_report(
        person_scores(spark, data_dir, output_dir), "have_child", cutoff=cutoff
    )


def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Count persons by actual and predicted class, with percentages of the total."""
    matrix_df = evaluation.confusion_matrix(
        person_scores(spark, data_dir, output_dir), "have_child", cutoff=cutoff
    )
    return matrix_df.withColumnRenamed("row_count", "persons")


def roc_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the exact ROC curve of the person scores, without redundant points."""
    return evaluation.roc_curve(
        person_scores(spark, data_dir, output_dir), "have_child"
    )


def roc_operating_point(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Find the point on the ROC curve whose threshold is nearest the cutoff."""
    return evaluation.operating_point(roc_curve(spark, data_dir, output_dir), cutoff)


def roc_auc_by_county(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the exact ROC AUC per county, to see where the model ranks poorly."""
    return evaluation.roc_auc(
        person_scores(spark, data_dir, output_dir), "have_child", ["county"]
    )


def approx_roc_auc(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_error: float = 0.002,
) -> DataFrame:
    """Estimate the ROC AUC of all person scores within ``max_error``, without sorting them."""
    return evaluation.approx_roc_auc(
        person_scores(spark, data_dir, output_dir), "have_child", max_error
    )


def boosting_early_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    patience: int = 20,
) -> DataFrame:
    """Compute the saved model's log loss per round on the current feature table and flag the early stopping round."""
    model, persons_df = load_model_and_persons(
        Workspace(spark, data_dir, output_dir), reusable=True
    )
    loss_history = track_early_stopping(
        log_loss_by_round(
            model, assemble_features(persons_df, PERSON_FEATURES), "have_child"
        ),
        patience,
    )
    return create_small_df(
        spark,
        loss_history,
        "round_no int, log_loss double, best_round int, stopped boolean",
    )


def gain_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the features of the saved model by their mean gain per split."""
    return gain_ranking(
        model_nodes(Workspace(spark, data_dir, output_dir)), PERSON_FEATURES
    )


def what_if_by_village(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    profile: Mapping[str, int] | None = None,
) -> DataFrame:
    """Score one profile in every village, as owner and non-owner, to map the effect of location and home ownership.

    ``profile`` overrides values in ``DEFAULT_PROFILE``. Villages with no labor rate for its age are dropped.
    """
    if unknown_keys := set(profile or {}) - set(DEFAULT_PROFILE):
        raise ValueError(f"a profile cannot set {', '.join(sorted(unknown_keys))}")
    workspace = Workspace(spark, data_dir, output_dir)
    model, persons_df, labor_lookup = run_concurrently(
        spark,
        [
            lambda: load_saved_model(workspace),
            lambda: person_feature_table(workspace),
            lambda: LookupTable(
                build_labor_rates_by_age(workspace).dropna(), ["county", "age"]
            ),
        ],
    )
    profile_literals = {
        name: F.lit(value)
        for name, value in {**DEFAULT_PROFILE, **(profile or {})}.items()
    }
    scenarios_df = labor_lookup.attach(
        get_distinct_villages(persons_df).withColumns(profile_literals), "inner"
    )
    for score_column, owns_home in (("score_with_home", 1), ("score_without_home", 0)):
        scored_df = score_persons(
            model, scenarios_df.withColumn("having_house_type_cd", F.lit(owns_home))
        )
        scenarios_df = scored_df.withColumnRenamed("score", score_column).drop(
            "margin", "predicted"
        )
    return scenarios_df.select(
        *LOCATION_COLUMNS, "score_with_home", "score_without_home"
    )
