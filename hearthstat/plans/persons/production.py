"""Train the production person model on the full dataset with fixed hyperparameters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.syntax import literal
from hearthstat.learning.batches import aggregate_batches
from hearthstat.learning.binned_rows import BinnedDataset
from hearthstat.learning.boosting import MAX_BINS, fit_boosting
from hearthstat.learning.quantiles import compute_bin_edges
from hearthstat.learning.tuning import ParamMap, TrainingSet
from hearthstat.operators.joins import union_all
from hearthstat.operators.sampling import DEFAULT_SEED
from hearthstat.plans.persons.features import reusable_person_features
from hearthstat.plans.persons.scoring import MODEL_TABLE
from hearthstat.plans.persons.training import SEARCH_NAME, weighted_training
from hearthstat.runtime import create_small_df
from hearthstat.sources.inputs import SCHEMAS
from hearthstat.workspace import Workspace

DEFAULT_HYPERPARAMS = tuple(
    {"learning_rate": rate, "max_depth": 5, "rounds": 100} for rate in (0.01, 0.1)
)


def train_person_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Sequence[ParamMap] = DEFAULT_HYPERPARAMS,
    chosen_in: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train class-weighted boosted models on all persons, publish the last one, and return every model's nodes.

    One model is trained per hyperparameter map in ``settings``, each including ``rounds``. If ``chosen_in`` names a
    stored search report, such as ``model_search``, its best hyperparameters are used instead. The last model is written
    to ``model_nodes`` in the output directory. Model n is also saved to ``person_models/<n>/model_nodes``, so scoring and
    explanation jobs can be pointed at ``person_models/<n>``. Training is skipped unless both classes are present.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    settings = (
        [get_best_hyperparams(workspace.store.read(chosen_in))]
        if chosen_in
        else settings
    )
    if (
        not settings
        or (training_set := _build_full_training_set(workspace, seed)) is None
    ):
        return create_small_df(
            spark, [], f"model_no int, learning_rate double, {SCHEMAS[MODEL_TABLE]}"
        )
    binned_datasets = {
        max_bins: BinnedDataset.of(training_set, max_bins)
        for max_bins in {params.get("max_bins", MAX_BINS) for params in settings}
    }

    def fit_and_save(model_no: int, params: ParamMap) -> DataFrame:
        model = fit_boosting(
            training_set,
            binned_datasets[params.get("max_bins", MAX_BINS)],
            params,
            seed,
        )
        nodes_df = workspace.store.replace(
            f"person_models/{model_no}/{MODEL_TABLE}", model.node_table
        )
        learning_rate_sql = literal(float(params["learning_rate"]))
        return nodes_df.selectExpr(
            f"{model_no} AS model_no", f"{learning_rate_sql} AS learning_rate", "*"
        )

    node_dfs = training_set.run_fits(
        partial(fit_and_save, *fit_args) for fit_args in enumerate(settings, start=1)
    )
    workspace.store.replace(MODEL_TABLE, node_dfs[-1].drop("model_no", "learning_rate"))
    return union_all(node_dfs)


def person_feature_bins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """List the person model's histogram bins for each feature, with their row counts and share of class weight.

    Each bin covers ``[low, high)``, with null for an unbounded end. A feature with more than ``max_bins`` distinct
    values is binned by weighted quantiles. A high-weight bin shows where the model cannot separate persons.
    """
    schema = "feature string, bin int, low double, high double, persons bigint, weight_share double"
    if (
        training_set := _build_full_training_set(
            Workspace(spark, data_dir, output_dir), DEFAULT_SEED
        )
    ) is None:
        return create_small_df(spark, [], schema)
    bin_edges = compute_bin_edges(training_set, max_bins)

    def compute_histograms(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        binned_features = (
            np.searchsorted(edges, values, "right")
            for edges, values in zip(bin_edges, features.T)
        )
        return np.array(
            [
                [
                    np.bincount(bin_indices, row_weights, max_bins)
                    for row_weights in (None, weights)
                ]
                for bin_indices in binned_features
            ]
        )

    histograms = aggregate_batches(
        training_set.rows.select("features", "weight"),
        compute_histograms,
        expected_rows=training_set.size,
    )
    rows = [
        (
            name,
            bin_index,
            low,
            high,
            int(counts[bin_index]),
            weights[bin_index] / weights.sum(),
        )
        for name, edges, (counts, weights) in zip(
            training_set.names, bin_edges, histograms
        )
        for bin_index, (low, high) in enumerate(zip([None, *edges], [*edges, None]))
    ]
    return create_small_df(spark, rows, schema)


def get_best_hyperparams(report_df: DataFrame) -> ParamMap:
    """Return the person model's best hyperparameters and rounds from a single-model or multi-model search report."""
    person_report_df = (
        report_df.filter(f"model = '{SEARCH_NAME}'")
        if "model" in report_df.columns
        else report_df
    )
    param_names = "column_share", "learning_rate", "max_depth", "row_share", "rounds"
    if (
        best_row := person_report_df.withColumnRenamed("best_round", "rounds")
        .filter("chosen")
        .select(*param_names)
        .first()
    ) is None:
        raise ValueError("the search chose no person model")
    return best_row.asDict()


def _build_full_training_set(workspace: Workspace, seed: int) -> TrainingSet | None:
    return weighted_training(
        reusable_person_features(workspace).selectExpr("*", "'train' AS split"), seed
    )
