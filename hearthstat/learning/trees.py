"""Single decision trees, fitted with MLlib.

Each grid point must set ``max_depth`` and ``min_leaf``, and may set ``max_bins``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.syntax import array_literal
from hearthstat.learning.ensemble import TreeModel, TreeEnsemble, load_ensemble
from hearthstat.learning.tuning import (
    MAX_BINS,
    NO_FOLD,
    ParamMap,
    GridSearchResult,
    TrainingSet,
    score_validation_folds,
)
from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.runtime import scratch_space, create_small_df


def fit_tree(
    train: TrainingSet, point: ParamMap, seed: int, without_fold: int = NO_FOLD
) -> TreeModel:
    """Fit a decision tree, using Gini impurity for classification and squared error for regression."""
    estimator = (DecisionTreeClassifier if train.classify else DecisionTreeRegressor)(
        seed=seed
    )
    min_leaf, max_bins = _shared_fit_key(point)
    estimator.setParams(
        maxDepth=point["max_depth"], minInstancesPerNode=min_leaf, maxBins=max_bins
    )
    train_df = train.for_fit(without_fold).withColumn(
        "features", array_to_vector("features")
    )
    with scratch_space(spark := train_df.sparkSession) as model_dir:
        estimator.fit(train_df).save(model_dir)
        ensemble = load_ensemble(
            _load_mllib_nodes(spark.read.parquet(f"{model_dir}/data"), train),
            train.names,
        )
    return TreeModel(spark, ensemble, "score")


def tune_tree(
    train: TrainingSet, points: Sequence[ParamMap], seed: int
) -> GridSearchResult:
    """Cross-validate a parameter grid with one fit per fold, minimum leaf size and bin count.

    Trees grow greedily, so a shallow tree is a truncation of a deeper one. Only the deepest tree is fitted, and the
    other depths are evaluated by truncating it.
    """
    journal = train.journal("tree", seed=seed, bins=MAX_BINS)

    def evaluate_fold(key: tuple, fold: int) -> None:
        if not (
            pending := journal.unfinished(
                (point for point in points if _shared_fit_key(point) == key), [fold]
            )
        ):
            return
        depths = [point["max_depth"] for point in pending]
        tree = fit_tree(
            train, pending[np.argmax(depths)], seed, without_fold=fold
        ).ensemble

        def predict(features: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [tree.predict(features, max_depth=depth) for depth in depths]
            )

        scores = score_validation_folds(train, {fold: predict}, cutoff=0.5)[fold]
        journal.record((point, fold, score) for point, score in zip(pending, scores))

    fit_keys = sorted(set(map(_shared_fit_key, points)))
    train.run_fits(
        partial(evaluate_fold, key, fold) for key in fit_keys for fold in train.folds
    )
    return GridSearchResult(
        points, journal.scores(points, train.folds), partial(fit_tree, train, seed=seed)
    )


def extract_tree_rules(model: TreeEnsemble, df: DataFrame, label: str) -> DataFrame:
    """Return one rule per node of a single tree, with the count, label mean and label variance of the node's rows.

    The root has ``node_no`` 1, and node n has children 2n and 2n + 1. Values at or below ``threshold`` go left.
    """
    (tree,) = model.trees
    node_numbers = np.ones(len(tree.left), np.int64)
    conditions = []
    queue = [0]
    for node in queue:
        if tree.left[node] >= 0:
            queue += [tree.left[node], tree.right[node]]
            node_numbers[queue[-2:]] = (
                2 * node_numbers[node],
                2 * node_numbers[node] + 1,
            )
            inclusive_threshold = math.nextafter(tree.threshold[node], -math.inf)
            conditions.append(
                (
                    node_numbers[node],
                    model.names[tree.feature[node]],
                    inclusive_threshold,
                )
            )
    rules_df = create_small_df(
        df.sparkSession, conditions, "node_no int, feature string, threshold double"
    )
    leaves_df = TreeEnsemble(model.names, (tree._replace(value=node_numbers),)).score(
        df
    )
    path_expr = "transform(sequence(0, length(bin(int(score))) - 1), up -> shiftright(int(score), up))"
    agg_exprs = {
        "train_rows": "count(*)",
        "prediction": f"avg({label})",
        "squared_error": f"var_pop({label})",
    }
    stats_df = aggregate_by_keys(
        leaves_df.selectExpr(label, f"explode({path_expr}) AS node_no"),
        ["node_no"],
        agg_exprs,
    )
    return stats_df.join(F.broadcast(rules_df), "node_no", "left").select(
        *rules_df.columns, *agg_exprs
    )


def _shared_fit_key(point: ParamMap) -> tuple[int, int]:
    """Return the parameters that must match for grid points to share one fit."""
    return point["min_leaf"], point.get("max_bins", MAX_BINS)


def _load_mllib_nodes(saved_df: DataFrame, train: TrainingSet) -> DataFrame:
    """Load the nodes of a saved MLlib tree. The saved format is the only public source of per-node row counts.

    Internal nodes keep the ``leaf_value`` they would have as leaves.
    """
    # MLlib sends a value left if it is <= the threshold, which is equivalent to < the next double.
    threshold = _next_double("split.leftCategoriesOrThreshold[0]")
    proba = "ifnull(try_divide(get(impurityStats, 1), aggregate(impurityStats, 0D, (total, part) -> total + part)), 0)"
    return saved_df.selectExpr(
        "0 AS tree_no",
        "id AS node_no",
        "leftChild AS left_no",
        "rightChild AS right_no",
        f"IF(leftChild < 0, '', {array_literal(train.names)}[split.featureIndex]) AS feature",
        f"IF(leftChild < 0, 0D, {threshold}) AS threshold",
        f"{proba if train.classify else 'prediction'} AS leaf_value",
        "rawCount AS cover",
        "IF(leftChild < 0, 0D, gain * rawCount) AS gain",
    )


def _next_double(expr: str) -> str:
    """Build SQL for the next double above ``expr``. Adding just over half a ULP rounds up to it."""
    return f"{expr} + greatest(abs({expr}) * {math.nextafter(2**-53, 1)!r}D, {math.ulp(0)!r}D)"
