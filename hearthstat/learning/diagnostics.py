"""Diagnostic tables that profile a modelling dataset before training."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.functions.numbers import equal_width_bin
from hearthstat.functions.syntax import array_literal
from hearthstat.learning.moments import VIF_THRESHOLD, Moments
from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.runtime import create_small_df


def explode_features(
    df: DataFrame,
    names: Sequence[str],
    keep_cols: Sequence[str],
    array_cols: Sequence[str] = (),
) -> DataFrame:
    """Explode to one row per input row and ``feature``, with its ``feature_value`` and ``array_cols`` elements."""
    return df.selectExpr(
        "*", "posexplode(features) AS (position, feature_value)"
    ).selectExpr(
        *keep_cols,
        f"{array_literal(names)}[position] AS feature",
        "feature_value",
        *(f"{name}[position] AS {name}" for name in array_cols),
    )


def compute_feature_ranges(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each feature's min (``low``) and max (``high``). With one row per feature, it is safe to broadcast."""
    agg_exprs = {"low": "min(feature_value)", "high": "max(feature_value)"}
    return aggregate_by_keys(explode_features(df, names, []), ["feature"], agg_exprs)


def build_correlation_table(spark: SparkSession, moments: Moments) -> DataFrame:
    """Return the correlation of every ordered pair of columns."""
    pairs = [
        (a, b, moments.correlation(a, b)) for a, b in product(moments.names, repeat=2)
    ]
    return create_small_df(
        spark, pairs, "column_a string, column_b string, correlation double"
    )


def build_vif_table(
    spark: SparkSession,
    moments: Moments,
    features: Sequence[str],
    centred: bool = False,
) -> DataFrame:
    """Return each feature's variance inflation factor, ``flagged`` as collinear if it exceeds ``VIF_THRESHOLD``."""
    vif_by_feature = moments.variance_inflation(features, centred)
    rows = [
        (name, vif, vif is not None and vif > VIF_THRESHOLD)
        for name, vif in vif_by_feature.items()
    ]
    return create_small_df(spark, rows, "feature string, vif double, flagged boolean")


def build_train_test_histogram(
    df: DataFrame, names: Sequence[str], bins: int
) -> DataFrame:
    """Count train and test rows in equal-width bins over each feature's training range, including empty bins.

    The range of a constant feature is padded by 0.5 on each side.
    """
    ranges_df = compute_feature_ranges(df.filter("split = 'train'"), names).selectExpr(
        "feature",
        "low - IF(low = high, 0.5, 0) AS low",
        "high + IF(low = high, 0.5, 0) AS high",
    )
    binned_df = (
        explode_features(df, names, ["split"])
        .join(F.broadcast(ranges_df), "feature")
        .selectExpr(
            "*", f"{equal_width_bin('feature_value', 'low', 'high', bins)} AS bin"
        )
        .filter("bin IS NOT NULL")
    )
    all_bins_df = ranges_df.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
    count_exprs = {
        f"{split}_rows": f"count_if(split = '{split}')" for split in ("train", "test")
    }
    return aggregate_by_keys(
        binned_df.unionByName(all_bins_df, allowMissingColumns=True),
        ["feature", "bin", "low", "high"],
        count_exprs,
    )
