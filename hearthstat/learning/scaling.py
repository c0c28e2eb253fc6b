"""Feature standardisation, clipping and min-max scaling, fitted on the training rows only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.syntax import array_literal
from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.runtime import create_small_df

CLIP_LIMIT = 3.0
STAGES = ("z_score", "clipped", "scaled")


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population standard deviation, plus the minimum and range of the clipped z-scores."""

    mean: np.ndarray
    deviation: np.ndarray
    low: np.ndarray
    span: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Add one array column per stage. Only the train ``split`` is clipped, so other rows may scale outside [0, 1]."""
        clip_expr = f"transform(z_score, z -> greatest(least(z, {CLIP_LIMIT}D), -{CLIP_LIMIT}D))"
        return (
            df.selectExpr(
                "*",
                f"{_shift_and_scale('features', self.mean, self.deviation)} AS z_score",
            )
            .selectExpr("*", f"IF(split = 'train', {clip_expr}, z_score) AS clipped")
            .selectExpr(
                "*", f"{_shift_and_scale('clipped', self.low, self.span)} AS scaled"
            )
        )

    def to_table(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """Serialise the scaler to a DataFrame with one row per ``feature``."""
        rows = zip(names, self.mean, self.deviation, self.low, self.span)
        return create_small_df(
            spark,
            rows,
            "feature string, mean double, deviation double, low double, span double",
        )

    @classmethod
    def from_table(cls, df: DataFrame, names: Sequence[str]) -> Scaler:
        """Load a scaler for the features in ``names`` from the output of ``to_table``."""
        stats_by_feature = {
            feature: stats
            for feature, *stats in df.filter(df.feature.isin(*names)).collect()
        }
        return cls(*np.transpose([stats_by_feature[name] for name in names]))


def fit_scaler(train_df: DataFrame) -> Scaler:
    """Fit all three stages in one pass. They are monotonic, so the clipped min and max follow from the raw ones.

    A constant feature gets divisors of 1 and scales to 0.
    """
    exploded_df = train_df.selectExpr("posexplode(features) AS (position, value)")
    stats_df = aggregate_by_keys(
        exploded_df,
        ["position"],
        {agg: f"{agg}(value)" for agg in ("avg", "stddev_pop", "min", "max")},
    )
    _, mean, stddev, raw_min, raw_max = (
        np.array(sorted(stats_df.collect())).reshape(-1, 5).T
    )
    is_constant = raw_min == raw_max
    mean = np.where(is_constant, raw_min, mean)
    stddev = np.where(is_constant, 1, stddev)
    clipped_min, clipped_max = np.clip(
        (np.array([raw_min, raw_max]) - mean) / stddev, -CLIP_LIMIT, CLIP_LIMIT
    )
    return Scaler(
        mean, stddev, clipped_min, np.where(is_constant, 1, clipped_max - clipped_min)
    )


def _shift_and_scale(
    array_col: str, shifts: Sequence[float], divisors: Sequence[float]
) -> str:
    return f"transform({array_col}, (value, i) -> (value - {_double_array_literal(shifts)}[i]) / {_double_array_literal(divisors)}[i])"


def _double_array_literal(values: Sequence[float]) -> str:
    return f"CAST({array_literal(values)} AS array<double>)"
