"""Parameter grids, fold assignment and score tracking for cross-validated grid search."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hearthstat.learning.batches import aggregate_batches
from hearthstat.learning.journal import ScoreJournal
from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.runtime import MAX_CONCURRENT_ACTIONS, checkpoint, run_concurrently

NUM_FOLDS = 5
# Sentinel for fitting on all rows, with no fold held out.
NO_FOLD = -1
# Number of quantile bins per feature for tree splits, unless a grid point sets ``max_bins``.
MAX_BINS = 32

MIN_ROWS_PER_TASK = 2_000
MIN_ROWS_PER_ITERATIVE_TASK = 25_000
MAX_ROWS_PER_TASK = 1_000_000
CACHED_ROWS_PER_CORE = 500_000

ParamMap = dict[str, float]


def build_param_grid(**param_values: Iterable[float]) -> list[ParamMap]:
    """Return the Cartesian product of the parameter values, with the last parameter varying fastest."""
    return [
        dict(zip(param_values, values)) for values in product(*param_values.values())
    ]


class FoldStats(NamedTuple):
    """Arrays with one entry per non-empty fold. ``variation`` is the labels' sum of squares about the fold mean."""

    fold: np.ndarray
    size: np.ndarray
    weight: np.ndarray
    weighted_labels: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    variation: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> FoldStats:
        """Compute per-fold statistics from training rows."""
        agg_exprs = {
            "size": "count(*)",
            "weight": "sum(weight)",
            "weighted_labels": "sum(weight * label)",
            "lowest": "min(label)",
            "highest": "max(label)",
            "variation": "regr_sxx(label, label)",
        }
        stats = sorted(aggregate_by_keys(rows, ["fold"], agg_exprs).collect())
        return cls(*np.reshape(stats, (-1, len(cls._fields))).T)


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed training rows with ``features``, ``label``, ``weight`` and ``fold`` columns.

    ``folds`` lists the usable validation folds: they are non-empty and leave usable training data when held out. If
    ``journal_dir`` is set, searches persist completed scores there and resume from them.
    """

    rows: DataFrame
    names: tuple[str, ...]
    classify: bool
    folds: tuple[int, ...]
    size: int
    fold_totals: FoldStats
    journal_dir: str | None = None

    def fingerprint(self, **params: object) -> str:
        """Return a hash of the training data and the given parameters, independent of row order."""
        payload = (
            self._checksum,
            self.size,
            self.names,
            self.classify,
            sorted(params.items()),
        )
        return hashlib.sha256(repr(payload).encode()).hexdigest()

    def journal(self, kind: str, **params: object) -> ScoreJournal:
        """Open the journal of completed scores for this model type, training data and parameters."""
        path = (
            self.journal_dir
            and f"{self.journal_dir}/{kind}/{self.fingerprint(**params)}"
        )
        return ScoreJournal(self.rows.sparkSession, path)

    def fold_score(self, fold: int, squared_error: float) -> float:
        """Convert a fold's sum of squared errors to accuracy for classification or R-squared for regression."""
        stats = FoldStats(
            *np.array(self.fold_totals)[:, self.fold_totals.fold == fold].ravel()
        )
        if not self.classify and stats.lowest == stats.highest:
            return float(squared_error == 0)
        return float(
            1 - squared_error / (stats.size if self.classify else stats.variation)
        )

    def run_fits(self, fits: Iterable[Callable]) -> list:
        """Run fits concurrently, lowering the concurrency as the number of rows each fit caches grows."""
        spark = self.rows.sparkSession
        max_cached_fits = (
            CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism // self.size
        )
        return run_concurrently(
            spark, fits, at_once=min(max(max_cached_fits, 2), MAX_CONCURRENT_ACTIONS)
        )

    def for_fit(self, without_fold: int = NO_FOLD) -> DataFrame:
        """Return the rows outside a fold, coalesced to amortize task overhead over hundreds of iterations."""
        return self.rows.filter(f"fold != {without_fold}").coalesce(
            math.ceil(self.size / MIN_ROWS_PER_ITERATIVE_TASK)
        )

    @cached_property
    def _checksum(self) -> int:
        return int(
            self.rows.selectExpr(
                "sum(xxhash64(features, label, weight, fold) :: decimal(28))"
            ).first()[0]
        )


def training_set(
    ranked: DataFrame,
    names: Sequence[str],
    label: str,
    classify: bool,
    weight: str = "1",
    size: int | None = None,
    journal_dir: str | None = None,
) -> TrainingSet:
    """Prepare rows for repeated fits, assigning folds round-robin by their random ``rank``.

    Ranking within each class gives stratified folds, and copies of a row share its rank and therefore its fold.
    Rows are partitioned and sorted by rank, which makes seeded fits independent of input order. The input is read
    only once if its row count is passed as ``size``.
    """
    df = ranked.selectExpr(
        "rank",
        "features",
        f"double({label}) AS label",
        f"double({weight}) AS weight",
        f"int((rank - 1) % {NUM_FOLDS}) AS fold",
    )
    size = ranked.count() if size is None else size
    num_cores = ranked.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(size // MIN_ROWS_PER_TASK + 1, num_cores), size // MAX_ROWS_PER_TASK
    )
    train_df = checkpoint(
        df.repartition(num_partitions, "rank")
        .sortWithinPartitions("rank", "label")
        .drop("rank")
    )
    stats = FoldStats.of(train_df)

    def get_strata(selector: np.ndarray | slice) -> set[float]:
        return {
            label * classify
            for label in (*stats.lowest[selector], *stats.highest[selector])
        }

    folds = [
        int(fold)
        for fold in stats.fold
        if get_strata(stats.fold != fold) == get_strata(slice(None))
    ]
    return TrainingSet(
        train_df, tuple(names), classify, tuple(folds), size, stats, journal_dir
    )


@dataclass(frozen=True)
class GridSearchResult:
    """Validation scores per grid point and fold: R-squared for regression, accuracy for classification."""

    points: Sequence[ParamMap]
    fold_scores: Sequence[Sequence[float]]
    refit: Callable[[ParamMap], Any]

    @property
    def mean_scores(self) -> list[float]:
        """The mean validation score of each grid point, or 0 if there were too few rows to hold out a fold."""
        return [
            float(np.mean(scores)) if len(scores) else 0.0
            for scores in self.fold_scores
        ]

    @cached_property
    def winner(self) -> int:
        """The index of the best grid point. Ties resolve to the lowest index."""
        return int(np.argmax(self.mean_scores))

    @property
    def settings(self) -> ParamMap:
        """The best parameters."""
        return self.points[self.winner]

    @cached_property
    def model(self) -> Any:
        """The model with the best parameters, refitted on all rows on first access."""
        return self.refit(self.settings)


def score_validation_folds(
    train: TrainingSet,
    predictors: Mapping[int, Callable[[np.ndarray], np.ndarray]],
    cutoff: float,
) -> dict[int, list[float]]:
    """Score candidate models on the given folds in one pass. Each fold's predictor returns one column per candidate.

    For classification, outputs above ``cutoff`` predict class 1.
    """
    classify = train.classify

    def sum_squared_errors(
        features: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        errors = []
        for fold, predict in predictors.items():
            outputs = predict(features[folds == fold])
            errors.append(
                np.square(
                    (outputs > cutoff if classify else outputs)
                    - labels[folds == fold, None]
                ).sum(0)
            )
        return np.array(errors)

    df = train.for_fit().select("features", "label", "fold")
    errors = aggregate_batches(df, sum_squared_errors, expected_rows=train.size)
    return {
        fold: [train.fold_score(fold, sse) for sse in fold_errors]
        for fold, fold_errors in zip(predictors, errors)
    }
