"""Gradient-boosted trees with cross-validated early stopping. Each tree corrects the errors of the previous trees.

A parameter map requires ``learning_rate`` and ``max_depth``. It may also set ``max_bins`` and the per-tree subsampling
ratios ``column_share`` and ``row_share``. Each round trains one tree per validation fold in a single ``TreeBatch``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.numbers import sigmoid
from hearthstat.learning.batches import aggregate_batches
from hearthstat.learning.binned_rows import (
    BinnedDataset,
    Block,
    TrainingLoop,
    FitSpec,
    quantize_for_exact_sum,
)
from hearthstat.learning.ensemble import TreeModel, Tree, TreeEnsemble, check_node_limit
from hearthstat.learning.grove import TreeBatch, GrowthParams, take_rows
from hearthstat.learning.tuning import NO_FOLD, ParamMap, TrainingSet
from hearthstat.runtime import create_small_df

MAX_BINS = 256
L2_REGULARIZATION = 1.0
MIN_LEAF_HESSIAN = 1.0
MIN_GAIN = 1e-6
NO_SUBSAMPLING = {"column_share": 1.0, "row_share": 1.0}


class RoundStatus(NamedTuple):
    """The loss of one boosting round, the best round so far, and whether early stopping has triggered."""

    round_no: int
    loss: float
    best_round: int
    stopped: bool


@dataclass(frozen=True)
class BoostingSearchConfig:
    """Grid search configuration: the parameter maps, the maximum number of rounds and the early stopping patience."""

    points: Sequence[ParamMap]
    max_rounds: int
    patience: int
    max_bins: int = MAX_BINS

    def __post_init__(self) -> None:
        if not self.points or self.max_rounds < 1:
            raise ValueError("a search needs at least one point and one round")

    def bins(self, params: ParamMap) -> int:
        """Return the maximum number of bins per feature for a parameter map."""
        return params.get("max_bins", self.max_bins)


@dataclass(frozen=True)
class BoostingSearchResult:
    """Validation loss by parameter map, fold and round: log loss for classification, RMSE for regression."""

    points: Sequence[ParamMap]
    fold_losses: Sequence[Sequence[Sequence[float]]]
    refit: Callable[[ParamMap], TreeModel]

    @cached_property
    def losses(self) -> list[list[float]]:
        """Each parameter map's loss curve averaged over folds; empty if no fold could be held out."""
        return [
            np.mean(curves, axis=0).tolist() if curves else []
            for curves in self.fold_losses
        ]

    @property
    def best_rounds(self) -> list[int]:
        """The first round at which each parameter map reaches its minimum loss."""
        return [int(np.argmin(curve)) + 1 if curve else 1 for curve in self.losses]

    @property
    def fold_scores(self) -> list[list[float]]:
        """Each parameter map's per-fold loss at its best round."""
        return [
            [curve[best - 1] for curve in curves]
            for curves, best in zip(self.fold_losses, self.best_rounds)
        ]

    @property
    def mean_scores(self) -> list[float]:
        """Each parameter map's minimum mean loss."""
        return [min(curve, default=np.inf) for curve in self.losses]

    @cached_property
    def winner(self) -> int:
        """The index of the parameter map with the lowest loss. Ties resolve to the first."""
        return int(np.argmin(self.mean_scores))

    @property
    def settings(self) -> ParamMap:
        """The best parameter map, including its optimal number of ``rounds``."""
        return self.points[self.winner] | {"rounds": self.best_rounds[self.winner]}

    @cached_property
    def model(self) -> TreeModel:
        """The model with the best parameters, refitted on all rows on first access."""
        return self.refit(self.settings)


def track_early_stopping(
    losses: Iterable[float], patience: int
) -> Iterator[RoundStatus]:
    """Yield each round's status. ``stopped`` stays true once ``patience`` rounds have passed without improvement."""
    best_round, best_loss, stopped = 1, np.inf, False
    for round_no, loss in enumerate(losses, start=1):
        if loss < best_loss:
            best_round, best_loss = round_no, loss
        stopped = stopped or round_no - best_round >= patience
        yield RoundStatus(round_no, loss, best_round, stopped)


def tune_boosting(
    train: TrainingSet, config: BoostingSearchConfig, seed: int
) -> BoostingSearchResult:
    """Cross-validate each parameter map, with early stopping on the mean unweighted validation loss.

    Training uses sample weights, with logistic loss for classification and squared error for regression.
    """
    checkpoint = train.journal(
        "boosted",
        seed=seed,
        rounds=config.max_rounds,
        patience=config.patience,
        bins=config.max_bins,
    )
    get_binned = cache(partial(BinnedDataset.of, train))

    def cross_validate(dataset: BinnedDataset, param_maps: Sequence[ParamMap]) -> None:
        def record_losses(index: int, curves: Sequence[Sequence[float]]) -> None:
            checkpoint.record(
                (param_maps[index], fold, curve)
                for fold, curve in zip(train.folds, curves)
            )

        objectives = (
            _BoostingObjective.of(train, dataset, params, train.folds, seed)
            for params in param_maps
        )
        dataset.run_all(
            [
                FitSpec(
                    obj, partial(obj.loss_curves, config.max_rounds, config.patience)
                )
                for obj in objectives
            ],
            record_losses,
        )

    # Low learning rates and deep trees take longest to train, so schedule them first.
    pending = sorted(
        checkpoint.unfinished(config.points, train.folds),
        key=lambda p: (p["learning_rate"], -p["max_depth"]),
    )
    for max_bins in set(map(config.bins, pending)):
        cross_validate(
            get_binned(max_bins),
            [params for params in pending if config.bins(params) == max_bins],
        )

    def refit(params: ParamMap) -> TreeModel:
        return fit_boosting(train, get_binned(config.bins(params)), params, seed)

    return BoostingSearchResult(
        config.points, checkpoint.scores(config.points, train.folds), refit
    )


def fit_boosting(
    train: TrainingSet, dataset: BinnedDataset, params: ParamMap, seed: int
) -> TreeModel:
    """Fit a model on all rows for ``params["rounds"]`` rounds. The first tree's leaves include the base margin."""
    if params["rounds"] < 1:
        raise ValueError("a model needs at least one round")
    objective = _BoostingObjective.of(train, dataset, params, [NO_FOLD], seed)
    trees = dataset.run(
        FitSpec(
            objective, partial(objective.fitted_trees, params["rounds"], dataset.edges)
        )
    )
    ensemble = TreeEnsemble(train.names, tuple(Tree(*arrays) for arrays in trees))
    return TreeModel(
        train.rows.sparkSession,
        ensemble,
        sigmoid("score") if train.classify else "score",
    )


def build_search_table(
    spark: SparkSession, search_result: BoostingSearchResult | None
) -> DataFrame:
    """Return one row per evaluated parameter map, with its loss curve and whether it was selected."""
    rows = []
    for index, (params, losses) in enumerate(
        zip(search_result.points, search_result.losses) if search_result else []
    ):
        param_values = (
            (NO_SUBSAMPLING | params)[name]
            for name in ("column_share", "learning_rate", "max_depth", "row_share")
        )
        if losses:
            rows.append(
                (
                    index + 1,
                    *param_values,
                    losses,
                    int(np.argmin(losses)) + 1,
                    min(losses),
                    index == search_result.winner,
                )
            )
    schema = """ordinal int, column_share double, learning_rate double, max_depth int, row_share double,
        losses array<double>, best_round int, best_loss double, chosen boolean"""
    return create_small_df(spark, rows, schema)


def log_loss_by_round(
    model: TreeEnsemble, df: DataFrame, label_col: str
) -> list[float]:
    """Compute a boosted classifier's mean log loss after each tree in one pass. Empty input gives an empty list."""

    def sum_batch_losses(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(features.T)
        signs = 1 - 2 * labels
        margins, loss_sums = np.zeros(len(labels)), []
        for tree in model.trees:
            margins += tree.predict(columns)
            loss_sums.append(np.logaddexp(0, signs * margins).sum())
        return np.array([len(labels), *loss_sums])

    totals = aggregate_batches(df.select("features", label_col), sum_batch_losses)
    return [] if totals is None else (totals[1:] / totals[0]).tolist()


@dataclass(frozen=True)
class _BoostingObjective:
    """Objective for one parameter map, with one fit per ``held_out`` fold. Block state holds each fit's margins."""

    point: ParamMap
    classify: bool
    held_out: np.ndarray
    held_out_rows: np.ndarray
    first_margins: np.ndarray
    total_weight: float
    label_range: float
    bins: np.ndarray
    seed: int
    learns_from_state = True

    @classmethod
    def of(
        cls,
        train: TrainingSet,
        dataset: BinnedDataset,
        params: ParamMap,
        folds: Sequence[int],
        seed: int,
    ) -> _BoostingObjective:
        totals = train.fold_totals
        held_out = np.array(folds, np.int8)[:, None]
        train_mask = held_out != totals.fold
        label_means = (train_mask @ totals.weighted_labels) / (
            train_mask @ totals.weight
        )
        base_margins = (
            np.log(label_means / (1 - label_means)) if train.classify else label_means
        )
        bounds = totals.weight.sum(), totals.highest.max() - totals.lowest.min()
        validation_sizes = ~train_mask @ totals.size
        return cls(
            NO_SUBSAMPLING | params,
            train.classify,
            held_out,
            validation_sizes,
            base_margins,
            *bounds,
            dataset.bins,
            seed,
        )

    @property
    def samples_rows(self) -> bool:
        return self.point["row_share"] < 1

    @property
    def state_size(self) -> int:
        return len(self.held_out)

    def start(self, block: Block) -> np.ndarray:
        return self.first_margins[:, None].repeat(len(block.labels), axis=1)

    def lesson(self, batch: TreeBatch) -> TreeBatch:
        return batch

    def sampled(self, block: Block, seeds: np.ndarray) -> np.ndarray:
        train_mask = block.folds != self.held_out
        return (
            train_mask & (block.lots(seeds[:1]) < self.point["row_share"])
            if self.samples_rows
            else train_mask
        )

    def slopes(
        self,
        block: Block,
        margins: np.ndarray,
        seeds: np.ndarray,
        trees: int | slice,
        rows: np.ndarray | slice,
    ) -> np.ndarray:
        margins, labels, weights = (
            take_rows(values, rows)
            for values in (margins[trees], block.labels, block.weights)
        )
        predictions = (1 + np.tanh(0.5 * margins)) * 0.5 if self.classify else margins
        grad_hess = np.empty(margins.shape, complex)
        grad_hess.real = quantize_for_exact_sum(
            (predictions - labels) * weights, self.total_weight * self.label_range
        )
        grad_hess.imag = quantize_for_exact_sum(
            (1 - predictions) * predictions * weights if self.classify else weights,
            self.total_weight,
        )
        return grad_hess

    def watched(self, block: Block) -> Block:
        return block

    def absorb(
        self, block: Block, margins: np.ndarray, batch: TreeBatch, leaves: np.ndarray
    ) -> np.ndarray:
        """Update the margins and return each fit's summed validation loss, or leaf row counts for a fit on all rows."""
        margins += self._values(batch).take(leaves)
        if NO_FOLD in self.held_out:
            return np.bincount(leaves.ravel(), minlength=len(batch.left)).astype(float)
        fit_indices, row_indices = np.divmod(
            flat_indices := np.flatnonzero(block.folds == self.held_out),
            len(block.labels),
        )
        val_margins = margins.take(flat_indices)
        labels = block.labels.take(row_indices)
        losses = (
            np.logaddexp(0, (1 - 2 * labels) * val_margins)
            if self.classify
            else np.square(val_margins - labels)
        )
        return np.bincount(fit_indices, losses, batch.trees).astype(float)

    def loss_curves(
        self, max_rounds: int, patience: int
    ) -> TrainingLoop[list[list[float]]]:
        """Return each fold's validation loss by round, with early stopping on the mean across folds."""
        round_losses = []
        # The tracker is lazy, so it reads each round's losses just after they are appended.
        tracker = track_early_stopping(map(np.mean, round_losses), patience)
        for batch in islice(self._groves(), max_rounds):
            mean_losses = (yield [batch])[0] / self.held_out_rows
            round_losses.append(mean_losses if self.classify else np.sqrt(mean_losses))
            if next(tracker).stopped:
                break
        return np.transpose(round_losses).tolist()

    def fitted_trees(
        self, num_rounds: int, bin_edges: Sequence[np.ndarray]
    ) -> TrainingLoop[list[tuple]]:
        """Train on all rows and return the fitted trees."""
        trees, num_nodes = [], 0
        for batch in islice(self._groves(), num_rounds):
            (leaf_counts,) = yield [batch]
            num_nodes = check_node_limit(num_nodes + len(leaf_counts))
            values = self._values(batch) + (0 if trees else self.first_margins[0])
            trees.append(
                batch.to_tree(
                    0,
                    bin_edges,
                    np.where(leaf_counts > 0, values, 0),
                    batch.summed_upwards(leaf_counts),
                )
            )
        return list(map(tuple, trees))

    def _groves(self) -> Iterator[TreeBatch]:
        rng = np.random.default_rng(self.seed)
        num_features = len(self.bins)
        growth_params = GrowthParams(
            self.point["max_depth"], L2_REGULARIZATION, MIN_LEAF_HESSIAN, MIN_GAIN
        )
        while True:
            columns = np.sort(
                rng.permutation(num_features)[
                    : max(round(self.point["column_share"] * num_features), 1)
                ]
            )
            yield TreeBatch(len(self.held_out), columns, self.bins, growth_params, rng)

    def _values(self, batch: TreeBatch) -> np.ndarray:
        return (
            -self.point["learning_rate"]
            * batch.total.real
            / (batch.total.imag + L2_REGULARIZATION)
        )
