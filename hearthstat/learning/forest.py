"""Random forests, trained and evaluated in small batches of trees.

A parameter map requires ``max_depth``, ``min_leaf`` and ``trees``, and may set ``max_bins``. Splits minimize squared
error, which equals half the Gini impurity for binary labels. Each split considers all n features for regression, or
sqrt(n) for classification. Rows are sampled with a Poisson bootstrap, which needs no coordination between tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched

import numpy as np

from hearthstat.functions.syntax import literal
from hearthstat.learning.binned_rows import (
    BinnedDataset,
    Block,
    TrainingLoop,
    FitSpec,
    quantize_for_exact_sum,
)
from hearthstat.learning.ensemble import TreeModel, Tree, TreeEnsemble, check_node_limit
from hearthstat.learning.grove import TreeBatch, GrowthParams, take_rows
from hearthstat.learning.tuning import (
    NUM_FOLDS,
    MAX_BINS,
    NO_FOLD,
    ParamMap,
    GridSearchResult,
    TrainingSet,
)

TREES_PER_BATCH = 5
# A forest's tree batches are independent, so several can share each pass over the data.
MAX_CONCURRENT_BATCHES = 4
MIN_GAIN = 1e-12
# Probability that a row is sampled at most k times, for k = 0, 1, 2, ...
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
# The same probabilities as inclusive upper bounds on a row's random uint64 value.
POISSON_THRESHOLDS = (POISSON_CDF * 2**53).astype(np.uint64) << 11 | (1 << 11) - 1


def tune_forest(
    train: TrainingSet, points: Sequence[ParamMap], seed: int
) -> GridSearchResult:
    """Cross-validate a parameter grid with one forest per fold and minimum leaf size, without retaining the trees.

    A shallow tree is a truncated deep tree, and a small forest is a prefix of a large one. Validation rows are routed
    through each tree as it grows, with one running sum per depth that is evaluated at each forest size in the grid.
    """
    checkpoint = train.journal("forest", seed=seed, bins=MAX_BINS)
    get_binned = cache(partial(BinnedDataset.of, train))

    def cross_validate(
        dataset: BinnedDataset, param_groups: Sequence[Sequence[ParamMap]]
    ) -> None:
        tasks = (
            (checkpoint.unfinished(group, [fold]), fold)
            for fold in train.folds
            for group in param_groups
        )
        pending = [(group, fold) for group, fold in tasks if group]

        def record_scores(index: int, errors: dict[tuple[int, int], float]) -> None:
            group, fold = pending[index]
            scores = (
                train.fold_score(fold, errors[point["trees"], point["max_depth"]])
                for point in group
            )
            checkpoint.record(
                (point, fold, score) for point, score in zip(group, scores)
            )

        objectives = (
            _BaggingObjective.of(train, dataset, group, fold, seed)
            for group, fold in pending
        )
        dataset.run_all(
            [FitSpec(objective, objective.held_out_errors) for objective in objectives],
            record_scores,
        )

    for max_bins in set(map(_get_max_bins, checkpoint.unfinished(points, train.folds))):
        dataset, matching_points = get_binned(max_bins), [
            point for point in points if _get_max_bins(point) == max_bins
        ]
        leaf_sizes = sorted({point["min_leaf"] for point in matching_points})
        cross_validate(
            dataset,
            [
                [point for point in matching_points if point["min_leaf"] == size]
                for size in leaf_sizes
            ],
        )

    def refit(point: ParamMap) -> TreeModel:
        return fit_forest(train, get_binned(_get_max_bins(point)), point, seed)

    return GridSearchResult(points, checkpoint.scores(points, train.folds), refit)


def fit_forest(
    train: TrainingSet,
    dataset: BinnedDataset,
    point: ParamMap,
    seed: int,
    without_fold: int = NO_FOLD,
) -> TreeModel:
    """Fit a random forest. Internal nodes store the value they would predict as leaves."""
    objective, trees_by_batch, num_nodes = (
        _BaggingObjective.of(train, dataset, [point], without_fold, seed),
        {},
        0,
    )

    def collect_trees(_: int, fitted_batches: dict[int, list[tuple]]) -> None:
        nonlocal num_nodes
        trees_by_batch.update(fitted_batches)
        fully_used_batches = (
            trees
            for batch_id, trees in fitted_batches.items()
            if batch_id < point["trees"] // TREES_PER_BATCH
        )
        num_nodes += sum(
            len(Tree(*arrays).left) for trees in fully_used_batches for arrays in trees
        )
        check_node_limit(num_nodes)

    while batch_ids := objective.missing_stands(
        len(trees_by_batch), sum(map(len, trees_by_batch.values()))
    ):
        training_loops = (
            partial(objective.fitted_trees, chunk, dataset.edges)
            for chunk in batched(batch_ids, MAX_CONCURRENT_BATCHES)
        )
        dataset.run_all(
            [FitSpec(objective, loop) for loop in training_loops], collect_trees
        )
    trees = [
        arrays
        for batch_id in sorted(trees_by_batch)
        for arrays in trees_by_batch[batch_id]
    ][: point["trees"]]
    ensemble, totals = (
        TreeEnsemble(train.names, tuple(Tree(*arrays) for arrays in trees)),
        train.fold_totals,
    )
    check_node_limit(sum(len(tree.left) for tree in ensemble.trees))
    # Clip the mean prediction so that rounding error cannot push it outside the label range.
    link = f"greatest(least(score, {literal(totals.highest.max())}), {literal(totals.lowest.min())})"
    return TreeModel(train.rows.sparkSession, ensemble, link, alike=True)


def _get_max_bins(point: ParamMap) -> int:
    return point.get("max_bins", MAX_BINS)


class _ForestBatch(TreeBatch):
    """A batch of forest trees. ``earlier`` is the previous batch or the number of preceding trees.

    Trees with an empty bootstrap sample do not count towards the forest size.
    """

    earlier: _ForestBatch | int = 0

    @property
    def sizes(self) -> np.ndarray:
        """The cumulative forest size after each tree in this batch."""
        previous_size = (
            self.earlier if isinstance(self.earlier, int) else self.earlier.sizes[-1]
        )
        return previous_size + np.cumsum(self.total.imag[: self.trees] > 0)

    @property
    def means(self) -> np.ndarray:
        """The mean label of the bootstrap samples in each node."""
        return self.total.real / np.maximum(self.total.imag, 1)


@dataclass(frozen=True)
class _BaggingObjective:
    """Objective for one forest that excludes the ``held_out`` fold.

    Block state holds the sum of the trees' predictions, shaped (depths, validation rows).
    """

    growth: GrowthParams
    depths: Sequence[int]
    sizes: Sequence[int]
    classify: bool
    held_out: int
    max_total: float
    bins: np.ndarray
    seed: int
    samples_rows = True
    learns_from_state = False

    @classmethod
    def of(
        cls,
        train: TrainingSet,
        dataset: BinnedDataset,
        param_group: Sequence[ParamMap],
        fold: int,
        seed: int,
    ) -> _BaggingObjective:
        depths, sizes = (
            sorted({point[name] for point in param_group})
            for name in ("max_depth", "trees")
        )
        if min(sizes[0], param_group[0]["min_leaf"]) < 1:
            raise ValueError(
                "a forest needs at least one tree, and a leaf at least one row"
            )
        max_features = (
            math.ceil(math.sqrt(len(train.names))) if train.classify else None
        )
        growth_params = GrowthParams(
            depths[-1], 0.0, param_group[0]["min_leaf"], MIN_GAIN, max_features
        )
        totals = train.fold_totals
        max_total = (
            len(POISSON_CDF)
            * train.size
            * np.abs([totals.lowest, totals.highest]).max()
        )
        return cls(
            growth_params,
            depths,
            sizes,
            train.classify,
            fold,
            max_total,
            dataset.bins,
            seed,
        )

    @property
    def state_size(self) -> int:
        return math.ceil(len(self.depths) / NUM_FOLDS)

    def start(self, block: Block) -> np.ndarray:
        return np.zeros((len(self.depths), np.sum(block.folds == self.held_out)))

    def lesson(self, batch: _ForestBatch) -> tuple:
        return self.held_out, batch.row_seeds.tobytes()

    def sampled(self, block: Block, seeds: np.ndarray) -> np.ndarray:
        return np.array(
            [block.tickets(seed) > POISSON_THRESHOLDS[0] for seed in seeds]
        ) & (block.folds != self.held_out)

    def slopes(
        self,
        block: Block,
        prediction_sums: np.ndarray,
        seeds: np.ndarray,
        trees: int | slice,
        rows: np.ndarray | slice,
    ) -> np.ndarray:
        random_values = block.tickets(seeds[trees], rows)
        thresholds = POISSON_THRESHOLDS[
            POISSON_THRESHOLDS < random_values.max(initial=0)
        ]
        sample_counts = sum(
            (random_values > threshold).view(np.uint8) for threshold in thresholds
        )
        label_stats = np.empty(random_values.shape, complex)
        label_stats.real, label_stats.imag = (
            sample_counts
            * quantize_for_exact_sum(take_rows(block.labels, rows), self.max_total),
            sample_counts,
        )
        return label_stats

    def watched(self, block: Block) -> Block:
        val_indices = np.flatnonzero(block.folds == self.held_out)
        return Block(*(array.take(val_indices, axis=-1) for array in block))

    def absorb(
        self,
        block: Block,
        prediction_sums: np.ndarray,
        batch: _ForestBatch,
        leaves: np.ndarray,
    ) -> np.ndarray:
        """Update the prediction sums and return the summed squared validation error by depth and tree.

        Errors are computed only for trees at which the forest reaches one of the requested ``sizes``.
        """
        val_indices = np.flatnonzero(block.folds == self.held_out)
        values = batch.means[
            np.column_stack([batch.ancestors(depth) for depth in self.depths])
        ]
        batch_sums = np.zeros(prediction_sums.T.shape)
        errors = np.zeros((len(self.depths), batch.trees))
        for tree, size in enumerate(batch.sizes.tolist()):
            batch_sums += values.take(leaves[tree].take(val_indices), axis=0)
            if size in self.sizes:
                predictions = np.add(prediction_sums, batch_sums.T, order="C") / size
                errors[:, tree] = np.square(
                    (predictions > 0.5 if self.classify else predictions)
                    - block.labels[val_indices]
                ).sum(1)
        prediction_sums += batch_sums.T
        return errors.ravel()

    def held_out_errors(self) -> TrainingLoop[dict[tuple[int, int], float]]:
        """Return the summed squared validation error for each (forest size, depth) pair."""
        grid_errors, num_batches, num_trees = {}, 0, 0
        while batches := list(
            map(
                self._stand,
                self.missing_stands(num_batches, num_trees)[:MAX_CONCURRENT_BATCHES],
            )
        ):
            batches[0].earlier = num_trees
            for previous, batch in zip(batches, batches[1:]):
                batch.earlier = previous
            for batch, batch_errors in zip(batches, (yield batches)):
                for size, errors in zip(
                    batch.sizes.tolist(),
                    batch_errors.reshape(len(self.depths), -1).T.tolist(),
                ):
                    if size in self.sizes:
                        grid_errors |= {
                            (size, depth): error
                            for depth, error in zip(self.depths, errors)
                        }
            num_batches = num_batches + len(batches)
            num_trees = int(batches[-1].sizes[-1])
        return grid_errors

    def fitted_trees(
        self, batch_ids: Sequence[int], bin_edges: Sequence[np.ndarray]
    ) -> TrainingLoop[dict[int, list[tuple]]]:
        """Train the given batches and return their trees, with values scaled to sum to the largest forest's mean."""
        batches = list(map(self._stand, batch_ids))
        trees_by_batch = {}
        yield batches
        for batch_id, batch in zip(batch_ids, batches):
            values, sample_counts = batch.means / self.sizes[-1], batch.total.imag
            roots = np.flatnonzero(sample_counts[: batch.trees])
            trees_by_batch[batch_id] = [
                tuple(batch.to_tree(root, bin_edges, values, sample_counts))
                for root in roots
            ]
        return trees_by_batch

    def missing_stands(self, num_batches: int, num_trees: int) -> range:
        """Return the IDs of the fewest additional batches that could complete the largest forest."""
        return range(
            num_batches,
            num_batches + math.ceil((self.sizes[-1] - num_trees) / TREES_PER_BATCH),
        )

    def _stand(self, batch_id: int) -> _ForestBatch:
        rng = np.random.default_rng([self.seed, batch_id])
        return _ForestBatch(
            TREES_PER_BATCH, np.arange(len(self.bins)), self.bins, self.growth, rng
        )
