"""Binned training data, stored in blocks, and the Spark jobs for histogram-based tree training.

Each level of a tree batch takes one pass: tasks build histograms from their cached blocks, a shuffle aggregates them by
node, and only the best splits are collected. The fits in a hyperparameter search share these passes, so a whole grid
needs only as many as its longest fit. Data that fits in one partition needs no shuffle, so each fit runs all its rounds
in a single task, and the fits run concurrently. Sums are exact, so the trees do not depend on the partitioning.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections import Counter
from collections.abc import (
    Callable,
    Generator,
    Hashable,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, chain, groupby
from operator import attrgetter, itemgetter
from typing import Any, NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hearthstat.learning.batches import MERGE_FAN_IN, to_numpy
from hearthstat.learning.bitmaps import BIN_BITS, BitmapIndex
from hearthstat.learning.bundles import FeatureBundle, find_bundles
from hearthstat.learning.grove import (
    TreeBatch,
    CompressedHistogram,
    Splits,
    TraversalState,
    add_histogram,
    take_rows,
    compress_histograms,
)
from hearthstat.learning.quantiles import compute_bin_edges
from hearthstat.learning.thicket import (
    SplitSelector,
    Frontier,
    RowRouter,
    TreeBatchGroup,
)
from hearthstat.learning.tuning import NUM_FOLDS, TrainingSet
from hearthstat.runtime import (
    checkpoint,
    run_concurrently,
    scratch_space,
    get_task_count,
)
from hearthstat.workers import tune_worker_memory

T = TypeVar("T")

# Maximum number of feature values for single-partition training; about 100 MB including margins.
MAX_UNDIVIDED_VALUES = 4_000_000
# Maximum number of rows cached per core across all fits that share passes; about 160 MB.
# A row counts as one full row when its state holds one value per fold.
SHARED_ROWS_PER_CORE = 2_000_000
# Limits driver memory, since the driver holds the in-progress trees of all fits that share passes.
MAX_CONCURRENT_FITS = 64
# In distributed training, blocks are coalesced to this many rows to amortize the per-tree overhead.
JOINED_BLOCK_ROWS = 2**16
GROVES_PER_CHECKPOINT = 10
HISTOGRAM_BYTES_PER_TASK = 32 * 2**20
CELLS_PER_PORTION = 2**15
# Parent histograms up to this total size are collected with the splits, which saves a Spark job.
MAX_UNSTORED_BYTES = 2**18

# Fit index -> row count, followed by the metric sums for each tree batch.
MetricSums = dict[int, list]
# (fit index, encoded block, block state for that fit, partial metric sums of the latest tree batches). Partitions are
# ordered by fit, and only the first fit's records include the encoded block. Stateless blocks have no fit index.
CachedBlock = tuple[int | None, tuple | None, np.ndarray | None, MetricSums]
# Identifies a group by its first tree batch: (fit index, batch index within that fit).
GroupKey = tuple[int, int]
# Keyed by (group, shard). Holds a row count and compressed histograms, or a parent's shard offset and histogram.
HistogramRecord = tuple[
    tuple[GroupKey, int], tuple[int, int | None, CompressedHistogram]
]
# Per shard: its key, row count and compressed splits, plus the compressed histograms of the regions that were split.
LevelHistograms = list[tuple] | RDD

ALL_ROWS = slice(None)


class Block(NamedTuple):
    """A batch of training rows. ``bins`` has shape (features, rows), and ``draws`` holds a random number per row."""

    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    folds: np.ndarray
    draws: np.ndarray

    def tickets(
        self, seeds: np.ndarray, rows: np.ndarray | slice = ALL_ROWS
    ) -> np.ndarray:
        """Return uniform random 64-bit integers with shape (seeds, rows). Seeds must be odd."""
        return np.multiply.outer(seeds, take_rows(self.draws, rows))

    def lots(self, seeds: np.ndarray) -> np.ndarray:
        """Return uniform random floats in [0, 1) with shape (seeds, rows). Seeds must be odd."""
        return (self.tickets(seeds) >> 11).view(np.int64) * 2.0**-53


class Objective(Protocol):
    """Training objective for trees. Maintains per-block state, such as the rows' margins."""

    @property
    def samples_rows(self) -> bool:
        """Whether the gradients depend on the rows' random draws."""

    @property
    def learns_from_state(self) -> bool:
        """Whether the gradients depend on the state. If not, ``slopes`` may be passed None as the state."""

    @property
    def state_size(self) -> int:
        """Approximate number of state values per row; at least 1."""

    def start(self, block: Block) -> np.ndarray:
        """Return the initial state, before the first tree batch."""

    def lesson(self, grove: TreeBatch) -> Hashable:
        """Return a grouping key for tree batches, comparable across fits on the same rows.

        Keys may be equal only if the batches have the same columns and gradients, and their growth parameters
        differ at most in depth and minimum hessian.
        """

    def sampled(self, block: Block, seeds: np.ndarray) -> np.ndarray:
        """Return the row sampling mask with shape (trees, rows)."""

    def slopes(
        self,
        block: Block,
        state: np.ndarray,
        seeds: np.ndarray,
        trees: int | slice,
        rows: np.ndarray | slice,
    ) -> np.ndarray:
        """Return the gradients of the given rows, assuming they are sampled, for one tree or a slice of trees.

        Values are rounded with ``quantize_for_exact_sum``.
        """

    def watched(self, block: Block) -> Block:
        """Return the subset of the block that ``absorb`` needs."""

    def absorb(
        self, block: Block, state: np.ndarray, grove: TreeBatch, leaves: np.ndarray
    ) -> np.ndarray:
        """Update the state with a completed tree batch, and return the block's partial metric sums."""


# Yields tree batches that can grow concurrently, receives their metric sums over all blocks, and repeats until it
# returns a result.
TrainingLoop = Generator[list[TreeBatch], list[np.ndarray], T]


class FitSpec(NamedTuple):
    """An objective and its training loop factory. The loop's result must contain only arrays and built-in types."""

    objective: Objective
    course: Callable[[], TrainingLoop]


def quantize_for_exact_sum(values: np.ndarray, max_total: float) -> np.ndarray:
    """Round to the smallest power-of-two step at which sums up to ``max_total`` are exact in any order."""
    shift = math.ldexp(1.5, math.frexp(max_total)[1] + 1)
    return values + shift - shift


@dataclass(frozen=True)
class BinnedDataset:
    """Checkpointed training blocks, with per-feature bin ``edges`` and, if distributed, feature ``bundles``."""

    blocks: DataFrame
    edges: Sequence[np.ndarray]
    size: int
    undivided: bool
    bundles: Sequence[FeatureBundle]

    @classmethod
    def of(cls, train: TrainingSet, max_bins: int) -> BinnedDataset:
        """Bin each feature by weighted quantiles, or by distinct value if it has at most ``max_bins`` of them."""
        if not 2 <= max_bins <= 1 << BIN_BITS:
            raise ValueError(f"max_bins must lie between 2 and {1 << BIN_BITS}")
        edges = compute_bin_edges(train, max_bins)
        single_partition = train.size * len(train.names) <= MAX_UNDIVIDED_VALUES

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features, labels, weights, folds, draws = map(to_numpy, batch.columns)
                bins = [
                    np.searchsorted(feature_edges, values, "right")
                    for feature_edges, values in zip(edges, features.T)
                ]
                bins = np.array(bins, np.min_scalar_type(max_bins - 1))
                block = (
                    bins,
                    labels,
                    weights,
                    folds.astype(np.int8),
                    draws.view(np.uint64),
                )
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        rows = train.rows.select(
            "features",
            "label",
            "weight",
            "fold",
            F.xxhash64(F.monotonically_increasing_id()),
        )
        rows = rows.coalesce(1) if single_partition else rows
        blocks = checkpoint(rows.mapInArrow(build_blocks, "block binary"))
        bundles = (
            []
            if single_partition
            else find_bundles(blocks.rdd.map(lambda row: pickle.loads(row.block)[0]))
        )
        return cls(blocks, edges, train.size, single_partition, bundles)

    @property
    def bins(self) -> np.ndarray:
        """Number of bins per feature."""
        return np.array([len(feature_edges) + 1 for feature_edges in self.edges])

    def run(self, fit: FitSpec) -> Any:
        """Run a single fit on this dataset and return its result."""
        results = []
        self.run_all([fit], lambda _, result: results.append(result))
        return results[0]

    def run_all(
        self, fits: Sequence[FitSpec], on_complete: Callable[[int, Any], None]
    ) -> None:
        """Run fits concurrently, starting them in order, and call ``on_complete(index, result)`` as each finishes."""
        spark = self.blocks.sparkSession
        if self.undivided:
            tasks = [
                partial(self._run_in_task, index, fit, on_complete)
                for index, fit in enumerate(fits)
            ]
            run_concurrently(spark, tasks, get_task_count(spark))
            return
        state_budget = (
            SHARED_ROWS_PER_CORE
            * NUM_FOLDS
            * spark.sparkContext.defaultParallelism
            // self.size
        )
        concurrency = max(
            min(
                state_budget
                // max((fit.objective.state_size for fit in fits), default=1),
                MAX_CONCURRENT_FITS,
            ),
            1,
        )
        for concurrent_fits in map(dict, batched(enumerate(fits), concurrency)):
            with _DistributedGrower(
                self, {index: fit.objective for index, fit in concurrent_fits.items()}
            ) as grower:
                for index, result in _run_fits(concurrent_fits, grower.grow):
                    on_complete(index, result)

    def _run_in_task(
        self, index: int, fit: FitSpec, on_complete: Callable[[int, Any], None]
    ) -> None:
        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                Block(*pickle.loads(payload.as_buffer()))
                for batch in batches
                for payload in batch["block"]
            )
            grow = partial(
                grow_in_memory,
                fit.objective,
                [(block, fit.objective.start(block)) for block in blocks],
            )
            for _, result in _run_fits(
                {index: fit}, lambda groves: {index: list(map(grow, groves[index]))}
            ):
                yield pa.record_batch({"result": [pickle.dumps(result)]})

        (row,) = self.blocks.mapInArrow(fit_partition, "result binary").collect()
        on_complete(index, pickle.loads(row.result))


def grow_in_memory(
    objective: Objective, blocks: Sequence[tuple[Block, np.ndarray]], grove: TreeBatch
) -> np.ndarray:
    """Grow a tree batch on in-memory (block, state) pairs, update the states, and return the metric sums."""
    traversals = []
    parent_histograms = None
    seeds = grove.row_seeds
    for block, state in blocks:
        gradients = objective.slopes(block, state, seeds, ALL_ROWS, ALL_ROWS)
        traversals.append(
            TraversalState(block.bins, gradients, objective.sampled(block, seeds))
        )
    while grove.growing:
        cumulative = grove.cumulate(grove.histograms(traversals))
        if parent_histograms is not None:
            cumulative = np.concatenate(
                [
                    cumulative,
                    np.subtract(parent_histograms, cumulative, out=parent_histograms),
                ]
            )
        parent_histograms = cumulative[
            grove.split(grove.best_splits(cumulative, np.arange(len(cumulative))))
        ]
        for traversal in traversals:
            traversal.descend(grove)
    return sum(
        objective.absorb(block, state, grove, traversal.nodes)
        for (block, state), traversal in zip(blocks, traversals)
    )


def _run_fits(
    fits: Mapping[int, FitSpec],
    grow: Callable[[dict[int, list[TreeBatch]]], dict[int, list[np.ndarray]]],
) -> Iterator[tuple[int, Any]]:
    """Advance all training loops in lockstep, growing their tree batches together, and yield each result when ready."""
    training_loops = {index: fit.course() for index, fit in fits.items()}
    metrics_by_fit = dict.fromkeys(fits)
    while metrics_by_fit:
        tree_batches = {}
        for index, metric_sums in metrics_by_fit.items():
            try:
                tree_batches[index] = training_loops[index].send(metric_sums)
            except StopIteration as stop:
                yield index, stop.value
        metrics_by_fit = grow(tree_batches) if tree_batches else {}


class _DistributedGrower:
    """Grows the tree batches of several fits on blocks distributed across the cluster.

    Blocks are cached on top of a checkpoint, along with their state for each active fit. If no fit's gradients depend
    on its state, the per-level passes read a second, much smaller stateless cache. Each task builds histograms for one
    group at a time and streams the states in that order. The passes use RDDs because there are thousands of them, and
    Spark would otherwise build and retain a query plan for each.
    """

    def __init__(self, rows: BinnedDataset, objectives: Mapping[int, Objective]):
        self._size = rows.size
        self._objectives = objectives
        self._groves = 0
        self._spark = rows.blocks.sparkSession
        self._bundles = rows.bundles
        with_draws = any(objective.samples_rows for objective in objectives.values())
        stateless_blocks = rows.blocks.rdd.mapPartitions(
            partial(_load_blocks, rows.bundles, with_draws)
        )
        needs_states = any(
            objective.learns_from_state for objective in objectives.values()
        )
        self._bare = (
            None
            if needs_states
            else stateless_blocks.persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._blocks = stateless_blocks.mapPartitions(
            partial(_init_block_states, objectives)
        )

    def __enter__(self) -> _DistributedGrower:
        self._cached = self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_: object) -> None:
        self._cached.unpersist()
        if self._bare:
            self._bare.unpersist()

    def grow(
        self, groves: Mapping[int, Sequence[TreeBatch]]
    ) -> dict[int, list[np.ndarray]]:
        batches_by_key = {}
        for fit_index, tree_batches in groves.items():
            for batch_index, tree_batch in enumerate(tree_batches):
                batches_by_key.setdefault(
                    self._objectives[fit_index].lesson(tree_batch), {}
                )[fit_index, batch_index] = tree_batch
        groups = {
            min(members): TreeBatchGroup(list(members.values()), self._bundles)
            for members in batches_by_key.values()
        }
        with scratch_space(self._spark) as scratch_dir:
            level, depth = [], 0
            while groups := {
                key: group for key, group in groups.items() if group.groves
            }:
                level, depth = (
                    self._split_level(groups, level, f"{scratch_dir}/{depth}"),
                    depth + 1,
                )
        self._groves += max(map(len, groves.values()))
        previous_rdd = self._cached
        updated_rdd = self._blocks.mapPartitions(
            partial(_update_block_states, self._objectives, groves)
        )
        self._cached = updated_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        # In Python, a mapped RDD references all its ancestors and their tree batches, even after a checkpoint.
        # A union drops those references.
        self._blocks = updated_rdd.context.union([updated_rdd])
        if self._groves >= GROVES_PER_CHECKPOINT:
            updated_rdd.checkpoint()
            self._groves = 0
        try:
            metric_sums = updated_rdd.map(itemgetter(3))
            has_few_partitions = metric_sums.getNumPartitions() <= MERGE_FAN_IN
            metrics_by_fit = (
                metric_sums.reduce(_merge_metric_sums)
                if has_few_partitions
                else metric_sums.treeReduce(_merge_metric_sums)
            )
        finally:
            previous_rdd.unpersist()
        self._require_all_rows(metrics_by_fit[fit_index][0] for fit_index in groves)
        return {fit_index: metrics_by_fit[fit_index][1:] for fit_index in groves}

    def _split_level(
        self,
        groups: Mapping[GroupKey, TreeBatchGroup],
        above: LevelHistograms,
        path: str,
    ) -> LevelHistograms:
        """Split the open nodes, given the parent level's histograms in ``above``.

        The new level is written to ``path``, unless the histograms the next level needs are small enough to collect.
        """
        frontiers = {key: group.frontier for key, group in groups.items()}
        histograms = (self._bare or self._blocks).mapPartitions(
            partial(_build_partition_histograms, self._objectives, frontiers)
        )
        if isinstance(above, RDD):
            parent_regions = {
                key: _get_parent_regions(frontier)
                for key, frontier in frontiers.items()
            }
            histograms = histograms.union(
                above.mapPartitions(partial(_route_parent_histograms, parent_regions))
            )
            above = []
        shard_keys = [
            (key, start)
            for key, frontier in frontiers.items()
            for start in _shard_starts(frontier)
        ]
        # The per-task limit applies to the aggregated histograms and, while cores are idle, also to the shuffle read.
        min_tasks = (
            _estimate_histogram_bytes(frontiers.values()) / HISTOGRAM_BYTES_PER_TASK
        )
        num_tasks = math.ceil(
            max(
                min_tasks,
                min(
                    min_tasks * self._blocks.getNumPartitions(),
                    histograms.context.defaultParallelism,
                ),
            )
        )
        shuffled = histograms.partitionBy(
            num_tasks,
            {shard_key: index for index, shard_key in enumerate(shard_keys)}.get,
        )
        level = shuffled.mapPartitions(partial(_find_best_splits, frontiers, above))
        if (
            2
            * _estimate_histogram_bytes(
                filter(attrgetter("goes_deeper"), frontiers.values())
            )
            <= MAX_UNSTORED_BYTES
        ):
            level = level.collect()
            splits_by_shard = dict(map(itemgetter(0), level))
        else:
            level.saveAsPickleFile(path, batchSize=1)
            level = histograms.context.pickleFile(path, 1)
            splits_by_shard = dict(level.keys().collect())
        shuffled.cleanShuffleDependencies()
        if len(splits_by_shard) != len(shard_keys):
            raise RuntimeError("the splits of some nodes did not arrive")
        self._require_all_rows(row_count for row_count, _ in splits_by_shard.values())
        for key, frontier in frontiers.items():
            starts, tree_batches = _shard_starts(frontier), groups[key].groves
            nodes = zip(*(frontier.nodes(start, starts.step) for start in starts))
            best_splits = zip(
                *(
                    pickle.loads(zlib.decompress(splits_by_shard[key, start][1]))
                    for start in starts
                )
            )
            groups[key].split(
                list(map(_assemble_splits, tree_batches, nodes, best_splits))
            )
        return level

    def _require_all_rows(self, counts: Iterable[int]) -> None:
        if set(counts) != {self._size}:
            raise RuntimeError("the sums of some rows did not arrive")


def _assemble_splits(
    grove: TreeBatch, nodes: Iterable[tuple], portions: Iterable[tuple]
) -> Splits:
    """Combine the per-shard splits of a tree batch's open nodes. Shards omit gains, and send totals only for roots."""
    order = np.concatenate([node_indices for node_indices, _ in nodes]).argsort()
    total, *split_fields = map(np.concatenate, zip(*portions))
    return grove.splits_at(
        grove.total[grove.open] if grove.depth else total[order],
        *(field[order] for field in split_fields),
    )


def _estimate_histogram_bytes(frontiers: Iterable[Frontier]) -> int:
    return (
        sum(len(frontier.counted) * frontier.cells for frontier in frontiers)
        * np.dtype(complex).itemsize
    )


def _shard_starts(frontier: Frontier) -> range:
    """Return the first slot of each shard: a range of counted regions whose histograms are shuffled together."""
    return range(0, len(frontier.counted), max(CELLS_PER_PORTION // frontier.cells, 1))


def _get_parent_regions(frontier: Frontier) -> tuple[np.ndarray, int]:
    """Return the parent region of each slot and the number of slots per shard."""
    return frontier.levels[-1].region, _shard_starts(frontier).step


def _load_blocks(
    bundles: Sequence[FeatureBundle], with_draws: bool, rows: Iterable[Row]
) -> Iterator[CachedBlock]:
    for block in _coalesce_blocks(Block(*pickle.loads(row.block)) for row in rows):
        bins = np.vstack(
            [block.bins, *(bundle.codes(block.bins) for bundle in bundles)]
        )
        encoded_block = (
            bins,
            _dictionary_encode(block.labels),
            _dictionary_encode(block.weights),
            block.folds,
            block.draws if with_draws else None,
        )
        yield None, encoded_block, None, {}


def _init_block_states(
    objectives: Mapping[int, Objective], bare: Iterable[CachedBlock]
) -> Iterator[CachedBlock]:
    bare = list(bare) if len(objectives) > 1 else bare
    for fit_index in sorted(objectives):
        for _, encoded_block, _, _ in bare:
            yield fit_index, (
                encoded_block if fit_index == min(objectives) else None
            ), objectives[fit_index].start(_decode_block(encoded_block)), {}


def _coalesce_blocks(blocks: Iterator[Block]) -> Iterator[Block]:
    for first in blocks:
        buffer = [first]
        while sum(len(block.labels) for block in buffer) < JOINED_BLOCK_ROWS and (
            next_block := next(blocks, None)
        ):
            buffer.append(next_block)
        yield Block(*(np.concatenate(arrays, axis=-1) for arrays in zip(*buffer)))


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """Return (dictionary, indices) for low-cardinality values, since every pass reads them; else (values, None)."""
    dictionary, indices = np.unique(values, return_inverse=True)
    return (
        (dictionary, indices.astype(np.uint8))
        if len(dictionary) <= 2**8
        else (values, None)
    )


def _decode_block(encoded_block: tuple) -> Block:
    bins, *encoded_columns, folds, draws = encoded_block
    return Block(
        bins,
        *(
            values if indices is None else values.take(indices)
            for values, indices in encoded_columns
        ),
        folds,
        draws,
    )


class _TaskBlock:
    """A cached block decoded within a task, with a bitmap index shared across fits."""

    def __init__(self, encoded_block: tuple):
        self.parts = encoded_block
        self.block = _decode_block(encoded_block)
        self.bitmaps = BitmapIndex(encoded_block[0])


def _iter_block_states(
    partition: Iterable[CachedBlock], num_fits: int
) -> Iterator[tuple[int | None, _TaskBlock, np.ndarray | None]]:
    """Yield (fit index, block, state) for each record. Decoded blocks are retained only if there are multiple fits."""
    decoded_blocks = []
    for fit_index, records in groupby(partition, itemgetter(0)):
        for block_index, (_, encoded_block, state, _) in enumerate(records):
            task_block = (
                _TaskBlock(encoded_block)
                if encoded_block
                else decoded_blocks[block_index]
            )
            if encoded_block and num_fits > 1:
                decoded_blocks.append(task_block)
            yield fit_index, task_block, state


def _update_block_states(
    objectives: Mapping[int, Objective],
    groves: Mapping[int, Sequence[TreeBatch]],
    partition: Iterable[CachedBlock],
) -> Iterator[CachedBlock]:
    tune_worker_memory()
    for fit_index, task_block, state in _iter_block_states(partition, len(objectives)):
        if fit_index not in groves:
            continue
        eval_block = objectives[fit_index].watched(task_block.block)
        if eval_block.bins is not task_block.bitmaps.bins and not np.array_equal(
            eval_block.bins, task_block.bitmaps.bins
        ):
            task_block.bitmaps = BitmapIndex(eval_block.bins)
        metric_sums = [
            objectives[fit_index].absorb(
                eval_block, state, tree_batch, tree_batch.leaves(task_block.bitmaps)
            )
            for tree_batch in groves[fit_index]
        ]
        yield fit_index, (
            task_block.parts if fit_index == min(groves) else None
        ), state, {fit_index: [len(task_block.block.labels), *metric_sums]}


def _merge_metric_sums(one: MetricSums, other: MetricSums) -> MetricSums:
    return (
        one
        | other
        | {
            fit_index: list(map(np.add, one[fit_index], other[fit_index]))
            for fit_index in one.keys() & other.keys()
        }
    )


def _build_partition_histograms(
    objectives: Mapping[int, Objective],
    frontiers: Mapping[GroupKey, Frontier],
    partition: Iterable[CachedBlock],
) -> Iterator[HistogramRecord]:
    """Build one partition's histograms for all counted regions."""
    tune_worker_memory()
    for fit_index, block_states in groupby(
        _iter_block_states(partition, len(objectives)), itemgetter(0)
    ):
        keys = [key for key in frontiers if fit_index in (key[0], None)]
        block_states = list(block_states) if len(keys) > 1 else block_states
        for key in keys:
            yield from _build_group_histograms(
                objectives[key[0]], key, frontiers[key], block_states
            )


def _build_group_histograms(
    objective: Objective,
    key: GroupKey,
    frontier: Frontier,
    block_states: Iterable[tuple],
) -> Iterator[HistogramRecord]:
    """Build the histograms for one tree batch group, computing gradients only for rows in its counted regions."""
    router = RowRouter(frontier)
    seeds = frontier.row_seeds
    row_count = 0
    histograms = np.zeros((len(frontier.counted), frontier.cells), complex)
    starts = _shard_starts(frontier)
    for _, task_block, state in block_states:
        block = task_block.block
        row_count += len(block.labels)
        for tree, sample_mask in enumerate(objective.sampled(block, seeds)):
            rows, slots = router.counted_rows(task_block.bitmaps, tree, sample_mask)
            gradients = objective.slopes(block, state, seeds, tree, rows)
            frontier.layout.counter.count(
                histograms.ravel(), block.bins, rows, slots, gradients
            )
    for start in starts:
        (compressed,) = compress_histograms(
            histograms[start : start + starts.step].reshape(1, -1)
        )
        yield (key, start), (row_count, None, compressed)


def _route_parent_histograms(
    below: Mapping[GroupKey, tuple[np.ndarray, int]], above: Iterable[tuple]
) -> Iterator[HistogramRecord]:
    """Key each histogram retained from the parent level by the shards that contain its child regions."""
    for ((key, _), _), histograms_by_region in above:
        if key in below:
            regions, shard_size = below[key]
            slots = np.flatnonzero(np.isin(regions, list(histograms_by_region)))
            for slot, region in zip(slots.tolist(), regions[slots].tolist()):
                yield (key, slot - slot % shard_size), (
                    0,
                    slot % shard_size,
                    histograms_by_region[region],
                )


def _find_best_splits(
    frontiers: Mapping[GroupKey, Frontier],
    above: Iterable[tuple],
    arrived: Iterable[HistogramRecord],
) -> Iterator[tuple]:
    """Yield the best splits for the open nodes in this task's shards, with the histograms their children need."""
    tune_worker_memory()
    histograms_by_shard, row_counts = {}, Counter()
    parent_regions = {
        key: _get_parent_regions(frontier)
        for key, frontier in frontiers.items()
        if frontier.levels
    }
    # This generator must be consumed last, once the shards assigned to this task are known.
    parent_records = (
        record
        for record in _route_parent_histograms(parent_regions, above)
        if record[0] in histograms_by_shard
    )
    for (key, start), (row_count, offset, compressed) in chain(arrived, parent_records):
        if (key, start) not in histograms_by_shard:
            num_slots = min(
                _shard_starts(frontiers[key]).step, len(frontiers[key].counted) - start
            )
            histograms_by_shard[key, start] = np.zeros(
                (2, num_slots, frontiers[key].cells), complex
            )
        shard_histograms = histograms_by_shard[key, start]
        add_histogram(
            (
                shard_histograms[0].ravel()
                if offset is None
                else shard_histograms[1, offset]
            ),
            *compressed,
        )
        row_counts[key, start] += row_count
    get_selector = lru_cache(1)(lambda key: SplitSelector(frontiers[key]))
    for (key, start), (child_histograms, parent_histograms) in sorted(
        histograms_by_shard.items(), key=itemgetter(0)
    ):
        frontier, histograms, splits = frontiers[key], child_histograms, []
        regions = frontier.counted[start : start + len(child_histograms)]
        if frontier.levels:
            histograms = np.vstack(
                [child_histograms, parent_histograms - child_histograms]
            )
            regions = np.append(regions, regions ^ 1)
        nodes = list(frontier.nodes(start, len(child_histograms)))
        retain_mask = np.zeros(len(regions), bool)
        for (_, offsets), (total, cell, left_total, gain) in zip(
            nodes, get_selector(key).best_splits(histograms, nodes)
        ):
            retain_mask[offsets[gain > 0]] = frontier.goes_deeper
            splits.append(
                (
                    total[:0] if frontier.levels else total,
                    cell.astype(np.int32),
                    left_total,
                )
            )
        histograms_by_region = dict(
            zip(
                regions[retain_mask].tolist(),
                compress_histograms(histograms[retain_mask]),
            )
        )
        # Tree batches in a group mostly choose the same splits, so together they compress to about the size of one.
        yield (
            (key, start),
            (row_counts[key, start], zlib.compress(pickle.dumps(splits), 1)),
        ), histograms_by_region
