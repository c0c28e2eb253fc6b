"""NumPy operations on Arrow batches, for matrix arithmetic that is a poor fit for SQL expressions."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import hearthstat

# Serialize the required functions with each task, so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(hearthstat)

Summary = TypeVar("Summary")

MERGE_FAN_IN = 32
MAX_MERGE_BYTES = 96 * 2**20
MAX_COLLECTED_BYTES = 2**18
BULK_BATCH_VALUES = 3_000_000


def assemble_features(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a ``features`` array containing the named columns, in order, cast to double."""
    return rows.selectExpr(
        "*", f"array({', '.join(f'double({name})' for name in names)}) AS features"
    )


def apply_scalar_udf(
    func: Callable[[np.ndarray], np.ndarray], features: str = "features"
) -> Column:
    """Apply an Arrow UDF that maps a feature matrix to one scalar per row."""

    @F.arrow_udf("double")
    def model_output(rows: pa.Array) -> pa.Array:
        return pa.array(func(to_numpy(rows)))

    return model_output(features)


def apply_vector_udf(func: Callable[..., np.ndarray], *extra_columns: str) -> Column:
    """Apply an Arrow UDF that maps a feature matrix and any extra columns to one vector per row."""

    @F.arrow_udf("array<double>")
    def model_outputs(*columns: pa.Array) -> pa.Array:
        return _to_list_array(func(*map(to_numpy, columns)))

    return model_outputs("features", *extra_columns)


def apply_vector_udf_in_bulk(func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Like ``apply_vector_udf``, but pass about ``BULK_BATCH_VALUES`` values per call to amortize call overhead."""

    @F.arrow_udf("array<double>")
    def model_outputs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matrices = map(to_numpy, batches)
        for first in matrices:
            buffer = [first]
            while (
                sum(matrix.size for matrix in buffer) < BULK_BATCH_VALUES
                and (next_matrix := next(matrices, None)) is not None
            ):
                buffer.append(next_matrix)
            yield from map(
                _to_list_array,
                np.split(
                    func(np.vstack(buffer)), np.cumsum(list(map(len, buffer)))[:-1]
                ),
            )

    return model_outputs("features")


def _to_list_array(vectors: np.ndarray) -> pa.Array:
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.ListArray.from_arrays(offsets, vectors.ravel())


def aggregate_batches(
    rows: DataFrame,
    summarise: Callable[..., Summary],
    merge: Callable[[Summary, Summary], Summary] = np.add,
    summary_bytes: int = 1,
    expected_rows: int | None = None,
    finish: Callable[[Summary], Any] | None = None,
) -> Any:
    """Summarise each Arrow batch and tree-reduce the summaries. Return None if there are no rows.

    ``summarise`` receives the columns as NumPy arrays, in column order. Summaries are merged within each task
    and then across stages, so each task receives at most about ``MERGE_FAN_IN`` of them, or ``MAX_MERGE_BYTES``
    at ``summary_bytes`` each. The driver collects a single summary, or several if they fit in
    ``MAX_COLLECTED_BYTES``. If ``expected_rows`` is set, a row count mismatch raises ``RuntimeError``. Pass a stored
    or checkpointed DataFrame: otherwise, getting its partition count runs its shuffles an extra time.

    If ``finish`` is set, it is applied to the merged summary in the final task, and only its result is collected.
    """

    def merge_with_counts(
        left: tuple[int, Summary], right: tuple[int, Summary]
    ) -> tuple[int, Summary]:
        return left[0] + right[0], merge(left[1], right[1])

    def merge_and_serialize(
        summaries: Iterable[tuple[int, Summary]], is_final: bool
    ) -> Iterator[pa.RecordBatch]:
        if merged := tree_merge(merge_with_counts, summaries):
            result = (merged[0], finish(merged[1])) if finish and is_final else merged
            yield pa.record_batch({"summary": [pickle.dumps(result)]})

    def summarise_partition(
        batches: Iterable[pa.RecordBatch], is_final: bool
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            (
                (len(batch), summarise(*map(to_numpy, batch.columns)))
                for batch in batches
            ),
            is_final,
        )

    def merge_partition(
        batches: Iterable[pa.RecordBatch], is_final: bool
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            (
                pickle.loads(payload.as_py())
                for batch in batches
                for payload in batch["summary"]
            ),
            is_final,
        )

    num_partitions = rows.rdd.getNumPartitions()
    fan_in = max(min(MERGE_FAN_IN, MAX_MERGE_BYTES // summary_bytes), 2)
    summaries = rows.mapInArrow(
        partial(summarise_partition, is_final=num_partitions == 1), "summary binary"
    )
    while num_partitions > (
        1 if finish else max(min(fan_in, MAX_COLLECTED_BYTES // summary_bytes), 1)
    ):
        num_partitions = -(-num_partitions // fan_in)
        # Merge in partition order so that floating-point rounding does not depend on which task finishes first.
        sorted_summaries = (
            summaries.withColumn("task", F.spark_partition_id())
            .repartition(num_partitions)
            .sortWithinPartitions("task")
        )
        summaries = sorted_summaries.mapInArrow(
            partial(merge_partition, is_final=num_partitions == 1), "summary binary"
        )
    collected = (pickle.loads(row.summary) for row in summaries.collect())
    row_count, summary = tree_merge(merge_with_counts, collected) or (0, None)
    if expected_rows not in (None, row_count):
        raise RuntimeError(
            f"summaries of {row_count} rows arrived, but there are {expected_rows}"
        )
    return summary


def tree_merge(
    merge: Callable[[Summary, Summary], Summary], summaries: Iterable[Summary]
) -> Summary | None:
    """Merge adjacent summaries pairwise in a balanced tree, so that each goes through O(log n) merges."""
    stack = []
    for count, summary in enumerate(summaries, start=1):
        stack.append(summary)
        while len(stack) > count.bit_count():
            stack[-2:] = [merge(*stack[-2:])]
    return (
        reduce(lambda acc, previous: merge(previous, acc), reversed(stack))
        if stack
        else None
    )


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert a non-null Arrow column to a vector, or a column of equal-length lists to a matrix."""
    if pa.types.is_list(values.type):
        return to_numpy(values.flatten()).reshape(len(values), -1)
    if values.null_count:
        raise ValueError("model inputs must not be null")
    return values.to_numpy()
