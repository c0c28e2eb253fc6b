"""Deterministic sampling, train/test splits and class balancing.

Randomness comes from hashing each row's ID columns with the seed. Results are therefore independent of
input order and partitioning, and a retried task samples the same rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.operators.ordering import first_rows
from hearthstat.runtime import create_small_df, get_task_count

DEFAULT_SEED = 666
SLICES_PER_TASK = 8
MIN_SLICE_ROWS = 500


def seeded_hash(id_cols: Sequence[str], seed: int) -> Column:
    """Return a uniformly distributed bigint hash that depends only on ``id_cols`` and ``seed``."""
    return F.xxhash64(F.lit(seed), *id_cols)


def sample_rows(
    df: DataFrame, id_cols: Sequence[str], sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``sample_size`` rows without replacement (all rows if fewer), numbered from 1 in ``draw``."""
    sample_df = first_rows(
        df.withColumn("_hash", seeded_hash(id_cols, seed)),
        ["_hash", *id_cols],
        sample_size,
        "draw",
    )
    return sample_df.drop("_hash")


def add_random_rank(
    df: DataFrame, group_keys: Sequence[str], id_cols: Sequence[str], seed: int
) -> DataFrame:
    """Add each row's random 1-based ``rank`` within its group, and the group size as ``group_rows``.

    Skewed groups are split into slices by hash range. Their rows are ranked within each slice and offset by the
    sizes of the preceding slices, so a very large group is ranked in parallel across all tasks. Other groups are
    ranked unsplit in the same window, so ``df`` is shuffled once. Its key columns are scanned up to two more times.
    """
    group_keys = list(group_keys)
    hashed_df = df.withColumn("_hash", seeded_hash(id_cols, seed))
    if (skewed_groups_df := _find_skewed_groups(df, group_keys)) is None:
        sliced_df = hashed_df.selectExpr(
            "*", "0L AS _slice", "0L AS _offset", "bigint(NULL) AS _size"
        )
    else:
        slice_id = F.expr(
            "shiftright((shiftright(_hash, 32) + shiftleft(1L, 31)) * _slices, 32)"
        )
        sliced_df = hashed_df.withColumn("_key", F.struct(group_keys)).join(
            F.broadcast(skewed_groups_df), "_key", "left"
        )
        sliced_df = sliced_df.withColumn("_slice", slice_id)
        sliced_df = sliced_df.join(
            F.broadcast(_compute_slice_offsets(sliced_df)), ["_group", "_slice"], "left"
        )
    slice_window = Window.partitionBy(*group_keys, "_slice").orderBy("_hash", *id_cols)
    slice_size = F.count("*").over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return sliced_df.select(
        *df.columns,
        (F.coalesce("_offset", F.lit(0)) + F.row_number().over(slice_window)).alias(
            "rank"
        ),
        F.coalesce("_size", slice_size).alias("group_rows"),
    )


def _find_skewed_groups(df: DataFrame, group_keys: list[str]) -> DataFrame | None:
    """Return the largest groups (at most one per task) with their slice counts, or None if all groups are small."""
    num_tasks = get_task_count(df.sparkSession)
    group_sizes_df = aggregate_by_keys(df, group_keys, {"_size": "count(*)"}).filter(
        f"_size > {MIN_SLICE_ROWS}"
    )
    keyed_df = group_sizes_df.select(F.struct(group_keys).alias("_key"), "_size")
    largest_groups = (
        keyed_df.orderBy(F.desc("_size"), "_key").limit(num_tasks).toArrow()
    )
    if not (counts := largest_groups["_size"].to_pylist()):
        return None
    rows_per_slice = max(MIN_SLICE_ROWS, sum(counts) / (SLICES_PER_TASK * num_tasks))
    largest_groups = largest_groups.append_column(
        "_slices", pa.array(math.ceil(count / rows_per_slice) for count in counts)
    )
    return df.sparkSession.createDataFrame(
        largest_groups.append_column("_group", pa.array(range(len(counts))))
    )


def _compute_slice_offsets(sliced_df: DataFrame) -> DataFrame:
    """Compute each slice's row offset within its group. Collects at most ``SLICES_PER_TASK + 1`` slices per task."""
    slice_sizes_df = (
        sliced_df.filter("_group IS NOT NULL").groupBy("_group", "_slice").count()
    )
    offsets, running_totals = [], Counter()
    for group_id, slice_id, size in sorted(slice_sizes_df.collect()):
        offsets.append((group_id, slice_id, running_totals[group_id]))
        running_totals[group_id] += size
    return create_small_df(
        sliced_df.sparkSession, offsets, "_group bigint, _slice bigint, _offset bigint"
    )


def stratified_split(
    df: DataFrame,
    group_keys: Sequence[str],
    id_cols: Sequence[str],
    test_fraction: float,
    seed: int = DEFAULT_SEED,
    keep_singletons: bool = False,
) -> DataFrame:
    """Assign exactly ``test_fraction`` of each group, rounded up, to the test ``split`` and the rest to train.

    Also adds ``group_rows`` and ``test_rows``. Single-row groups cannot be split, so they are dropped, or kept
    with a null split if ``keep_singletons`` is set.
    """
    fraction = Fraction(str(test_fraction))
    test_rows_expr = f"(group_rows * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
    split_expr = "CASE WHEN group_rows = 1 THEN NULL WHEN rank <= test_rows THEN 'test' ELSE 'train' END"
    return (
        add_random_rank(df, group_keys, id_cols, seed)
        .filter("true" if keep_singletons else "group_rows > 1")
        .selectExpr("*", f"{test_rows_expr} AS test_rows")
        .selectExpr("* EXCEPT (rank)", f"{split_expr} AS split")
    )


def class_sizes(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(
        df.selectExpr(
            f"count_if({label_col} = 0)", f"count_if({label_col} = 1)"
        ).collect()[0]
    )


def oversample(
    df: DataFrame, label_col: str, id_cols: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Balance two classes by sampling the minority class uniformly with replacement.

    Adds ``copies`` (the row's multiplicity in the balanced set), ``class_rows`` (the size of each class after
    balancing) and the row's random ``rank`` within its class.
    """
    class_counts = class_sizes(df, label_col)
    minority_count, majority_count = sorted(class_counts)
    draws_df = df.sparkSession.range(
        majority_count - minority_count if minority_count else 0
    ).select(
        F.lit(class_counts.index(minority_count)).alias(label_col),
        (F.pmod(seeded_hash(["id"], seed), F.lit(max(minority_count, 1))) + 1).alias(
            "rank"
        ),
    )
    draw_counts_df = aggregate_by_keys(
        draws_df, [label_col, "rank"], {"hits": "count(*)"}
    )
    return (
        add_random_rank(df, [label_col], id_cols, seed)
        .join(draw_counts_df, [label_col, "rank"], "left")
        .selectExpr(
            *df.columns,
            "rank",
            f"{majority_count}L AS class_rows",
            "1 + coalesce(hits, 0) AS copies",
        )
    )


def repeat_rows(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Replicate each row ``copies_col`` times, numbering the copies from 1 in ``copy``."""
    return df.selectExpr("*", f"explode(sequence(1, {copies_col})) AS copy")


def class_distribution(df: DataFrame, label_col: str) -> DataFrame:
    """Return each label's count and share per ``split``, and the class ``weight`` that balances the training set."""
    counts_df = aggregate_by_keys(df, ["split", label_col], {"row_count": "count(*)"})
    return counts_df.selectExpr(
        "*", "sum(row_count) OVER (PARTITION BY split) AS split_rows"
    ).selectExpr(
        "*",
        "row_count / split_rows AS share",
        f"IF(split = 'train' AND {label_col} = 1, (split_rows - row_count) / row_count, 1D) AS weight",
    )
