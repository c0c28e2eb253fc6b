"""Skew-aware partitioning that co-locates small groups and leaves large groups distributed across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.operators.joins import LookupTable
from hearthstat.runtime import checkpoint

MAX_LARGE_GROUPS = 20_000
ROWS_PER_SLICE = 8_000


def colocate_small_groups(
    df: DataFrame, keys: Sequence[str], rows_per_partition: int
) -> tuple[DataFrame | None, DataFrame]:
    """Return the small groups, repartitioned so that each is in one partition, and the remaining rows, unshuffled.

    A group is large if it averages more than ``rows_per_partition`` rows per input partition and is among the
    ``MAX_LARGE_GROUPS`` largest. Repartitioned rows get their old and new partition IDs in ``_source`` and ``_slice``.
    Windows and aggregations whose keys include ``_slice`` need no further shuffle. If the small groups total at most
    ``ROWS_PER_SLICE`` rows per input partition, returns ``(None, df)``. ``df`` is scanned several times.
    """
    key_expr = f"struct({', '.join(keys)})"
    num_partitions = df.rdd.getNumPartitions()
    group_sizes_df = checkpoint(df.groupBy(*keys).count())
    large_groups_df = group_sizes_df.filter(
        f"count > {rows_per_partition * num_partitions}"
    ).orderBy(F.desc("count"), *keys)
    large_keys_df = F.broadcast(
        checkpoint(
            large_groups_df.limit(MAX_LARGE_GROUPS).selectExpr(f"{key_expr} AS _key")
        )
    )

    def join_large_keys(left_df: DataFrame, how: str) -> DataFrame:
        # Joining on a struct is null-safe, so a large group with a null key also matches.
        return left_df.join(large_keys_df, F.expr(f"{key_expr} = _key"), how)

    small_sizes_df = join_large_keys(group_sizes_df, "left_anti")
    small_row_count = small_sizes_df.selectExpr("ifnull(sum(count), 0)").first()[0]
    if small_row_count <= num_partitions * ROWS_PER_SLICE:
        return None, df
    return _repartition_groups(
        join_large_keys(df, "left_anti"), keys, small_sizes_df, small_row_count
    ), join_large_keys(df, "left_semi")


def _repartition_groups(
    df: DataFrame, keys: Sequence[str], group_sizes_df: DataFrame, total_rows: int
) -> DataFrame:
    """Distribute whole groups across evenly sized partitions.

    Each value of the first key gets a contiguous range of partitions proportional to its row count, so output
    partitioned by that key has few files per directory. Range partitioning would too, but evaluates the input twice.
    """
    first_key_sizes_df = aggregate_by_keys(
        group_sizes_df, keys[:1], {"_rows": "sum(count)"}
    )
    key_ranges = LookupTable(
        first_key_sizes_df.selectExpr(
            "*", f"sum(_rows) OVER (ORDER BY {keys[0]}) - _rows AS _start"
        ),
        keys[:1],
    )
    num_slices = total_rows // ROWS_PER_SLICE + 1
    position_expr = f"ifnull(_start, 0) + pmod(xxhash64({', '.join(keys)}), ifnull(_rows, {total_rows}))"
    partition_id_exprs = (
        "spark_partition_id() AS _source",
        f"int(({position_expr}) * {num_slices} div {total_rows}) AS _slice",
    )
    return (
        key_ranges.attach(df)
        .selectExpr(*df.columns, *partition_id_exprs)
        .repartitionById(num_slices, "_slice")
    )
