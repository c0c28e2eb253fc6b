"""A two-pass external shuffle of a table into shard files of equal row counts."""

from __future__ import annotations

import math
import random

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthstat.llm.draws import (
    seeded_row_hash,
    to_hashable_columns,
    rehash_duplicates,
    find_duplicate_hashes,
)
from hearthstat.llm.frames import AliasedInput
from hearthstat.llm.staging import StagingArea, compressed_writer
from hearthstat.runtime import new_scratch_path, get_task_count

BUCKET_BYTES = 8 * 2**20
ROW_OVERHEAD_BYTES = 64


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    output_dir: str | None = None,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows in uniformly random order to ``output_dir/shard=<n>``, and return the written data.

    The first pass partitions rows by a seeded hash into buckets of about ``bucket_bytes``. The second shuffles each
    bucket in memory and writes it. The concatenated buckets form one random permutation, which is split into ``shards``
    ranges whose sizes differ by at most one row. Adds ``shard`` and ``slot``, the row's zero-based index in its shard.

    The order depends on the rows and the seed, not on the input partitioning. Nulls are treated as ordinary values,
    and duplicate rows are shuffled independently. Empty input produces no shards. ``output_dir`` must not exist
    yet; it defaults to a new path under the shared directory.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    spark, inputs = df.sparkSession, AliasedInput(df)
    output_dir = output_dir or new_scratch_path(spark)
    column_sizes = [
        F.coalesce(F.octet_length(column), F.lit(0)).cast("bigint")
        for column in to_hashable_columns(inputs.rows)
    ]
    hashed_df = inputs.rows.withColumn("draw", seeded_row_hash(inputs.rows, seed))

    def shuffle_bucket(rows: pa.Table, offset_table: pa.Table) -> pa.Table:
        offset = offset_table["first_position"][0].as_py()
        shuffled = rows.sort_by("draw").take(
            fisher_yates_permutation(len(rows), random.Random(f"{seed}/{offset}"))
        )
        return shuffled.append_column(
            "position", pa.array(range(offset, offset + len(rows)), pa.int64())
        )

    with StagingArea(spark) as staging:
        row_sizes_df = staging.store(
            hashed_df.select(
                "draw", sum(column_sizes, F.lit(ROW_OVERHEAD_BYTES)).alias("bytes")
            )
        )
        total_rows, total_bytes = row_sizes_df.select(
            F.count("*"), F.sum("bytes")
        ).first()
        num_buckets = max(math.ceil((total_bytes or 0) / bucket_bytes), shards)
        bucket = F.pmod("draw", F.lit(num_buckets)).alias("bucket")
        duplicates_df = staging.store(find_duplicate_hashes(row_sizes_df))
        offsets_df = _compute_bucket_offsets(
            rehash_duplicates(row_sizes_df, duplicates_df, staging)
            .groupBy(bucket)
            .count(),
            num_buckets,
        )

        bucketed_df = rehash_duplicates(hashed_df, duplicates_df, staging).select(
            "*", bucket
        )
        sharded_df = (
            bucketed_df.repartition(get_task_count(spark), "bucket")
            .groupBy("bucket")
            .cogroup(offsets_df.groupBy("bucket"))
            .applyInArrow(
                shuffle_bucket,
                StructType(list(bucketed_df.schema)).add("position", "long"),
            )
            .withColumn(
                "shard", F.expr(f"int(position * {shards} div {max(total_rows, 1)})")
            )
        )
        slot = F.expr(f"position - (shard * {total_rows}L + {shards - 1}) div {shards}")
        result = inputs.restore(sharded_df, shard="shard", slot=slot)
        compressed_writer(result.sortWithinPartitions("shard", "slot")).partitionBy(
            "shard"
        ).parquet(output_dir)
    return (
        spark.read.schema(result.schema)
        .parquet(output_dir)
        .to(result.schema.toNullable())
    )


def fisher_yates_permutation(size: int, rng: random.Random) -> list[int]:
    """Return a uniformly random permutation of ``range(size)``."""
    permutation = list(range(size))
    for i in range(size - 1, 0, -1):
        j = rng.randrange(i + 1)
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _compute_bucket_offsets(bucket_sizes: DataFrame, num_buckets: int) -> DataFrame:
    """Return each bucket's global start offset. A two-level prefix sum limits each window to about sqrt(num_buckets) rows."""
    grouped_df = bucket_sizes.withColumn(
        "group", F.expr(f"bucket div {math.isqrt(num_buckets) + 1}")
    )
    group_offset = F.sum("count").over(Window.orderBy("group")) - F.col("count")
    group_offsets_df = (
        grouped_df.groupBy("group")
        .agg(F.sum("count").alias("count"))
        .select("group", group_offset.alias("start"))
    )
    local_offset = F.sum("count").over(
        Window.partitionBy("group").orderBy("bucket")
    ) - F.col("count")
    return grouped_df.join(group_offsets_df, "group").select(
        "bucket", (F.col("start") + local_offset).alias("first_position")
    )
