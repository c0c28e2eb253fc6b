"""Seeded pseudorandom row hashes that are independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from hearthstat.llm.joins import attach
from hearthstat.llm.staging import StagingArea
from hearthstat.operators.sampling import add_random_rank


def to_hashable_columns(df: DataFrame) -> list[Column]:
    """Return every column as string or binary, so it can be hashed and its length measured regardless of type."""
    return [
        (
            F.col(field.name)
            if isinstance(field.dataType, BinaryType)
            else F.col(field.name).cast("string")
        )
        for field in df.schema
    ]


def seeded_row_hash(df: DataFrame, seed: int) -> Column:
    """Return a uniformly distributed bigint hash of the seed and all values in the row."""
    columns = to_hashable_columns(df)
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def find_duplicate_hashes(hashed_df: DataFrame) -> DataFrame:
    """Return each ``draw`` hash that occurs in more than one row, with its ``count``."""
    return hashed_df.groupBy("draw").count().filter("count > 1")


def rehash_duplicates(
    hashed_df: DataFrame, duplicate_hashes_df: DataFrame, staging: StagingArea
) -> DataFrame:
    """Give each duplicate row its own ``draw`` hash, so duplicates are distributed like any other rows.

    ``duplicate_hashes_df`` is the materialized output of ``find_duplicate_hashes``. Duplicates are numbered in
    arbitrary order, but the result is deterministic because the rows are identical.
    """
    if duplicate_hashes_df.isEmpty():
        return hashed_df
    flagged_df = attach(
        hashed_df, duplicate_hashes_df, ["draw"], sizes=duplicate_hashes_df
    )
    duplicates_df = staging.store(
        flagged_df.filter("count IS NOT NULL").withColumn(
            "repeat", F.monotonically_increasing_id()
        )
    )
    rehashed_df = add_random_rank(
        duplicates_df, ["draw"], ["repeat"], seed=0
    ).withColumn("draw", F.xxhash64("draw", "rank"))
    return (
        flagged_df.filter("count IS NULL")
        .select(hashed_df.columns)
        .union(staging.store(rehashed_df.select(hashed_df.columns)))
    )
