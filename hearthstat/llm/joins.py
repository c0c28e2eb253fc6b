"""Joins between materialized tables and fact tables that may be skewed by a hot key or a heavily duplicated row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.staging import get_stored_bytes
from hearthstat.runtime import get_task_count

MAX_BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 250


def attach(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a materialized table to ``facts``: a broadcast join if it fits ``MAX_BROADCAST_BYTES``, else a salted join.

    If the compressed files already exceed the limit, the table is not scanned to estimate its uncompressed size.
    """
    if (
        get_stored_bytes(table) <= MAX_BROADCAST_BYTES
        and _plain_bytes(table) <= MAX_BROADCAST_BYTES
    ):
        return facts.join(F.broadcast(table), list(keys), how)
    return salted_join(facts, table, keys, how, sizes)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys, spreading each over a number of tasks proportional to its row count.

    ``sizes`` holds the ``count`` of fact rows per key, if known; otherwise ``facts`` is scanned twice. The number of
    hot keys is capped at the cluster's task count, since any further key holds less than one task's share. The salt is
    derived from the source partition id, so duplicate rows are spread too and a retried task assigns the same salts.
    """
    keys, num_tasks = list(keys), get_task_count(facts.sparkSession)
    sizes = facts.groupBy(keys).count() if sizes is None else sizes
    top_keys = (
        sizes.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), *keys)
        .limit(num_tasks)
    )
    num_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(num_tasks)).cast(
        "int"
    )
    hot_keys = F.broadcast(
        top_keys.select(F.struct(*keys).alias("crowded_key"), num_salts.alias("salts"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("crowded_key", F.struct(*keys)).join(
            hot_keys, "crowded_key", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("salt"))

    salt_factor = F.coalesce("salts", F.lit(1))
    replicated = add_salt(table, F.explode(F.sequence(F.lit(0), salt_factor - 1)))
    return (
        add_salt(facts, F.spark_partition_id() % salt_factor)
        .join(replicated, [*keys, "salt"], how)
        .drop("salt")
    )


def _plain_bytes(table: DataFrame) -> int:
    return table.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
