"""Skew-aware joins between large fact tables and indicator tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.runtime import checkpoint, get_task_count

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 10_000
SALTS_PER_TASK = 8
BUCKETS_PER_TASK = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_all(keys: Sequence[str], dfs: Iterable[DataFrame]) -> DataFrame:
    """Full outer join any number of DataFrames in a single shuffle. ``keys`` must be unique and non-null in each."""
    union_df = union_all(dfs)
    value_aggs = [
        F.expr(f"max({name}) AS {name}")
        for name in union_df.columns
        if name not in keys
    ]
    return union_df.groupBy(*keys).agg(*value_aggs)


class LookupTable:
    """A narrow lookup table for joining to fact tables whose join keys may be heavily skewed.

    Spark cannot tell at planning time that an aggregate of a huge table is tiny, so the table is checkpointed and
    counted. It is broadcast if it has at most ``MAX_BROADCAST_ROWS`` rows; otherwise joins use ``salted_join``.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.table = checkpoint(df)
        self.keys = list(keys)
        self.size = self.table.count()

    def attach(
        self, facts_df: DataFrame, how: str = "left", checkpointed: bool = False
    ) -> DataFrame:
        """Add the lookup columns to ``facts_df`` with a ``left`` or ``inner`` join.

        A salted join scans ``facts_df`` three times, so it is checkpointed first unless already ``checkpointed``.
        """
        if self.size <= MAX_BROADCAST_ROWS:
            return facts_df.join(F.broadcast(self.table), self.keys, how)
        return salted_join(
            facts_df if checkpointed else checkpoint(facts_df),
            self.table,
            self.keys,
            how,
        )


def salted_join(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a left or inner shuffle join, salting hot keys to spread their rows across tasks.

    Only hot keys are salted, each in proportion to its row count, so little of ``lookup_df`` is replicated. The
    number of hot keys is capped at the cluster's task count, since any further key has less than one task's share
    of the rows. ``facts_df`` is scanned three times.
    """
    keys = list(keys)
    num_tasks = get_task_count(facts_df.sparkSession)
    key_expr = f"struct({', '.join(keys)}) AS _key"
    salt_count_expr = (
        f"least(ceil(count / {ROWS_PER_SALT}), {SALTS_PER_TASK * num_tasks}) AS _salts"
    )
    hot_keys_df = F.broadcast(
        _fullest(
            _find_hot_key_candidates(facts_df, keys, num_tasks), keys, num_tasks
        ).selectExpr(key_expr, salt_count_expr)
    )

    def add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        # Joining on a struct is null-safe, so a hot null key is salted too; a left join must retain its rows.
        with_salt_counts_df = (
            rows.selectExpr("*", key_expr)
            .join(hot_keys_df, "_key", "left")
            .fillna({"_salts": 1})
        )
        return with_salt_counts_df.selectExpr(
            "* EXCEPT (_key, _salts)", f"{salt_expr} AS _salt"
        )

    replicated_df = add_salt(lookup_df, "explode(sequence(0, _salts - 1))")
    return (
        add_salt(facts_df, "pmod(xxhash64(*), _salts)")
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_key_candidates(
    facts_df: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Return the keys of rows in the largest hash buckets, which include every key with more than one task's share.

    Counting every key would shuffle almost one record per input row, since each task sees few rows per key.
    """
    bucketed_df = facts_df.selectExpr(
        *keys,
        f"pmod(xxhash64({', '.join(keys)}), {BUCKETS_PER_TASK * num_tasks}) AS _bucket",
    )
    return bucketed_df.join(
        F.broadcast(_fullest(bucketed_df, ["_bucket"], num_tasks)),
        "_bucket",
        "left_semi",
    )


def _fullest(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the keys and ``count`` of the ``limit`` largest groups with more than ``ROWS_PER_SALT`` rows."""
    group_sizes_df = rows.groupBy(*keys).count().filter(f"count > {ROWS_PER_SALT}")
    return group_sizes_df.orderBy(F.desc("count"), *keys).limit(limit)
