"""Tests for staging tables, salted joins and connected components."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from hearthstat.llm import joins
from hearthstat.llm.components import connected_components
from hearthstat.llm.joins import attach, salted_join
from hearthstat.llm.staging import SHUFFLE_CLEANUP_CONF, StagingArea, store
from tests.llm.corpus import smallest_reachable


def test_staging_area_cleans_up_only_its_own_tables_on_error(spark):
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    with pytest.raises(KeyError), StagingArea(spark) as staging:
        staged_df = staging.store(spark.range(5))
        stored_df = store(staged_df)
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        raise KeyError
    assert (
        not staged_file.parent.exists()
        and stored_df.count() == 5
        and spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_conf
    )


def test_salted_join_spreads_identical_hot_key_rows_across_partitions(
    spark, settings, many_partitions
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df = spark.range(0, 30_000, 1, 16).selectExpr("IF(id % 2 = 0, 0, id) AS key")
    joined_df = salted_join(
        fact_df,
        spark.range(20_000).selectExpr("id AS key", "1 AS found"),
        ["key"],
        "left",
    )
    _, row_counts, match_counts = zip(
        *joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("found"))
        .collect()
    )
    assert (sum(row_counts), sum(match_counts)) == (30_000, 25_000) and max(
        row_counts
    ) < 10_000


def test_attach_skips_size_scan_when_files_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(
        joins, "_plain_bytes", lambda df: pytest.fail("the table was measured")
    )
    large_df = store(spark.range(1000).selectExpr("id", "xxhash64(id) AS noise"))
    assert attach(spark.range(990, 1010), large_df, ["id"], "inner").count() == 10


def test_connected_components_on_path_star_and_random_graphs(spark, table, either_join):
    rng = random.Random(9)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (999, 999),
    ]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(150)]
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    with StagingArea(spark) as staging:
        actual = connected_components(
            table("a bigint, b bigint", edges * 2), staging
        ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
