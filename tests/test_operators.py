"""Tests for aggregate, join, ordering, panel and data quality operators against plain Python results."""

import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthstat.operators import joins, panel, quality
from hearthstat.operators.aggregates import approx_deciles, compute_exact_medians
from hearthstat.operators.joins import LookupTable, salted_join, full_outer_join_all
from tests.support import to_pandas, get_physical_plan, to_sorted_tuples


@pytest.mark.parametrize("sortable_rows", [0, 10**6], ids=["bracketed", "sorted"])
def test_medians_are_exact(table, sortable_rows):
    rng = np.random.default_rng(2)
    groups = {
        "even": rng.integers(-(10**9), 10**9, 3000).tolist(),
        "odd": rng.integers(0, 10**9, 2001).tolist(),
        "two values": [1] * 400 + [10**12] * 400,
        "one value": [7] * 500,
        "pair": [1, 2],
        "single": [5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("unpriced", None)]
    result = compute_exact_medians(
        table("g string, v bigint", rows).repartition(5),
        ["g"],
        "v",
        sortable_rows,
        accuracy=100,
    )
    expected = [
        (g, len(v), statistics.median_low(v), statistics.median_high(v))
        for g, v in groups.items()
    ]
    assert to_sorted_tuples(result) == sorted([*expected, ("unpriced", 0, None, None)])


def test_approx_deciles_are_within_rank_error_bound(table):
    values = np.random.default_rng(3).lognormal(size=20_000)
    df = table("v double", [(value,) for value in values]).repartition(4)
    estimates = to_sorted_tuples(approx_deciles(df, ["v"], accuracy=1000))
    assert [decile for _, decile, _, _ in estimates] == list(range(1, 10))
    for _, decile, count, estimate in estimates:
        assert count == len(values) and estimate in values
        assert np.mean(values <= estimate) == pytest.approx(decile / 10, abs=0.002)
    assert approx_deciles(df.where("false"), ["v"], 1000).isEmpty()


def test_full_outer_join_all_keeps_unmatched_rows(table):
    left = table("k int, a int", [(1, 10), (2, None)])
    right = table("k int, b double", [(2, 0.5), (3, 1.5)])
    assert to_sorted_tuples(full_outer_join_all(["k"], [left, right])) == [
        (1, 10, None),
        (2, None, 0.5),
        (3, None, 1.5),
    ]


@pytest.mark.parametrize(("limit", "broadcast"), [(3, True), (2, False)])
def test_lookup_broadcasts_only_within_row_limit(
    table, settings, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df = table("k int", [(1,), (1,), (9,), (None,)])
    dim_df = table("k int, n int", [(1, 5), (2, 6), (None, 7)])
    joined = LookupTable(dim_df, ["k"]).attach(fact_df)
    assert ("SortMergeJoin" in get_physical_plan(joined)) != broadcast
    assert to_sorted_tuples(joined) == [(None, None), (1, 5), (1, 5), (9, None)]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_distributes_skewed_keys_and_matches_plain_join(
    spark, settings, many_partitions, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )
    dim_df = spark.range(8000).selectExpr("nullif(id % 4000, 0) AS k", "id AS name")
    joined = salted_join(fact_df, dim_df, ["k"], how)
    assert to_sorted_tuples(joined) == to_sorted_tuples(fact_df.join(dim_df, "k", how))
    partition_shares = to_pandas(
        joined.withColumn("task", F.spark_partition_id())
    ).task.value_counts(normalize=True)
    assert partition_shares.max() < 0.22


def test_skew_detection_counts_only_keys_in_hot_buckets(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    original_fullest = joins._fullest
    counted_keys = {}

    def spy_fullest(df, keys, limit):
        counted_keys[keys[0]] = {row[0] for row in df.select(*keys).collect()}
        return original_fullest(df, keys, limit)

    monkeypatch.setattr(joins, "_fullest", spy_fullest)
    fact_df = spark.range(6000).selectExpr(
        "id div 2 AS id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )
    dim_df = spark.range(20).selectExpr("nullif(id % 10, 0) AS k", "id AS name")
    assert to_sorted_tuples(
        salted_join(fact_df, dim_df, ["k"], "left")
    ) == to_sorted_tuples(fact_df.join(dim_df, "k", "left"))
    assert {7, None} <= counted_keys["k"] and len(counted_keys["k"]) < 50
    assert salted_join(fact_df.where("false"), dim_df, ["k"], "left").isEmpty()


def test_ties_and_series_boundaries_are_not_flagged_as_increases(table):
    df = table(
        "area int, year int, rate int",
        [(1, 1, 8), (1, 2, 8), (1, 5, 9), (1, 6, 7), (2, 6, 99)],
    )
    lag_df = panel.compare_with_previous(
        df, ["area"], "year", "rate", "previous", "rose"
    )
    lead_df = panel.compare_with_next(
        df, ["area"], "year", "rate", "following", "will_rise"
    )
    assert [row[3:] for row in to_sorted_tuples(lag_df)] == [
        (None, 0),
        (8, 0),
        (8, 1),
        (9, 0),
        (None, 0),
    ]
    assert [row[3:] for row in to_sorted_tuples(lead_df)] == [
        (8, 0),
        (9, 1),
        (7, 0),
        (None, 0),
        (None, 0),
    ]


def test_forward_fill_stays_within_an_area(table):
    df = table(
        "area int, year int, v int",
        [(1, 1, None), (1, 2, 5), (1, 3, None), (1, 4, 7), (2, 5, None)],
    )
    assert [
        row[2]
        for row in to_sorted_tuples(panel.forward_fill(df, ["area"], "year", ["v"]))
    ] == [None, 5, 5, 7, None]


def test_period_change_is_null_for_missing_period_and_rounds_exactly(table):
    df = table(
        "area int, period int, v double",
        [(1, 1, 1.1), (1, 3, 1.10005), (1, 4, 9.0), (2, 3, 4.0)],
    )
    changes = panel.add_period_change(df, ["area"], "period", "v", steps=2, digits=4)
    assert [row[3] for row in to_sorted_tuples(changes)] == [None, 0.0001, None, None]


def test_null_reports(table):
    df = table(
        "id int, b string, a double", [(1, "", 1.0), (2, None, None), (3, "x", None)]
    )
    assert to_sorted_tuples(quality.filter_rows_with_nulls(df, ["b"])) == [
        (2, None, None)
    ]
    assert to_sorted_tuples(quality.list_null_columns(df, ["id"], ["b", "a"])) == [
        (2, 2, "a,b"),
        (3, 1, "a"),
    ]
    assert to_sorted_tuples(quality.profile_columns(df)) == [
        ("a", "double", 3, 1),
        ("b", "string", 3, 2),
        ("id", "int", 3, 3),
    ]


def test_layout_error_truncates_file_list_and_reports_omitted_count(table):
    violations = table(
        "file_name string",
        [(f"f{i:03}",) for i in range(quality.MAX_REPORTED_FILES + 2)] * 2,
    )
    quality.raise_on_violations(violations.where("false"))
    with pytest.raises(quality.LayoutError, match="f000, f001.* and 2 more"):
        quality.raise_on_violations(violations)
