"""Tests that sampling, splitting and class balancing give exact sizes and do not depend on partitioning."""

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from hearthstat.operators import sampling
from tests.support import to_pandas, to_sorted_tuples


def test_random_rank_matches_window_row_number(spark, many_partitions):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id % 400) AS g")
    window = Window.partitionBy("g")
    expected = df.withColumns(
        {
            "rank": F.row_number().over(
                window.orderBy(sampling.seeded_hash(["id"], 5))
            ),
            "size": F.count("*").over(window),
        }
    )
    assert to_sorted_tuples(
        sampling.add_random_rank(df, ["g"], ["id"], 5)
    ) == to_sorted_tuples(expected)


def test_large_group_is_ranked_across_multiple_partitions(spark, many_partitions):
    ranked = sampling.add_random_rank(
        spark.range(9000).selectExpr("id", "id div 9000 AS g"), ["g"], ["id"], 5
    )
    assert (
        to_pandas(ranked.select("rank", F.spark_partition_id().alias("task")))
        .task.value_counts()
        .max()
        < 4500
    )


def test_stratified_split_rounds_test_size_up_and_drops_singleton_strata(table):
    sizes = {"a": 1, "b": 2, "c": 5, "d": 6, "e": 15}
    df = table(
        "g string, id string",
        [(g, f"{g}{i}") for g, size in sizes.items() for i in range(size)],
    )
    split = sampling.stratified_split(df, ["g"], ["id"], 0.2)
    assert Counter(row.g for row in split.where("split = 'test'").collect()) == {
        "b": 1,
        "c": 1,
        "d": 2,
        "e": 3,
    }
    assert split.count() == sum(sizes.values()) - 1
    assert to_sorted_tuples(split) == to_sorted_tuples(
        sampling.stratified_split(df.repartition(7), ["g"], ["id"], 0.2)
    )
    assert to_sorted_tuples(split) != to_sorted_tuples(
        sampling.stratified_split(df, ["g"], ["id"], 0.2, seed=1)
    )


def test_sample_has_exact_size_and_is_deterministic(spark):
    df = spark.range(1000)
    sample = to_sorted_tuples(sampling.sample_rows(df, ["id"], 10))
    assert [rank for rank, _ in sample] == list(range(1, 11)) and len(
        {row_id for _, row_id in sample}
    ) == 10
    assert sample == to_sorted_tuples(
        sampling.sample_rows(df.repartition(3), ["id"], 10)
    )
    assert sampling.sample_rows(spark.range(4), ["id"], 10).count() == 4


def test_oversampling_balances_classes_with_uniform_sampling(spark):
    df = spark.range(2020).selectExpr("id", "int(id < 20) AS label")
    balanced = sampling.oversample(df, "label", ["id"])
    copies = to_pandas(balanced).groupby("label").copies
    assert copies.sum().tolist() == [2000, 2000] and copies.size().tolist() == [
        2000,
        20,
    ]
    assert 60 < copies.min()[1] < copies.max()[1] < 140
    assert (
        sampling.repeat_rows(balanced).select("id", "copy").distinct().count() == 4000
    )
    assert to_sorted_tuples(balanced) == to_sorted_tuples(
        sampling.oversample(df.repartition(3), "label", ["id"])
    )


def test_oversampling_is_noop_for_single_or_balanced_classes(spark):
    for label_expr in ("1", "int(id % 2)"):
        balanced = sampling.oversample(
            spark.range(6).selectExpr("id", f"{label_expr} AS label"), "label", ["id"]
        )
        assert to_pandas(balanced).copies.tolist() == [1] * 6


def test_only_training_positives_are_weighted(table):
    df = table("split string, y int", [("train", 0)] * 3 + [("train", 1), ("test", 1)])
    assert to_sorted_tuples(sampling.class_distribution(df, "y")) == [
        ("test", 1, 1, 1, 1.0, 1.0),
        ("train", 0, 3, 4, 0.75, 1.0),
        ("train", 1, 1, 4, 0.25, 3.0),
    ]
