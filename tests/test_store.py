"""Tests for atomic table writes and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from hearthstat import runtime
from hearthstat.sources import store as store_module
from hearthstat.sources.store import TableStore
from tests.support import to_sorted_tuples


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def failing_rows(spark):
    return spark.range(100).selectExpr("IF(id < 99, id, raise_error('stopped')) AS id")


def test_failed_write_preserves_existing_table(spark, store, failing_rows):
    assert not store.has("numbers")
    store.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        store.replace("numbers", failing_rows)
    assert to_sorted_tuples(store.read("numbers")) == [(0,), (1,)]


def test_table_can_be_replaced_using_its_own_data(spark, store):
    original_df = store.replace("numbers", spark.range(2))
    original_path = store.location("numbers")
    store.replace("numbers", original_df.selectExpr("id + 5 AS id"))
    assert to_sorted_tuples(store.read("numbers")) == [(5,), (6,)] and to_sorted_tuples(
        original_df
    ) == [(0,), (1,)]
    assert store.superseded("numbers") == [original_path]


def test_failed_bundle_publish_preserves_all_existing_tables(
    spark, store, failing_rows
):
    store.publish_bundle("bundle", {"a": spark.range(1), "b": spark.range(0)})
    with pytest.raises(Exception, match="stopped"):
        store.publish_bundle("bundle", {"a": spark.range(9), "b": failing_rows})
    assert {name: df.count() for name, df in store.read_bundle("bundle").items()} == {
        "a": 1,
        "b": 0,
    }


def test_upsert_keeps_latest_rows_per_key(table, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 2)
    batches = [
        [("a", 1, "x"), ("a", 1, "y"), ("b", 5, "x")],
        [("a", 2, "z")],
        [("a", 2, "z")],
        [("b", 4, "late")],
        [],
    ]
    for rows in batches:
        store.upsert(
            "items",
            table("k string, day int, v string", rows),
            ["k"],
            newest_by=["day"],
        )
    assert to_sorted_tuples(store.read("items")) == [("a", 2, "z"), ("b", 5, "x")]


def test_append_is_idempotent_on_batch_replay(spark, store):
    for batch_no in (0, 1, 1, 2):
        store.append("log", spark.range(batch_no, batch_no + 1), batch_no)
    assert to_sorted_tuples(store.read("log")) == [(0,), (1,), (2,)]


def test_partitioned_write_preserves_columns(table, store):
    df = table("county string, n int", [("臺北市", 1), ("007", 2)])
    assert to_sorted_tuples(
        store.replace("report", df, partition_by=["county"])
    ) == to_sorted_tuples(df)
    assert Path(store.location("report"), "county=臺北市").is_dir()


def test_reading_missing_table_raises(store):
    assert store.note("finished") is None
    with pytest.raises(FileNotFoundError, match="absent"):
        store.read("absent")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = runtime.new_scratch_path(spark)
    second_path = runtime.new_scratch_path(spark)
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or ""
    )


def test_cluster_without_shared_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
