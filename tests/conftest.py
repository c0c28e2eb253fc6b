"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory with the sample tables for each scale factor."""

from __future__ import annotations

import os
import shutil
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from hearthstat.learning import binned_rows, tuning
from hearthstat.plans.refresh import refresh_all_tables
from hearthstat.runtime import build_session, create_small_df
from hearthstat.sources.inputs import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    derby_log = tmp_path_factory.mktemp("database") / "derby.log"
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={derby_log}",
        "spark.log.level": "OFF",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def refreshed(
    spark: SparkSession, data_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return an output directory populated by a full refresh from ``data_dir``. Tests must treat it as read-only."""
    refreshed_dir = str(tmp_path_factory.mktemp("refreshed"))
    refresh_all_tables(spark, data_dir, refreshed_dir)
    return refreshed_dir


@pytest.fixture
def output_dir(refreshed: str, tmp_path: Path) -> str:
    """Return a per-test copy of the refreshed output directory."""
    return str(shutil.copytree(refreshed, tmp_path / "output"))


@pytest.fixture
def spread_fits(monkeypatch: pytest.MonkeyPatch) -> Callable[[], None]:
    """Split small training sets across tasks. Call the returned function to force distributed tree training."""
    monkeypatch.setattr(tuning, "MIN_ROWS_PER_TASK", 200)
    monkeypatch.setattr(binned_rows, "GROVES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(binned_rows, "HISTOGRAM_BYTES_PER_TASK", 8000)
    return lambda: monkeypatch.setattr(binned_rows, "MAX_UNDIVIDED_VALUES", 0)


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_df(spark, rows, schema)


@pytest.fixture
def inputs(
    spark: SparkSession, tiny_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that builds an input directory from the smallest sample tables, with per-table row overrides."""

    def build_input_dir(**overrides: list[tuple]) -> str:
        input_dir = tmp_path_factory.mktemp("inputs")
        for name, schema in SCHEMAS.items():
            if name in overrides:
                create_small_df(spark, overrides[name], schema).write.parquet(
                    str(input_dir / f"{name}.parquet")
                )
            else:
                shutil.copyfile(
                    Path(tiny_dir, f"{name}.parquet"), input_dir / f"{name}.parquet"
                )
        return str(input_dir)

    return build_input_dir


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings: Callable[[dict], None]) -> None:
    """Disable AQE partition coalescing so that small shuffles span several partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
