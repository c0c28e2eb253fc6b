"""Materialize intermediate tables in the shared directory to truncate lineage and limit disk usage in long jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hearthstat.runtime import get_dir_size, new_scratch_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_TABLE_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that uses zstd level 1, which is fast and compresses text to under half its size."""
    return rows.write.option("compression", "zstd").option(
        "parquet.compression.codec.zstd.level", 1
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a persistent table, so that a lazily evaluated result can read it later."""
    return _write(rows, new_scratch_path(rows.sparkSession))


def get_stored_bytes(df: DataFrame) -> int:
    """Return the compressed size of a DataFrame returned by ``store`` without scanning it, or 0 for any other DataFrame."""
    return get_dir_size(df.sparkSession, _TABLE_PATHS[df]) if df in _TABLE_PATHS else 0


def write_bucketed(dfs: Sequence[DataFrame], key: str, num_buckets: int) -> DataFrame:
    """Append each DataFrame in turn to a persistent bucketed table that can be grouped by ``key`` without a shuffle.

    Spark stores bucketing metadata only in its catalog, so the table is registered there while it is being written.
    """
    spark = dfs[0].sparkSession
    folder = new_scratch_path(spark)
    table_name = f"hearthstat_{uuid.uuid4().hex}"
    try:
        for df in dfs:
            with _eager_shuffle_cleanup(spark):
                compressed_writer(df).bucketBy(num_buckets, key).saveAsTable(
                    table_name, "parquet", "append", path=folder
                )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class StagingArea:
    """Context manager for temporary tables. On exit, it deletes only the directories it created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to a new directory and return a DataFrame that reads from it."""
        folder = new_scratch_path(self._spark)
        stored_df = _write(rows, folder)
        self._folders[stored_df] = folder
        return stored_df

    def discard(self, *dfs: DataFrame) -> None:
        """Delete staged tables without waiting for the context to exit."""
        for df in dfs:
            path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
                self._folders.pop(df)
            )
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )


def _write(rows: DataFrame, folder: str) -> DataFrame:
    with _eager_shuffle_cleanup(rows.sparkSession):
        compressed_writer(rows).parquet(folder)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _TABLE_PATHS[stored_df] = folder
    return stored_df


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files as soon as it finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
