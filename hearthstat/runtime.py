"""Spark session setup, shared scratch directories and helpers for running jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 10
# Set as a Spark local property, so that a job's threads inherit it and other jobs' threads do not.
SCRATCH_PARENT_KEY = "hearthstat.scratchParent"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most jobs share the stages that build the feature tables, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM round trips per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("hearthstat").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not is_local_session(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="hearthstat-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_shared_uri(spark: SparkSession) -> str:
    """Return the fully qualified URI of the shared directory, for tasks that access it directly."""
    return get_qualified_uri(spark, get_shared_dir(spark))


def get_qualified_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of a directory, resolved with the session's Hadoop configuration."""
    path, fs = _resolve_hadoop_path(spark, folder)
    return fs.makeQualified(path).toUri().toString()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    parent_dir = spark.sparkContext.getLocalProperty(
        SCRATCH_PARENT_KEY
    ) or get_shared_dir(spark)
    return f"{parent_dir}/hearthstat-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory path and delete the directory on exit."""
    scratch_dir = new_scratch_path(spark)
    try:
        yield scratch_dir
    finally:
        path, fs = _resolve_hadoop_path(spark, scratch_dir)
        fs.delete(path, True)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created by jobs inside the ``with`` block on exit, even if it raises.

    Lazily evaluated results read those tables, so write or collect them inside the block. Output directories passed
    to a job are not deleted. Blocks may be nested.
    """
    sc = spark.sparkContext
    previous_parent_dir = sc.getLocalProperty(SCRATCH_PARENT_KEY)
    with scratch_space(spark) as scratch_dir:
        sc.setLocalProperty(SCRATCH_PARENT_KEY, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(SCRATCH_PARENT_KEY, previous_parent_dir)


def get_dir_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files in a directory, from file system metadata."""
    path, fs = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so that the result can be reused even after executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a wide stage on this cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scanned or checkpointed table to at least one partition per core before expensive per-row work.

    Large tables already have enough partitions and are not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism, *keys)
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as one row per feature or per parameter combination."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _resolve_hadoop_path(spark: SparkSession, folder: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
