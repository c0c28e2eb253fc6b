"""Update the latest report figures incrementally from a stream of workbook cells."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.operators.joins import union_all
from hearthstat.operators.report_grid import prune_unused_cells
from hearthstat.plans.reports.layouts import ALL_LAYOUTS
from hearthstat.plans.reports.reissues import (
    check_reissues,
    filter_failed_sheets,
    get_latest_figures,
    tidy_figures,
)
from hearthstat.runtime import checkpoint, run_concurrently
from hearthstat.sources.inputs import DEFAULT_BATCH_BYTES, stream_input
from hearthstat.sources.store import TableStore
from hearthstat.streaming.runner import process_available_batches
from hearthstat.workspace import Workspace

LATEST_TABLE = "latest_report_figures"
ARCHIVE_TABLE = "reissued_figures"
CHECKS_TABLE = "reissue_checks"
CELLS_TABLE = "reissued_cells"
MAX_ID_RANGES = 32
CELLS_PER_TASK = 200_000


def apply_cells(store: TableStore, batch: DataFrame, batch_no: int) -> None:
    """Append a batch of cells, revalidate the affected workbooks on all their cells so far, and update the tables.

    Once the cells are partitioned by workbook, they are written, validated and reshaped without another shuffle.
    """
    with ExitStack() as stack:
        cells_df = new_cells_df = stack.enter_context(_persist_cells_by_workbook(batch))
        affected_ids_df = checkpoint(new_cells_df.select("workbook_id").distinct())
        if store.has(CELLS_TABLE):
            stored_cells_df = (
                store.read(CELLS_TABLE)
                .filter(_build_id_range_filter(affected_ids_df))
                .join(affected_ids_df, "workbook_id", "left_semi")
            )
            cells_df = stack.enter_context(
                _persist_cells_by_workbook(new_cells_df.unionByName(stored_cells_df))
            )

        def append_cells() -> None:
            store.append(
                CELLS_TABLE, new_cells_df.sortWithinPartitions("workbook_id"), batch_no
            )

        def update_figures() -> None:
            figures_df = checkpoint(tidy_figures(cells_df, gathered=True))
            store.upsert(
                ARCHIVE_TABLE,
                _build_archive_rows(affected_ids_df, figures_df),
                ["workbook_id"],
            )
            store.replace(
                LATEST_TABLE,
                get_latest_figures(
                    _get_candidate_figures(store, affected_ids_df, figures_df)
                ),
            )

        def update_checks() -> None:
            store.upsert(CHECKS_TABLE, check_reissues(cells_df), ["workbook_id"])

        run_concurrently(store.spark, [append_cells, update_figures, update_checks])


def stream_report_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Keep ``latest_report_figures`` at each indicator's latest valid issue while workbook cells arrive.

    A workbook may come in pieces and more than once. Its cells are kept in ``reissued_cells``, not in the
    stream's state, and it is judged anew whenever more arrive. If a late piece makes it fail its check, the earlier
    issues that it had displaced come back. Sheets that fail in the end are listed under ``rejected/``.
    """
    store = Workspace(spark, data_dir, output_dir).store
    cells_df = prune_unused_cells(
        stream_input(spark, data_dir, "report_reissues", batch_bytes), ALL_LAYOUTS
    )
    latest_df = process_available_batches(
        cells_df, partial(apply_cells, store), store, LATEST_TABLE
    )
    store.replace(
        f"rejected/{LATEST_TABLE}", filter_failed_sheets(store.read(CHECKS_TABLE))
    )
    return latest_df


@contextmanager
def _persist_cells_by_workbook(cells: DataFrame) -> Iterator[DataFrame]:
    """Deduplicate the cells, partition them by workbook, and persist them for the duration of a ``with`` block.

    They are persisted to executor disk because a checkpoint would lose the partitioning. Skewed workbooks, with
    enough duplicates to fill a task on their own, are deduplicated before the repartition.
    """
    counts_df = checkpoint(cells.groupBy("workbook_id").count())
    total_cells = counts_df.selectExpr("ifnull(sum(count), 0)").first()[0]
    num_partitions = max(
        cells.sparkSession.sparkContext.defaultParallelism,
        total_cells // CELLS_PER_TASK + 1,
    )
    if skewed_ids := [
        row.workbook_id
        for row in counts_df.filter(f"count > {CELLS_PER_TASK}").collect()
    ]:
        is_skewed = F.coalesce(F.col("workbook_id").isin(skewed_ids), F.lit(False))
        cells = cells.filter(is_skewed).distinct().unionByName(cells.filter(~is_skewed))
    partitioned_df = (
        cells.repartition(num_partitions, "workbook_id")
        .distinct()
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # Materialize the cache first: only query plans created afterwards can use its partitioning.
        partitioned_df.count()
        yield partitioned_df
    finally:
        partitioned_df.unpersist()


def _build_archive_rows(affected_ids_df: DataFrame, figures_df: DataFrame) -> DataFrame:
    """Return each affected workbook's figures, or a tombstone row that replaces its old ones if it now has none."""
    keyed_df = figures_df.filter("workbook_id IS NOT NULL")
    tombstones_df = affected_ids_df.join(
        keyed_df.select("workbook_id").distinct(), "workbook_id", "left_anti"
    )
    return union_all([keyed_df, tombstones_df])


def _build_id_range_filter(affected_ids_df: DataFrame) -> str:
    """Build a predicate that covers the affected workbook ids in a few ranges, so scans can skip files and row groups."""
    min_id, max_id = affected_ids_df.selectExpr(
        "min(workbook_id)", "max(workbook_id)"
    ).first()
    if min_id is None:
        return "false"
    binned_df = affected_ids_df.selectExpr(
        "*", f"workbook_id div {(max_id - min_id) // MAX_ID_RANGES + 1} AS part"
    )
    id_ranges = aggregate_by_keys(
        binned_df, ["part"], {"low": "min(workbook_id)", "high": "max(workbook_id)"}
    ).collect()
    return " OR ".join(
        f"workbook_id BETWEEN {id_range.low} AND {id_range.high}"
        for id_range in id_ranges
    )


def _get_candidate_figures(
    store: TableStore, affected_ids_df: DataFrame, figures_df: DataFrame
) -> DataFrame:
    """Return all figures that may now be the latest. The archive is read only if a workbook in the latest table changed."""
    if not store.has(LATEST_TABLE):
        return figures_df
    latest_df = store.read(LATEST_TABLE)
    candidates_df = figures_df.unionByName(
        latest_df.join(affected_ids_df, "workbook_id", "left_anti")
    )
    stale_reports = (
        latest_df.join(affected_ids_df, "workbook_id", "left_semi")
        .select("report", "year")
        .distinct()
        .collect()
    )
    if not stale_reports:
        return candidates_df
    report_filter = " OR ".join(
        f"report = '{row.report}' AND year = {row.year}" for row in stale_reports
    )
    return candidates_df.unionByName(store.read(ARCHIVE_TABLE).filter(report_filter))
