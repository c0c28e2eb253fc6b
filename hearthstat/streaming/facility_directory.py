"""Update the kindergarten directory incrementally from a stream of pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.plans.directory.facilities import (
    extract_facilities,
    parse_pages,
    find_unusable_pages,
)
from hearthstat.runtime import checkpoint, run_concurrently
from hearthstat.sources.inputs import DEFAULT_BATCH_BYTES, stream_input
from hearthstat.streaming.runner import process_available_batches
from hearthstat.workspace import Workspace

CURRENT_DIRECTORY_TABLE = "current_directory"
RECENCY_COLUMNS = ("fetched_at", "page_id")


def get_latest_listings(parsed_df: DataFrame) -> DataFrame:
    """Return the facilities on each URL's most recently fetched usable page, breaking ties by highest page id."""
    facilities_df = extract_facilities(parsed_df, ["url", *RECENCY_COLUMNS])
    latest_pages_df = aggregate_by_keys(
        facilities_df.filter("position = 0"),
        ["url"],
        {"page_id": f"max(({', '.join(RECENCY_COLUMNS)})).page_id"},
    )
    return facilities_df.join(latest_pages_df.select("page_id"), "page_id", "left_semi")


def stream_facility_directory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Upsert the facilities from each URL's latest usable page into ``current_directory``.

    A newer page replaces all facilities for its URL, even if it lists fewer. Late-arriving older pages have
    no effect, and unusable pages are quarantined under ``rejected/``.
    """
    store = Workspace(spark, data_dir, output_dir).store
    pages_df = stream_input(spark, data_dir, "directory_pages", batch_bytes)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        parsed_df = checkpoint(parse_pages(batch_df))
        upserts = [
            lambda: store.upsert(
                CURRENT_DIRECTORY_TABLE,
                get_latest_listings(parsed_df),
                ["url"],
                newest_by=RECENCY_COLUMNS,
            ),
            lambda: store.upsert(
                f"rejected/{CURRENT_DIRECTORY_TABLE}",
                find_unusable_pages(parsed_df),
                ["page_id"],
            ),
        ]
        run_concurrently(spark, upserts)

    return process_available_batches(
        pages_df, upsert_batch, store, CURRENT_DIRECTORY_TABLE
    ).selectExpr(
        "url",
        "position",
        "page_id",
        "name",
        "county",
        "types",
        "address",
        "quota",
        "postal_code",
    )
