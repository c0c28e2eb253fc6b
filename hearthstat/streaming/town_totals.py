"""Aggregate a stream of village rows into town totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.plans.towns.panel import COUNTS, RATES, add_village_keys
from hearthstat.sources.inputs import DEFAULT_BATCH_BYTES, stream_input
from hearthstat.streaming.runner import process_available_batches
from hearthstat.workspace import Workspace

TOTALS_TABLE = "town_totals"
TOTALS_KEY = ("year", "town_id")
TOTALS_AGGREGATIONS = {
    "villages": "count(*)",
    **{name: COUNTS[name] for name in ("population", "births_nums", "deaths_nums")},
    "birth_rate": RATES["birth_rate"],
}


def stream_town_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Update each town's yearly totals and birth rate incrementally, even when village data arrives years late.

    The streaming state holds the running sums, and each micro-batch upserts only the towns that changed.
    """
    store = Workspace(spark, data_dir, output_dir).store
    totals_df = aggregate_by_keys(
        add_village_keys(stream_input(spark, data_dir, "demographic", batch_bytes)),
        TOTALS_KEY,
        TOTALS_AGGREGATIONS,
    )
    return process_available_batches(
        totals_df,
        lambda batch_df, _: store.upsert(TOTALS_TABLE, batch_df, TOTALS_KEY),
        store,
        TOTALS_TABLE,
    )
