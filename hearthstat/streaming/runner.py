"""Run a streaming query until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthstat.sources.store import TableStore

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    store: TableStore,
    table: str,
) -> DataFrame:
    """Process every micro-batch of new or changed rows since the last run, then return the stored ``table``.

    An interrupted batch is replayed on the next run, so ``process_batch`` must be idempotent. State never
    expires, so it is kept off-heap in RocksDB unless the session configures another state store provider.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    configured_provider = store.spark.conf.get(STATE_STORE_PROVIDER_KEY, None)
    store.spark.conf.set(
        STATE_STORE_PROVIDER_KEY, configured_provider or ROCKSDB_PROVIDER
    )
    try:
        query = writer.option(
            "checkpointLocation", f"{store.root}/streams/{table}"
        ).start()
    finally:
        if not configured_provider:
            store.spark.conf.unset(STATE_STORE_PROVIDER_KEY)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.has(table):
        # No input has arrived yet. Process an empty batch to create the table with the right schema.
        process_batch(store.spark.createDataFrame([], stream_df.schema), -1)
    return store.read(table)
