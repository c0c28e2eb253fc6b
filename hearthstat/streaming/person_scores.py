"""Score a stream of person records."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hearthstat.plans.persons.features import (
    AreaFeatures,
    prepare_cohort_records,
    filter_complete_persons,
)
from hearthstat.plans.persons.scoring import (
    SCORE_COLUMNS,
    load_saved_model,
    score_persons,
)
from hearthstat.runtime import checkpoint, run_concurrently
from hearthstat.sources.inputs import DEFAULT_BATCH_BYTES, stream_input
from hearthstat.streaming.runner import process_available_batches
from hearthstat.workspace import Workspace

SCORES_TABLE = "streamed_person_scores"


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key``, in the micro-batch where the key first appears. Only the keys are kept in state.

    ``dropDuplicates`` alone would send all duplicates of a key to one task, so each Arrow batch is
    deduplicated before the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def stream_person_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Filter, enrich and score incoming person records, and append them to ``streamed_person_scores``.

    The streaming state tracks the cohort members seen so far, so each is scored once no matter how late a
    duplicate arrives. The other tables and the model are loaded once, at the start of the run.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    store = workspace.store
    area_features, model = run_concurrently(
        spark, [lambda: AreaFeatures(workspace), lambda: load_saved_model(workspace)]
    )

    def score_batch(batch_df: DataFrame, batch_no: int) -> None:
        scores_df = score_persons(
            model, filter_complete_persons(area_features.attach(checkpoint(batch_df)))
        )
        store.append(
            SCORES_TABLE, scores_df.selectExpr(*SCORE_COLUMNS).drop("margin"), batch_no
        )

    cohort_df = prepare_cohort_records(
        stream_input(spark, data_dir, "simulation", batch_bytes)
    )
    return process_available_batches(
        deduplicate_stream(cohort_df, "person_sn"), score_batch, store, SCORES_TABLE
    )
