"""Repair chat transcripts so each has an optional system turn followed by complete user/assistant pairs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthstat.llm.frames import AliasedInput, digest, null_to_empty
from hearthstat.llm.role_viterbi import (
    ROW_TYPE_SQL,
    EditCosts,
    Trellis,
    find_min_cost_transitions,
)
from hearthstat.llm.staging import StagingArea, store
from hearthstat.llm.words import limit_arrow_batch_size
from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.operators.columns import derive_columns
from hearthstat.runtime import create_small_df, get_task_count

CHUNK_ROWS = 2048
MAX_FIXUP_PASSES = 3
DEFAULT_COSTS = EditCosts()
FAULT_TYPES = ("blank", "duplicate", "truncated")
# Range partitioning samples the sort keys, so they hold only this many characters of the text, followed by its digest.
SORT_PREFIX_LENGTH = 32
# monotonically_increasing_id() stores the row number within a partition in this many low bits.
ROW_BITS = 33
REPORTS_PER_BATCH = 1000


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = DEFAULT_COSTS,
    chunk_rows: int = CHUNK_ROWS,
    max_fix_ups: int = MAX_FIXUP_PASSES,
) -> DataFrame:
    """Find the minimum-cost edits that make the role initials of each ``conv_id`` match ``(s?(ua)+)?``.

    A row is kept (K), relabelled as user or assistant (R) or deleted (D), and empty turns can be inserted (I). Ties
    go to the lexicographically smallest edit sequence. Every input row is returned, with these columns added:

    - ``position``: global row index, ordered by conv_id and ``turn``.
    - ``fault``: the first match of blank (whitespace only), duplicate (same ``role`` and ``text`` as an earlier row in
      the conversation) and truncated (does not end in ``.!?``), or null. Blank and duplicate rows must be deleted.
    - ``illegal``: whether the role transition from the previous row is invalid.
    - ``edits`` and ``cost``: the row's edit and the insertions before it, plus trailing insertions for a last row.
    - ``repaired``: the turns that replace the row, as ``role`` and ``text`` structs.

    Null turns sort first, and ties on turn are ordered by role and then text. A null role or text is treated as empty.
    Rows with a null conv_id form one conversation. Among identical rows, all but one are duplicates. Empty input gives
    empty output, and input columns with the same name as an output column are overwritten. Each text is held in
    memory in full, but conversations are processed in chunks of ``chunk_rows``.
    """
    spark = turns_df.sparkSession
    inputs = AliasedInput(turns_df)
    trellis = Trellis(costs)
    limit_arrow_batch_size(spark)
    role = null_to_empty(inputs["role"])
    text = null_to_empty(inputs["text"])
    hashed_df = inputs.rows.withColumns(
        {
            "digest": digest(F.concat_ws(":", F.length(role), role, text)),
            "origin": F.spark_partition_id(),
        }
    )
    order = [
        inputs["conv_id"],
        inputs["turn"],
        role,
        F.substring(text, 1, SORT_PREFIX_LENGTH),
        "digest",
        "origin",
    ]
    last_char = F.right(F.rtrim(text, F.lit(" \t\n\v\f\r")), F.lit(1))
    transitions = [
        (move_id, move.edits, move.roles, move.cost)
        for move_id, move in enumerate(trellis.moves)
    ]
    transitions = create_small_df(
        spark, transitions, "move int, edits string, roles array<string>, cost bigint"
    )

    with StagingArea(spark) as staging:
        ordered_df = _add_global_position(hashed_df, order, staging)
        features_df = ordered_df.select(
            "position", "digest", inputs["conv_id"], F.substring(role, 1, 1), last_char
        )
        chunks_df = staging.store(
            _chunks(
                features_df.toDF("position", "digest", "conv_id", "initial", "ending"),
                chunk_rows,
            )
        )
        decisions_df = (
            chunks_df.join(
                find_min_cost_transitions(
                    chunks_df, trellis, max_fix_ups, staging
                ).hint("merge"),
                "chunk",
            )
            .selectExpr(
                "chunk", "posexplode(arrays_zip(fault, illegal, moves)) AS (place, row)"
            )
            .selectExpr(
                f"chunk * {chunk_rows} + place AS position",
                "row.fault",
                "row.illegal",
                "row.moves AS move",
            )
        )
        annotated_df = ordered_df.join(decisions_df.hint("merge"), "position").join(
            F.broadcast(transitions), "move"
        )
        repaired_turns = F.zip_with(
            F.expr("regexp_extract_all(edits, '[IKR]', 0)"),
            "roles",
            lambda edit, expected_role: F.struct(
                F.when(edit == "K", role).otherwise(expected_role).alias("role"),
                F.when(edit == "I", "").otherwise(text).alias("text"),
            ),
        )
        output_cols = {
            name: name for name in ("position", "fault", "illegal", "edits", "cost")
        }
        return store(
            inputs.restore(annotated_df, **output_cols, repaired=repaired_turns)
        )


def summarise_repairs(repaired_df: DataFrame) -> DataFrame:
    """Summarise the faults found and edits applied, with one row per conversation.

    Returns counts of ``gaps`` in the turn numbers, each fault type and ``illegal`` role transitions, plus the total
    ``cost``, the concatenated edits as ``audit``, and ``repaired_sha256`` over the ``role:text`` lines. SHA-256 cannot
    be parallelized, so each conversation streams through a single task, which keeps only its audit string in memory.
    """
    limit_arrow_batch_size(repaired_df.sparkSession)
    agg_exprs = {
        "gaps": "coalesce(try_add(try_subtract(max(turn), min(turn)), 1 - count(DISTINCT turn)), 0)",
        **{fault: f"count_if(fault = '{fault}')" for fault in FAULT_TYPES},
        "illegal": "count_if(illegal)",
        "cost": "sum(cost)",
    }
    lines_expr = r"binary(array_join(transform(repaired, turn -> turn.role || ':' || turn.text), '\n')) AS lines"
    partitioned_df = repaired_df.selectExpr(
        "conv_id", "position", "binary(edits)", lines_expr
    ).repartition("conv_id")
    schema = StructType().add("audited", repaired_df.schema["conv_id"].dataType)
    schema = schema.add("audit", "string").add("repaired_sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        reports = (
            (conv_id, *_build_audit(conv_rows))
            for conv_id, conv_rows in groupby(rows, itemgetter(0))
        )
        for report_batch in batched(reports, REPORTS_PER_BATCH):
            yield pa.record_batch(list(zip(*report_batch)), arrow_schema)

    audit_df = (
        partitioned_df.sortWithinPartitions("position")
        .drop("position")
        .mapInArrow(audit_partition, schema)
    )
    counts_df = aggregate_by_keys(repaired_df, ["conv_id"], agg_exprs)
    return counts_df.join(audit_df.hint("merge"), F.expr("conv_id <=> audited")).drop(
        "audited"
    )


def _build_audit(rows: Iterable[tuple[object, bytes, bytes]]) -> tuple[str, str]:
    audit = bytearray()
    transcript_hash = hashlib.sha256()
    separator = b""
    for _, edits, lines in rows:
        audit += edits
        if lines:
            transcript_hash.update(separator + lines)
            separator = b"\n"
    return audit.decode(), transcript_hash.hexdigest()


def _add_global_position(df: DataFrame, order: list, staging: StagingArea) -> DataFrame:
    """Sort and stage the rows, then add a zero-based global ``position`` using per-partition offsets."""
    sorted_df = df.repartitionByRange(
        get_task_count(df.sparkSession), *order
    ).sortWithinPartitions(*order)
    staged_df = derive_columns(
        staging.store(derive_columns(sorted_df, mark="monotonically_increasing_id()")),
        part=f"mark >> {ROW_BITS}",
    )
    offsets, running_total = [], 0
    for partition_id, row_count in sorted(staged_df.groupBy("part").count().collect()):
        offsets.append((partition_id, running_total - (partition_id << ROW_BITS)))
        running_total += row_count
    offsets_df = create_small_df(df.sparkSession, offsets, "part bigint, shift bigint")
    return derive_columns(
        staged_df.join(F.broadcast(offsets_df), "part"), position="mark + shift"
    )


def _chunks(features_df: DataFrame, chunk_rows: int) -> DataFrame:
    """Group consecutive positions into one row per ``chunk``, with ``kinds``, ``fault`` and ``illegal`` arrays."""
    first_seen_df = aggregate_by_keys(
        features_df, ["conv_id", "digest"], {"position": "min(position)"}
    )
    first_seen_df = first_seen_df.selectExpr("position", "true AS original")
    fault_expr = """CASE WHEN ending = '' THEN 'blank' WHEN original IS NULL THEN 'duplicate'
        WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"""
    # Overlap chunks by one row on each side so lag/lead can detect conversation boundaries.
    chunk_ids_sql = ", ".join(
        f"(position + {offset}) div {chunk_rows}" for offset in (-1, 0, 1)
    )
    df = derive_columns(
        features_df.join(first_seen_df.hint("merge"), "position", "left"),
        fault=fault_expr,
    )
    df = derive_columns(df, chunk=f"explode(array_distinct(array({chunk_ids_sql})))")
    window = Window.partitionBy("chunk").orderBy("position")
    conv_key = F.struct("conv_id")
    df = df.withColumns(
        {
            "opens": ~conv_key.eqNullSafe(F.lag(conv_key).over(window)),
            "closes": ~conv_key.eqNullSafe(F.lead(conv_key).over(window)),
            "pair": F.concat(F.lag("initial").over(window), "initial"),
        }
    ).where(f"position div {chunk_rows} = chunk")
    df = derive_columns(
        df, kinds=ROW_TYPE_SQL, illegal="NOT opens AND pair NOT IN ('su', 'ua', 'au')"
    )
    chunks_df = aggregate_by_keys(
        df,
        ["chunk"],
        {"rows": "sort_array(collect_list(struct(position, kinds, fault, illegal)))"},
    )
    return chunks_df.select("chunk", "rows.kinds", "rows.fault", "rows.illegal")
