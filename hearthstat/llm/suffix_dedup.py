"""Exact substring deduplication: remove long substrings that occur earlier in the corpus, found by suffix sorting.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* (minimizer) is the substring of about half its length
with the smallest hash, so equal windows have the same anchor at the same offset. Consecutive windows that share an
anchor form a *segment*. Partitioning segments by anchor yields collections that can be suffix-sorted independently
without missing a duplicate. Hashes are used only for partitioning; window equality is determined from longest common
prefixes (LCP).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.llm.collection_bwt import build_collection_bwt
from hearthstat.llm.frames import (
    AliasedInput,
    digest,
    deduplicate_texts,
    id_sort_key,
    filter_unique_keys,
    null_to_empty,
)
from hearthstat.llm.joins import attach
from hearthstat.llm.staging import StagingArea, store
from hearthstat.llm.words import (
    GOLDEN_GAMMA,
    split_bytes,
    sliding_uint64,
    flatten_bytes,
    limit_arrow_batch_size,
)
from hearthstat.operators.columns import derive_columns
from hearthstat.runtime import get_shared_uri, get_task_count

SEGMENTS_PER_COLLECTION = 20_000
MIN_BYTES_RANGE = range(16, 1001)
POSITION_BITS = 20
WINDOWS_PER_BATCH = 1 << 17
# Sort key for a segment's position in the corpus, most significant column first.
POSITION_COLUMNS = ("doc", "version", "text_id", "start")


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    segments_per_collection: int = SEGMENTS_PER_COLLECTION,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that also starts at an earlier position.

    Earlier means a smaller doc_id, or a smaller offset in the same document. Matches may overlap, never span document
    boundaries, and are all evaluated against the original input. Adds ``n_bytes``, the maximal ``removed_spans``
    (start, end) and ``kept_bytes``. ``text`` is replaced by the kept bytes, minus any partial characters left by a removal.

    A null text stays null and has zero bytes. Null IDs sort last. Rows with the same doc_id and text count as one document
    and get the same result; different texts with the same doc_id are ordered by hash. Empty input produces empty output,
    and input columns named like an output column are overwritten. Each text is loaded whole, using memory linear in its length.
    """
    if min_bytes not in MIN_BYTES_RANGE:
        raise ValueError(
            f"min_bytes must be from {MIN_BYTES_RANGE[0]} to {MIN_BYTES_RANGE[-1]}"
        )
    limit_arrow_batch_size(docs.sparkSession)
    inputs = AliasedInput(docs)
    with StagingArea(docs.sparkSession) as staging:
        texts_df = staging.store(deduplicate_texts(inputs))
        segments_df = staging.store(
            _find_candidate_segments(texts_df, min_bytes, staging)
        )
        earliest_df = _find_earliest_windows(
            segments_df, min_bytes, segments_per_collection, staging
        )
        spans_df = _compute_duplicate_spans(segments_df, earliest_df, min_bytes)
        affected_df = texts_df.join(spans_df, "text_id", "left").filter(
            "spans IS NOT NULL OR copies > 1"
        )
        removals_df = store(affected_df.select("digest", "first_id", "copies", "spans"))

    text = null_to_empty(inputs["text"])
    keyed_df = inputs.rows.withColumns(
        {"digest": digest(text), "n_bytes": F.octet_length(text).cast("bigint")}
    )
    joined_df = attach(
        keyed_df,
        removals_df,
        ["digest"],
        sizes=removals_df.selectExpr("digest", "copies AS count"),
    )
    is_duplicate_doc = F.expr(f"copies > 1 AND n_bytes >= {min_bytes}") & ~inputs[
        "doc_id"
    ].eqNullSafe(F.col("first_id"))
    full_span = F.expr("array(struct(0L AS start, n_bytes AS end))")
    removed_spans = F.when(is_duplicate_doc, full_span).otherwise(
        F.coalesce("spans", F.array())
    )
    deduplicated_text = _remove_spans(text, removed_spans, whole_characters=True).cast(
        "string"
    )
    return inputs.restore(
        joined_df,
        text=F.when(inputs["text"].isNotNull(), deduplicated_text),
        n_bytes="n_bytes",
        removed_spans=removed_spans,
        kept_bytes=_remove_spans(text, removed_spans, whole_characters=False),
    )


def get_anchor_length(min_bytes: int) -> int:
    """Return the anchor length in bytes: half a window, rounded down to a multiple of eight."""
    return min_bytes // 16 * 8


def find_segments(
    text: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's start, relative anchor offset and anchor hash. ``text`` must be at least ``min_bytes`` long."""
    num_lanes = get_anchor_length(min_bytes) // 8
    num_candidates = min_bytes - get_anchor_length(min_bytes) + 1
    batch_results = []
    for offset in range(0, len(text) - min_bytes + 1, WINDOWS_PER_BATCH):
        lane_values = sliding_uint64(
            text[offset : offset + WINDOWS_PER_BATCH + min_bytes - 1]
        ).copy()
        hashes = np.zeros(len(lane_values) - 8 * num_lanes + 1, np.uint64)
        for lane in range(num_lanes):
            hashes += lane_values[8 * lane : 8 * lane + len(hashes)]
            hashes *= GOLDEN_GAMMA
        # Pack the position into the low bits, so the sliding minimum picks the leftmost tie and carries its position.
        minima = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        starts = np.concatenate([[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1])
        anchor_positions = minima[starts].view(np.int64) & ((1 << POSITION_BITS) - 1)
        batch_results.append(
            (
                offset + starts,
                anchor_positions - starts,
                hashes[anchor_positions].view(np.int64),
            )
        )
    return tuple(map(np.concatenate, zip(*batch_results)))


def _find_candidate_segments(
    texts_df: DataFrame, min_bytes: int, staging: StagingArea
) -> DataFrame:
    """Return segments with a repeated anchor and their bytes (``symbols``). Only this minority can contain duplicates."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes_per_text = [
                find_segments(np.frombuffer(text, np.uint8), min_bytes)[2]
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "anchor": np.concatenate(hashes_per_text),
                    "text_id": np.repeat(
                        batch["text_id"].to_numpy(), list(map(len, hashes_per_text))
                    ),
                    "number": np.concatenate(
                        [
                            np.arange(len(hashes), dtype=np.int32)
                            for hashes in hashes_per_text
                        ]
                    ),
                }
            )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments, symbols = [], []
            for text, unique_bitmap_words in zip(
                batch["text"].to_pylist(), batch["lone"].to_pylist()
            ):
                starts, anchor_offsets, hashes = find_segments(
                    np.frombuffer(text, np.uint8), min_bytes
                )
                bitmap = np.zeros(len(starts) // 64 + 1, "<i8")
                for word_idx, bits in unique_bitmap_words or ():
                    bitmap[word_idx] = bits
                is_repeated = (
                    np.unpackbits(
                        bitmap.view(np.uint8), count=len(starts), bitorder="little"
                    )
                    == 0
                )
                stops = np.append(starts[1:] + min_bytes - 1, len(text))
                symbols += [
                    text[start:stop]
                    for start, stop in zip(
                        starts[is_repeated].tolist(), stops[is_repeated].tolist()
                    )
                ]
                segments.append(
                    (
                        starts[is_repeated],
                        anchor_offsets[is_repeated],
                        hashes[is_repeated],
                    )
                )
            text_keys = batch.select(POSITION_COLUMNS[:-1]).take(
                np.repeat(np.arange(len(segments)), [len(part[0]) for part in segments])
            )
            columns = [
                *text_keys.columns,
                *map(np.concatenate, zip(*segments)),
                pa.array(symbols, pa.binary()),
            ]
            yield pa.record_batch(
                columns, [*POSITION_COLUMNS, "lead", "anchor", "symbols"]
            )

    long_texts_df = texts_df.filter(F.octet_length("text") >= min_bytes).select(
        "text_id",
        id_sort_key(F.col("first_id")).alias("doc"),
        F.xxhash64("text").alias("version"),
        F.col("text").cast("binary"),
    )
    anchors_df = long_texts_df.select("text_id", "text").mapInArrow(
        extract_anchors, "anchor long, text_id long, number int"
    )
    by_bitmap_word = filter_unique_keys(anchors_df, "anchor").groupBy(
        "text_id", F.shiftright("number", 6).alias("word")
    )
    by_text = by_bitmap_word.agg(
        F.expr("bit_or(shiftleft(1L, number)) AS bits")
    ).groupBy("text_id")
    unique_bitmaps_df = staging.store(
        by_text.agg(
            F.expr("map_from_entries(collect_list(struct(word, bits))) AS lone")
        )
    )
    schema = f"{', '.join(f'{name} long' for name in POSITION_COLUMNS)}, lead long, anchor long, symbols binary"
    return long_texts_df.join(unique_bitmaps_df, "text_id", "left").mapInArrow(
        extract_segments, schema
    )


def _find_earliest_windows(
    segments_df: DataFrame,
    min_bytes: int,
    segments_per_collection: int,
    staging: StagingArea,
) -> DataFrame:
    """Return the [``start``, ``stop``) ranges of windows that are the first occurrence of their content."""
    spark = segments_df.sparkSession
    strings_df = staging.store(_deduplicate_strings(segments_df))
    hot_anchors_df = staging.store(
        strings_df.groupBy("anchor")
        .count()
        .filter(F.col("count") > segments_per_collection)
    )
    if not hot_anchors_df.isEmpty():
        # An anchor that occurs in many different contexts would skew its collection, so partition its windows individually.
        flagged_df = attach(
            strings_df, hot_anchors_df, ["anchor"], sizes=hot_anchors_df
        )
        exploded_df = flagged_df.filter("count IS NOT NULL").selectExpr(
            "*", f"explode(sequence(0, length(symbols) - {min_bytes})) AS shift"
        )
        windows_df = derive_columns(
            exploded_df,
            symbols=f"substring(symbols, shift + 1, {min_bytes})",
            start="start + shift",
        )
        rekeyed_df = _deduplicate_strings(
            derive_columns(windows_df, anchor="xxhash64(symbols)", lead="lead - shift")
        )
        strings_df = staging.store(
            flagged_df.filter("count IS NULL").drop("count").unionByName(rekeyed_df)
        )

    search = partial(
        _search_collection, min_bytes=min_bytes, folder=get_shared_uri(spark)
    )
    num_collections = max(
        math.ceil(strings_df.count() / segments_per_collection),
        spark.sparkContext.defaultParallelism,
    )
    return (
        strings_df.withColumn(
            "collection", F.pmod(F.xxhash64("anchor"), F.lit(num_collections))
        )
        .repartition(get_task_count(spark), "collection")
        .groupBy("collection")
        .applyInArrow(
            lambda collection: search(collection), "text_id long, start long, stop long"
        )
    )


def _deduplicate_strings(strings_df: DataFrame) -> DataFrame:
    """Deduplicate identical strings, keeping the earliest position of each."""
    earliest_df = strings_df.groupBy("anchor", "lead", "symbols").agg(
        F.min(F.struct(*POSITION_COLUMNS)).alias("place")
    )
    return earliest_df.select("anchor", "lead", "symbols", "place.*")


def _search_collection(collection: pa.Table, min_bytes: int, folder: str) -> pa.Table:
    """Find the first occurrence of each distinct window in a collection.

    Segments are grouped by their anchor bytes. Anchors are stripped, which halves the number of BWT rounds, and
    single-segment groups are not sorted at all. Two windows in a group with the anchor at the same offset are equal
    if the LCP values between their suffixes are all at least the window length minus the anchor length.
    """
    # Each window belongs to exactly one segment, so sorting segments by position also sorts the windows.
    collection = collection.sort_by([(name, "ascending") for name in POSITION_COLUMNS])
    data, bounds = flatten_bytes(collection["symbols"].combine_chunks())
    lengths = np.diff(bounds)
    anchor_offsets = collection["lead"].to_numpy()
    anchor_length = get_anchor_length(min_bytes)
    part_lengths = np.column_stack(
        [
            anchor_offsets,
            np.full_like(anchor_offsets, anchor_length),
            lengths - anchor_offsets - anchor_length,
        ]
    )
    in_anchor = np.tile([False, True, False], len(anchor_offsets)).repeat(
        part_lengths.ravel()
    )
    anchor_bounds = np.arange(len(bounds)) * anchor_length
    group_ids = (
        split_bytes(data[in_anchor], anchor_bounds)
        .dictionary_encode()
        .indices.to_numpy()
    )

    window_offsets = np.arange(min_bytes - anchor_length + 1)
    lcp_run_ids = np.zeros((len(anchor_offsets), len(window_offsets)), np.int64)
    if len(shared_anchor_idx := np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)):
        bwt = build_collection_bwt(
            split_bytes(data[~in_anchor], bounds - anchor_bounds).take(
                shared_anchor_idx
            ),
            folder,
        )
        lcp_run_ids[shared_anchor_idx] = np.cumsum(
            bwt.common_prefixes < min_bytes - anchor_length
        )[bwt.suffix_rows(len(window_offsets))]
    is_valid = window_offsets <= (lengths - min_bytes)[:, None]
    window_keys = (
        (lcp_run_ids * len(anchor_offsets) + group_ids[:, None]) * len(window_offsets)
        + anchor_offsets[:, None]
        - window_offsets
    )
    _, first_idx = np.unique(window_keys[is_valid], return_index=True)
    is_first = np.zeros(is_valid.shape, np.int8)
    is_first.flat[np.flatnonzero(is_valid)[first_idx]] = 1

    edges = np.diff(is_first, prepend=np.int8(0), append=np.int8(0))
    (segment_idx, run_starts), (_, run_stops) = np.nonzero(edges > 0), np.nonzero(
        edges < 0
    )
    segment_starts = collection["start"].to_numpy()[segment_idx]
    return pa.table(
        {
            "text_id": collection["text_id"].take(segment_idx),
            "start": segment_starts + run_starts,
            "stop": segment_starts + run_stops,
        }
    )


def _compute_duplicate_spans(
    segments_df: DataFrame, earliest_df: DataFrame, min_bytes: int
) -> DataFrame:
    """Return, per text, the maximal byte ``spans`` covered by candidate windows that are not first occurrences."""

    def to_boundary_events(ranges_df: DataFrame, sign: int) -> DataFrame:
        return ranges_df.selectExpr(
            "text_id", f"stack(2, start, {sign}, stop, {-sign}) AS (place, change)"
        )

    candidates_df = derive_columns(
        segments_df, stop=f"start + length(symbols) - {min_bytes - 1}"
    )
    events_df = to_boundary_events(candidates_df, 1).union(
        to_boundary_events(earliest_df, -1)
    )
    deltas_df = events_df.groupBy("text_id", "place").agg(F.sum("change").alias("net"))
    # Starts and ends of duplicate window ranges alternate. Extend each end past the last window's bytes; if it then
    # reaches the next start, drop both to merge the two spans.
    window_spec = Window.partitionBy("text_id").orderBy("place")
    bounds_df = derive_columns(
        deltas_df.filter("net != 0"),
        byte=f"IF(net > 0, place, place + {min_bytes - 1})",
    ).withColumns(
        {
            "before": F.lag("byte").over(window_spec),
            "after": F.lead("byte").over(window_spec),
        }
    )
    merged_by_text = bounds_df.filter(
        "IF(net > 0, byte > before, byte < after) IS NOT FALSE"
    ).groupBy("text_id")
    endpoints_df = merged_by_text.agg(
        F.expr("sort_array(collect_list(IF(net > 0, byte, NULL))) AS start"),
        F.expr("sort_array(collect_list(IF(net < 0, byte, NULL))) AS end"),
    )
    return endpoints_df.select("text_id", F.arrays_zip("start", "end").alias("spans"))


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def strip_spans(data: bytes, removed_spans: list[dict]) -> bytes:
        if not removed_spans:
            return data
        starts = [0, *(span["end"] for span in removed_spans)]
        stops = [*(span["start"] for span in removed_spans), len(data)]
        parts = (data[start:stop] for start, stop in zip(starts, stops))
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @F.arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
        return pa.array(
            map(strip_spans, texts.to_pylist(), removed_spans.to_pylist()), pa.binary()
        )

    # Mark as nondeterministic, or Spark copies the UDF into downstream filters and sends each text through two workers.
    return strip_spans_udf.asNondeterministic()(text.cast("binary"), spans)
