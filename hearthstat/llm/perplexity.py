"""Quality filtering by perplexity under a model trained on trusted text, with a per-language quantile threshold.

The model is never broadcast. Each batch of texts requests the counts of its distinct n-grams from every shard, so a
frequent word costs no more than a rare one. The responses are then regrouped by batch for interpolation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.learning.quantiles import sketch_columns
from hearthstat.llm.frames import MAX_ID, AliasedInput, digest, null_to_empty
from hearthstat.llm.gram_shards import (
    COUNTS_DTYPE,
    ESCAPE_CODE,
    compress,
    split_records,
    decode_counts,
    decompress,
    distinct,
    deserialize_records,
    lookup_counts,
    serialize_by_shard,
)
from hearthstat.llm.joins import attach
from hearthstat.llm.kneser_ney import (
    HASH_EXPRESSIONS,
    LanguageModel,
    build_scoring_keys,
    compute_log_probabilities,
    train_kneser_ney,
)
from hearthstat.llm.staging import StagingArea, store
from hearthstat.llm.words import flatten_bytes, limit_arrow_batch_size
from hearthstat.operators.columns import derive_columns
from hearthstat.operators.joins import union_all
from hearthstat.workers import tune_worker_memory

# Target bytes of text per lookup task on one shard, and per scoring pass.
LANE_BYTES = 16 * 2**20
PASS_BYTES = 32 * 2**20
# Log perplexity is quantized to this many levels per nat before computing quantiles.
LEVELS_PER_NAT = 1000

TEXT_KEY_DTYPE = np.dtype("V16")
# A request's cell holds the keys a batch needs from one shard; the response's cell holds their encoded counts.
# Each batch also sends a layout row, passed through unchanged, that maps the counts back to its texts.
REQUEST_SCHEMA = "shard int, cell binary, batch bigint, is_layout boolean"
RESPONSE_SCHEMA = f"{REQUEST_SCHEMA}, uncoded binary"


def train_on_trusted(
    trusted_docs: DataFrame, order: int = 3, training_bytes: int | None = None
) -> LanguageModel:
    """Train a language model on documents of known quality.

    Uses all documents unless ``training_bytes`` is set, in which case whole texts are sampled by hash to about that
    many bytes per ``lang``. Texts are deduplicated and null texts are dropped. A null ``lang`` is its own language.
    """
    texts = trusted_docs.select(
        null_to_empty(F.col("lang")).alias("lang"), "text"
    ).filter("text != ''")
    with StagingArea(trusted_docs.sparkSession) as staging:
        if training_bytes is not None:
            sample_fractions = texts.groupBy("lang").agg(
                (training_bytes / F.sum(F.octet_length("text"))).alias("share")
            )
            texts = attach(texts, staging.store(sample_fractions), ["lang"]).filter(
                "xxhash64(text) / pow(2, 64) + 0.5 <= share"
            )
        return train_kneser_ney(texts.select("lang", "text").distinct(), order)


def filter_by_perplexity(
    docs: DataFrame,
    model: LanguageModel,
    keep_quantile: float = 0.9,
    max_passes: int = 12,
) -> DataFrame:
    """Add ``n_words``, the full-text ``perplexity``, the per-language ``max_perplexity`` and a ``kept`` flag.

    The threshold is the ``keep_quantile`` over all documents in the language, rounded up to 0.001 in log space; ties
    are kept. N-grams take more space than their source text, so a large corpus is scored in up to ``max_passes``
    ranges of ``doc_id``. Training texts are scored without their own counts, so they do not lower the threshold.

    Texts that are null or have no words get a null perplexity and are not kept. Documents in a language missing from
    the model cannot be scored: they get a null perplexity and are kept. Duplicate rows get the same result and each
    counts towards the quantile. Empty input returns an empty DataFrame, and output columns overwrite input columns of
    the same name. Each text is loaded in full, using memory linear in its length.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError("keep_quantile must be above 0 and at most 1")
    limit_arrow_batch_size(docs.sparkSession)
    inputs = AliasedInput(docs)
    rows = inputs.rows.withColumns(
        {"lang": null_to_empty(inputs["lang"]), "text": null_to_empty(inputs["text"])}
    )
    rows = rows.withColumn(
        "key",
        F.substring(
            digest(F.concat_ws("\0", "lang", "text")), 1, TEXT_KEY_DTYPE.itemsize
        ),
    )
    with StagingArea(docs.sparkSession) as staging:
        grouped = rows.groupBy("key", "lang", F.octet_length("text").alias("bytes"))
        text_stats = staging.store(
            grouped.agg(
                F.count("*").alias("count"), F.min(inputs["doc_id"]).alias("first_id")
            )
        )
        pass_losses = [
            staging.store(
                _compute_losses(
                    rows.filter(in_range).select("key", "lang", "text").distinct(),
                    model,
                    size,
                )
            )
            for in_range, size in _split_id_ranges(
                text_stats, inputs["doc_id"], max_passes
            )
        ]
        losses = union_all(pass_losses).dropDuplicates(["key"])
        scores = store(
            text_stats.select("key", "lang", "count").join(losses.hint("merge"), "key")
        )
    thresholds = store(_compute_quantile_levels(scores, keep_quantile))
    with_thresholds = attach(scores, thresholds, ["lang"]).select(
        "key", "n_words", "loss", "level"
    )
    return inputs.restore(
        attach(rows, with_thresholds, ["key"], sizes=scores),
        n_words="n_words",
        perplexity=F.exp("loss"),
        max_perplexity=F.exp(F.col("level") / LEVELS_PER_NAT),
        kept=F.coalesce(_quantize_loss() <= F.col("level"), F.col("n_words") > 0),
    )


def _split_id_ranges(
    members: DataFrame, doc_id: Column, max_passes: int
) -> list[tuple[Column, float]]:
    """Return a predicate and estimated byte size for each ID range, balancing the amount of text across ranges.

    Range predicates let readers skip the row groups outside a range.
    """
    sketches = sketch_columns(
        members.selectExpr("array(double(coalesce(first_id, 0)))", "double(bytes)"), 1
    )
    total_bytes = sketches[0].weights.sum() if sketches else 0
    n_passes = min(math.ceil(total_bytes / PASS_BYTES), max_passes)
    split_points = (
        [min(math.ceil(edge), MAX_ID) for edge in sketches[0].edges(n_passes)]
        if n_passes > 1
        else []
    )
    below_split = [
        F.lit(False),
        *((doc_id < point) & doc_id.isNotNull() for point in split_points),
        F.lit(True),
    ]
    return [
        (~below_lower & below_upper, total_bytes / (len(split_points) + 1))
        for below_lower, below_upper in pairwise(below_split)
    ]


def _quantize_loss() -> Column:
    return F.ceil(F.col("loss") * LEVELS_PER_NAT)


def _compute_quantile_levels(scores: DataFrame, quantile: float) -> DataFrame:
    """Compute each language's quantile level from a histogram of all its documents, with a few thousand bins."""
    valid_scores = scores.filter("loss IS NOT NULL")
    histogram = valid_scores.groupBy("lang", _quantize_loss().alias("level")).agg(
        F.sum("count").alias("count")
    )
    lang_window = Window.partitionBy("lang")
    cumulative_fraction = F.sum("count").over(lang_window.orderBy("level")) / F.sum(
        "count"
    ).over(lang_window)
    upper_levels = histogram.withColumn("share", cumulative_fraction).filter(
        F.col("share") >= quantile
    )
    return upper_levels.groupBy("lang").agg(F.min("level").alias("level"))


def _compute_losses(texts: DataFrame, model: LanguageModel, size: float) -> DataFrame:
    """Compute ``n_words`` and log perplexity per ``key`` for distinct texts totalling about ``size`` bytes.

    Each task holds one shard and its lookup requests at a time. The model is normally not shuffled, but if the texts
    are much larger than the model, each shard is replicated across several lanes (salt buckets). Sorting ensures that
    a retried task produces the same batches.
    """
    batches = texts.selectExpr("key", "text", *HASH_EXPRESSIONS).sortWithinPartitions(
        "key"
    )
    requests = batches.mapInArrow(
        partial(_build_lookup_requests, order=model.order, shards=model.shards),
        REQUEST_SCHEMA,
    )
    model_shards = model.counts.drop("entries")
    group_keys = ["shard"]
    if (n_lanes := math.ceil(size / (model.shards * LANE_BYTES))) > 1:
        model_shards = derive_columns(
            model_shards, lane=f"explode(sequence(0L, {n_lanes - 1}))"
        )
        group_keys = ["shard", "lane"]
        requests = derive_columns(requests, lane=f"batch % {n_lanes}")
    responses = (
        requests.groupBy(group_keys)
        .cogroup(model_shards.groupBy(group_keys))
        .applyInArrow(_serve_lookup_requests, RESPONSE_SCHEMA)
    )
    interpolate = partial(_interpolate_ngram_scores, order=model.order)
    return responses.groupBy("batch").applyInArrow(
        lambda group: interpolate(group), "key binary, n_words long, loss double"
    )


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    tune_worker_memory()
    for batch in batches:
        keys, sizes = build_scoring_keys(batch, order)
        unique_indices, inverse_indices = distinct(keys)
        text_keys = deserialize_records(batch["key"], TEXT_KEY_DTYPE)
        unique_keys = keys.take(unique_indices)
        batch_id = int.from_bytes(text_keys[0].tobytes()[:8]) >> 1
        compressed_layout = compress(
            [text_keys, sizes, inverse_indices.astype(np.int32)]
        )
        layout = {
            "shard": pa.array([batch_id % shards], pa.int32()),
            "cell": [compressed_layout],
        }
        for columns in (serialize_by_shard(unique_keys, unique_keys, shards), layout):
            n_rows = len(columns["shard"])
            yield pa.record_batch(
                columns
                | {
                    "batch": np.full(n_rows, batch_id),
                    "is_layout": np.full(n_rows, columns is layout),
                }
            )


def _serve_lookup_requests(questions: pa.Table, shard: pa.Table) -> pa.Table:
    tune_worker_memory()
    questions, is_layout = questions.select(range(4)), questions["is_layout"].to_numpy()
    lookups = questions.filter(~is_layout)
    layouts = questions.filter(is_layout)
    data, byte_offsets = flatten_bytes(lookups["cell"].combine_chunks())
    keys = data.view(np.int64)
    codes, escaped_counts = lookup_counts(shard["cell"], keys)
    key_offsets = byte_offsets // keys.itemsize
    escaped_cells = split_records(
        escaped_counts,
        np.searchsorted(np.flatnonzero(codes == ESCAPE_CODE), key_offsets),
    )
    responses = lookups.set_column(
        1, "cell", split_records(codes, key_offsets)
    ).append_column("uncoded", escaped_cells)
    return pa.concat_tables([responses, layouts], promote_options="default")


def _interpolate_ngram_scores(answers: pa.Table, order: int) -> pa.Table:
    tune_worker_memory()
    answers = answers.sort_by([("is_layout", "descending"), ("shard", "ascending")])
    text_keys, sizes, inverse_indices = decompress(answers["cell"][0])
    counts = decode_counts(
        deserialize_records(answers["cell"][1:], np.dtype(np.uint8)),
        deserialize_records(answers["uncoded"], COUNTS_DTYPE),
    )
    n_words = sizes - order
    losses = -compute_log_probabilities(*counts, inverse_indices, sizes, order) / (
        n_words + 1
    )
    losses = pa.array(losses, mask=np.isnan(losses) | (n_words == 0))
    return pa.table(
        {
            "key": pa.array(text_keys.tolist(), pa.binary()),
            "n_words": n_words,
            "loss": losses,
        }
    )
