"""Interpolated modified Kneser-Ney word models (Chen and Goodman, 1998), one per language, stored as sharded counts.

An n-gram's key is a hash of its language and words. Each text is one sentence, padded with start tokens and an end
token. Training only collects counts, from the highest order down. Probabilities are computed at scoring time, which
also allows leave-one-out scoring of training texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.llm import gram_shards
from hearthstat.llm.gram_shards import (
    ENTRY_DTYPE,
    KEY_BITS,
    compress,
    decompress,
    distinct,
    build_entries,
    deserialize_records,
    serialize_by_shard,
)
from hearthstat.llm.staging import StagingArea, write_bucketed
from hearthstat.llm.words import (
    GOLDEN_GAMMA,
    WordSpans,
    mix64,
    positions_within_groups,
    limit_arrow_batch_size,
)
from hearthstat.operators.joins import union_all
from hearthstat.workers import tune_worker_memory

# Reserved token ids. Each order's counts of counts (1 to 4) are stored as the counts of tokens from FIRST_TALLY on.
START, END, FIRST_TALLY = 1, 2, 3
MAX_COUNT_OF_COUNTS = 4
# The hashes that identify a language and a training text in the model.
HASH_EXPRESSIONS = ("xxhash64(lang) AS language", "xxhash64(lang, text) AS text_hash")

# Target bytes of training text per shard and per pass.
SHARD_BYTES = 4 * 2**20
PASS_BYTES = 16 * 2**20
MAX_PASSES = 10
MERGE_STEPS = 4
SHARDS_PER_BUCKET = 3

# One row per batch of training texts.
ENCODED_TEXTS_SCHEMA = "bytes bigint, text_hashes binary, tokens binary"
# Cell kinds: n-grams or entries still to be aggregated within a key range, or the packed entries of a shard.
GRAMS, ENTRIES, PACKED = range(3)
CELLS_SCHEMA = "shard int, cell binary, kind int"
MODEL_SCHEMA = "shard int, cell binary, entries bigint"


@dataclass(frozen=True)
class LanguageModel:
    """Materialized n-gram ``counts``, bucketed by ``shard``. Each shard's ``entries`` are packed into one ``cell``."""

    order: int
    shards: int
    counts: DataFrame


def train_kneser_ney(texts: DataFrame, order: int) -> LanguageModel:
    """Count the n-grams of ``text`` for each ``lang``. Both columns must be non-null, and rows must be distinct.

    N-grams are many times larger than their source text, so they are counted in passes, partitioned by their
    second-to-last word. N-grams that share a context, or a suffix of two or more words, therefore fall into the same
    pass, and only unigrams need a final aggregation across passes.
    """
    if order < 1:
        raise ValueError("a model's order is at least 1")
    limit_arrow_batch_size(texts.sparkSession)
    with StagingArea(texts.sparkSession) as staging:
        encoded = texts.selectExpr("text", *HASH_EXPRESSIONS).mapInArrow(
            partial(_dictionary_encode_tokens, order=order), ENCODED_TEXTS_SCHEMA
        )
        texts = staging.store(encoded)
        total_bytes = texts.select(F.sum("bytes")).first()[0] or 1
        # Each pass sees only a fraction of the n-grams, so it partitions them into wider ranges of several shards each.
        passes = min(math.ceil(total_bytes / PASS_BYTES), MAX_PASSES)
        ranges = math.ceil(total_bytes / (passes * SHARD_BYTES))
        shards = ranges * passes

        def aggregate_order(
            cells: DataFrame, n: int, complete: bool = True
        ) -> DataFrame:
            return _apply_per_shard(
                cells,
                partial(
                    _aggregate_range,
                    n=n,
                    complete=complete,
                    ranges=ranges,
                    shards=shards,
                ),
                CELLS_SCHEMA,
            )

        pass_outputs = []
        for part in range(passes):
            count_ngrams = partial(
                _count_highest_order_ngrams,
                order=order,
                ranges=ranges,
                part=part,
                passes=passes,
            )
            cells = texts.select("tokens").mapInArrow(count_ngrams, CELLS_SCHEMA)
            pass_outputs.append(
                staging.store(
                    aggregate_order(
                        reduce(aggregate_order, range(order, 1, -1), cells),
                        1,
                        complete=False,
                    )
                )
            )
        text_entries = texts.select("text_hashes").mapInArrow(
            partial(_emit_training_text_entries, ranges=ranges), CELLS_SCHEMA
        )
        unigrams = staging.store(
            aggregate_order(
                union_all([*pass_outputs, text_entries]).filter(f"kind != {PACKED}"), 1
            )
        )
        staging.discard(texts)

        entries = union_all(pass_outputs).filter(f"kind = {PACKED}").union(unigrams)
        shards_per_step = math.ceil(shards / MERGE_STEPS)
        chunks = (
            entries.filter(F.col("shard").between(low, low + shards_per_step - 1))
            for low in range(0, shards, shards_per_step)
        )
        merged = [_apply_per_shard(chunk, _merge, MODEL_SCHEMA) for chunk in chunks]
        return LanguageModel(
            order,
            shards,
            write_bucketed(merged, "shard", math.ceil(shards / SHARDS_PER_BUCKET)),
        )


def build_scoring_keys(
    texts: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys whose counts ``compute_log_probabilities`` needs, and the number of tokens in each text.

    The batch must have ``text`` and the ``HASH_EXPRESSIONS`` columns. The keys of the n-grams ending at each token come
    first, grouped by order, followed by the keys for each text's hash, language and counts of counts.
    """
    (tokens, sizes), languages = _hash_tokens(texts["text"], order), _to_uint64(
        texts["language"]
    )
    _, *ngrams = accumulate(
        (np.roll(tokens, lag) for lag in range(order)),
        _extend_ngram_hashes,
        initial=languages.repeat(sizes),
    )
    count_of_counts_hashes = [
        _extend_ngram_hashes(languages, FIRST_TALLY + offset)
        for offset in range(order * MAX_COUNT_OF_COUNTS)
    ]
    return (
        _key(
            np.concatenate(
                [
                    *ngrams,
                    _to_uint64(texts["text_hash"]),
                    languages,
                    *count_of_counts_hashes,
                ]
            )
        ),
        sizes,
    )


def compute_log_probabilities(
    table: np.ndarray,
    rows: np.ndarray,
    places: np.ndarray,
    sizes: np.ndarray,
    order: int,
) -> np.ndarray:
    """Return each text's log probability, or NaN if the model has no other text in its language.

    ``places`` maps each key from ``build_scoring_keys`` to an id, and ``rows`` maps each id to its counts in ``table``.
    """
    ngram_ids = places[: order * sizes.sum()].reshape(order, -1)
    text_counts, language_counts, *counts_of_counts = table[
        rows[places[ngram_ids.size :]]
    ].reshape(-1, len(sizes), table.shape[1])
    discounts = [
        _compute_discounts(order_counts)
        for order_counts in np.array(counts_of_counts, float)[..., 0].reshape(
            order, MAX_COUNT_OF_COUNTS, -1
        )
    ]
    all_ngram_counts = table[:, 0].copy()
    all_follower_counts = table[:, 1:].copy()
    totals = np.zeros(len(sizes))
    for in_training_set in np.unique(text_counts[:, 0] > 0):
        mask = (text_counts[:, 0] > 0) == in_training_set
        text_indices = np.flatnonzero(mask).repeat(sizes[mask])
        selected_ids = ngram_ids.compress(mask.repeat(sizes), axis=1)
        is_predicted = positions_within_groups(sizes[mask]) >= order - 1
        ngram_rows = rows.take(selected_ids)
        # An n-gram's context is the (n-1)-gram that ends one token earlier.
        ngram_counts = list(all_ngram_counts.take(ngram_rows))
        context_rows = np.roll(ngram_rows[:-1], 1, axis=1)
        follower_counts = [
            language_counts[:, 1:].take(text_indices, axis=0),
            *all_follower_counts.take(context_rows, axis=0),
        ]
        if in_training_set:
            _subtract_own_counts(
                ngram_counts,
                follower_counts,
                is_predicted,
                text_indices,
                text_indices * len(rows) + selected_ids,
            )
        probabilities = _interpolate_probabilities(
            ngram_counts, follower_counts, discounts, text_indices
        )
        totals += np.bincount(
            text_indices,
            np.log(probabilities, where=is_predicted, out=np.zeros(len(text_indices))),
            len(sizes),
        )
    return totals


def _interpolate_probabilities(
    ngram_counts: list, follower_counts: list, discounts: list, text: np.ndarray
) -> np.ndarray:
    """Compute each token's probability from its per-order n-gram counts, context counts and its text's discounts."""
    # Unigrams are interpolated with a uniform distribution over the vocabulary plus one unknown word.
    vocabulary_size = sum(follower_counts[0].T[1:]).astype(float)
    probability = np.where(vocabulary_size > 0, 1 / (vocabulary_size + 1), np.nan)
    for count, (total, *followers_by_count), order_discounts in zip(
        ngram_counts, map(np.transpose, follower_counts), discounts
    ):
        backoff_mass = sum(
            discount.take(text) * num_followers
            for discount, num_followers in zip(order_discounts[1:], followers_by_count)
        )
        discounted_count = count - order_discounts.take(
            np.minimum(count, 3).astype(np.intp) * order_discounts.shape[1] + text
        )
        probability = np.where(
            backoff_mass > 0,
            (discounted_count + backoff_mass * probability) / np.maximum(total, 1),
            probability,
        )
    return probability


def _subtract_own_counts(
    ngram_counts: list,
    follower_counts: list,
    contributions: np.ndarray,
    text: np.ndarray,
    ngram_ids: np.ndarray,
) -> None:
    """Subtract each text's contribution from its tokens' counts, in place. Texts must not share ``ngram_ids``."""
    first_indices, inverse = zip(*map(distinct, ngram_ids))
    for n in reversed(range(len(ngram_counts))):
        context_ids = np.roll(inverse[n - 1], 1) if n else text
        before = ngram_counts[n].take(first_indices[n])
        after = np.maximum(before - np.bincount(inverse[n], contributions), 0)
        decrements = np.zeros(
            (context_ids.max() + 1, follower_counts[n].shape[1]), np.float32
        )
        ngram_contexts = context_ids.take(first_indices[n])
        for column, delta in zip(
            decrements.T, (_to_follower_counts(before) - _to_follower_counts(after)).T
        ):
            column[:] = np.bincount(ngram_contexts, delta, len(decrements))
        ngram_counts[n], follower_counts[n] = after.take(inverse[n]), np.maximum(
            follower_counts[n] - decrements.take(context_ids, axis=0), 0
        )
        contributions = np.zeros(len(text))
        contributions[first_indices[n]] = (before > 0) & (after == 0)


def _compute_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Return the discounts, with one row per count (0, 1, 2 and 3+) and one column per text.

    An estimate that is not strictly between 0 and the count falls back to half the count.
    """
    counts = np.arange(1, MAX_COUNT_OF_COUNTS)[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        estimates = counts - (counts + 1) * counts_of_counts[0] * counts_of_counts[
            1:
        ] / ((counts_of_counts[0] + 2 * counts_of_counts[1]) * counts_of_counts[:-1])
    return np.pad(
        np.where((estimates > 0) & (estimates < counts), estimates, counts / 2),
        [(1, 0), (0, 0)],
    )


def _to_follower_counts(counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to their contributions to the follower counts of their contexts."""
    return np.array([counts, counts == 1, counts == 2, counts > 2], np.float32).T


def _hash_tokens(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of all texts, padded with start and end tokens, and the number of tokens in each text."""
    words = WordSpans.of(texts)
    sizes = words.counts + order
    tokens = np.full(sizes.sum(), START, np.uint64)
    tokens[sizes.cumsum() - 1] = END
    padding_offsets = (np.arange(len(sizes)) * order + order - 1).repeat(words.counts)
    tokens[np.arange(len(padding_offsets)) + padding_offsets] = _key(words.hashes())
    return tokens, sizes


def _extend_ngram_hashes(
    hashes: np.ndarray, earlier_tokens: np.ndarray | int
) -> np.ndarray:
    return mix64(hashes * GOLDEN_GAMMA + earlier_tokens)


def _key(*parts: np.ndarray) -> np.ndarray:
    """Compute the key for a language hash followed by tokens in reverse order."""
    return (reduce(_extend_ngram_hashes, parts) >> (64 - KEY_BITS)).view(np.int64)


def _to_uint64(hashes: pa.Array) -> np.ndarray:
    return hashes.to_numpy().view(np.uint64)


def _apply_per_shard(
    cells: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return cells.groupBy("shard").applyInArrow(lambda shard: func(shard), schema)


def _sum_ngram_counts(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate (count, language, tokens...) rows by key, returning the sorted keys and one summed row per key."""
    keys = _key(*ngrams.T[1:])
    first_indices, inverse = distinct(keys)
    summed = ngrams.take(first_indices, axis=0)
    summed[:, 0] = np.bincount(inverse, ngrams[:, 0])
    return keys.take(first_indices), summed


def _to_shuffle_batch(
    keys: np.ndarray, records: np.ndarray, ranges: int
) -> pa.RecordBatch:
    cells = serialize_by_shard(keys, records, ranges)
    kinds = np.full(
        len(cells["shard"]),
        ENTRIES if records.dtype == ENTRY_DTYPE else GRAMS,
        np.int32,
    )
    return pa.record_batch(cells | {"kind": kinds})


def _pack_by_shard(entries: np.ndarray, shards: int) -> pa.RecordBatch:
    """Pack entries into one cell per shard. The entries must be sorted by key."""
    shard_ids, bounds = gram_shards.find_shard_bounds(entries["key"], shards)
    chunks = (entries[start:stop] for start, stop in pairwise(bounds))
    cells = [
        gram_shards.pack_entries(
            chunk["key"], *gram_shards.encode_counts(chunk["counts"])
        )
        for chunk in chunks
    ]
    kinds = np.full(len(cells), PACKED, np.int32)
    return pa.record_batch(
        {"shard": shard_ids, "cell": pa.array(cells, pa.binary()), "kind": kinds}
    )


def _dictionary_encode_tokens(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Encode each batch as a sorted vocabulary and token ids, so that the passes need not split or hash words again."""
    for batch in batches:
        tokens, sizes = _hash_tokens(batch["text"], order)
        first_indices, token_ids = distinct(tokens.view(np.int64))
        deltas = np.diff(tokens.take(first_indices), prepend=np.uint64(0))
        cell = compress(
            [_to_uint64(batch["language"]), sizes, deltas, token_ids.astype(np.int32)]
        )
        num_bytes = pc.sum(pc.binary_length(batch["text"])).as_py()
        hashes = _to_uint64(batch["text_hash"]).tobytes()
        yield pa.record_batch(
            {"bytes": [num_bytes], "text_hashes": [hashes], "tokens": [cell]}
        )


def _count_highest_order_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, ranges: int, part: int, passes: int
) -> Iterator[pa.RecordBatch]:
    """Count the highest-order n-grams of one pass, pre-aggregating ``passes`` batches of texts at a time."""

    def extract_ngrams(cell: pa.Scalar) -> np.ndarray:
        languages, sizes, deltas, token_ids = decompress(cell)
        vocabulary = deltas.cumsum()
        low, high = np.searchsorted(
            vocabulary.view(np.int64) * passes >> KEY_BITS, [part, part + 1]
        ).tolist()
        is_predicted = token_ids >= int(np.sum(vocabulary <= START))
        positions = np.flatnonzero(
            np.roll((low <= token_ids) & (token_ids < high), min(order - 1, 1))
            & is_predicted
        )
        languages = languages.repeat(
            np.diff(np.searchsorted(positions, sizes.cumsum()), prepend=0)
        )
        tokens = (
            vocabulary.take(token_ids.take(positions - lag)) for lag in range(order)
        )
        return np.column_stack([np.ones_like(languages), languages, *tokens])

    tune_worker_memory()
    for ngram_arrays in batched(
        (extract_ngrams(cell) for batch in batches for cell in batch["tokens"]), passes
    ):
        yield _to_shuffle_batch(*_sum_ngram_counts(np.vstack(ngram_arrays)), ranges)


def _emit_training_text_entries(
    batches: Iterator[pa.RecordBatch], ranges: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = _key(deserialize_records(batch["text_hashes"], np.dtype(np.uint64)))
        entries = build_entries(keys, np.ones((len(keys), 1)))
        yield _to_shuffle_batch(entries["key"], entries, ranges)


def _aggregate_range(
    cells: pa.Table, n: int, complete: bool, ranges: int, shards: int
) -> pa.Table:
    """Aggregate one key range's n-grams and entries. Unless ``complete``, n-grams are re-emitted as partial counts."""
    tune_worker_memory()
    keys, ngrams = _sum_ngram_counts(
        deserialize_records(
            _filter_by_kind(cells, GRAMS)["cell"], np.dtype((np.uint64, n + 2))
        )
    )
    input_entries = deserialize_records(
        _filter_by_kind(cells, ENTRIES)["cell"], ENTRY_DTYPE
    )
    output = (
        _emit_entries_and_suffixes(keys, ngrams, ranges, shards)
        if complete
        else [_to_shuffle_batch(keys, ngrams, ranges)]
    )
    output = pa.Table.from_batches(
        [
            *output,
            _pack_by_shard(
                build_entries(input_entries["key"].copy(), input_entries["counts"]),
                shards,
            ),
        ]
    )
    return pa.concat_tables(
        [output, _filter_by_kind(cells, PACKED).cast(output.schema)]
    )


def _emit_entries_and_suffixes(
    keys: np.ndarray, ngrams: np.ndarray, ranges: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield entries for the aggregated n-grams, their counts of counts and their contexts, then their suffixes."""
    counts, languages, _, *context = ngrams.T
    ngram_entries = np.zeros(len(keys), ENTRY_DTYPE)
    is_rare = counts <= MAX_COUNT_OF_COUNTS
    ngram_entries["key"], ngram_entries["counts"][:, 0] = keys, counts
    yield _pack_by_shard(ngram_entries, shards)
    counts_of_counts = pc.value_counts(
        _key(
            languages[is_rare],
            FIRST_TALLY + len(context) * MAX_COUNT_OF_COUNTS + counts[is_rare] - 1,
        )
    )
    yield _pack_by_shard(
        build_entries(
            counts_of_counts.field("values").to_numpy(),
            counts_of_counts.field("counts").to_numpy()[:, None],
        ),
        shards,
    )
    context_entries = build_entries(
        _key(languages, *context), _to_follower_counts(counts), first_column=1
    )
    yield (
        _to_shuffle_batch(context_entries["key"], context_entries, ranges)
        if context
        else _pack_by_shard(context_entries, shards)
    )
    if context:
        # Lower orders use continuation counts: the number of distinct longer n-grams that end in each suffix.
        counts[:] = 1
        yield _to_shuffle_batch(*_sum_ngram_counts(ngrams[:, :-1]), ranges)


def _merge(shard: pa.Table) -> pa.Table:
    keys, *counts = gram_shards.merge_entries(
        *map(np.concatenate, zip(*map(gram_shards.unpack_entries, shard["cell"])))
    )
    cell = gram_shards.pack_entries(keys, *counts)
    return pa.table(
        {"shard": shard["shard"][:1], "cell": [cell], "entries": [len(keys)]}
    )


def _filter_by_kind(cells: pa.Table, kind: int) -> pa.Table:
    return cells.filter(pc.equal(cells["kind"], kind))
