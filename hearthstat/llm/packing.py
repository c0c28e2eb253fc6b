"""Bin packing of tokenized documents into as few fixed-capacity training sequences as possible."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.configuration_lp import Configuration, plan_packing
from hearthstat.llm.draws import (
    seeded_row_hash,
    rehash_duplicates,
    find_duplicate_hashes,
)
from hearthstat.llm.frames import AliasedInput, null_to_empty
from hearthstat.llm.json_tokenizer import JsonTokenizer
from hearthstat.llm.staging import StagingArea, store
from hearthstat.llm.token_memo import TOKEN_ID_DTYPE
from hearthstat.llm.words import limit_arrow_batch_size
from hearthstat.operators.sampling import add_random_rank
from hearthstat.runtime import create_small_df

PLACEMENT_SCHEMA = "size long, first_rank long, last_rank long, first_sequence long, uses long, first_offset long"


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents into one row per ``piece`` (0-based), with its ``start``, ``length`` and binary ``ids``.

    Each text is encoded in full using a Hugging Face tokenizer file, and ``end_id`` is appended. Special-token strings
    are treated as ordinary text. Only documents longer than ``capacity`` are split; every piece is full except
    possibly the first. A null or empty text yields only ``end_id``, and duplicate rows yield duplicate pieces. Empty
    input returns no pieces, and output columns overwrite input columns of the same name. Each text is loaded into
    memory in full, along with its token IDs.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer = JsonTokenizer(docs.sparkSession, tokenizer_path)
    end_token = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    id_bytes = TOKEN_ID_DTYPE.itemsize

    def split_into_pieces(ids: bytes) -> list[tuple[int, int, bytes]]:
        n_tokens = len(ids) // id_bytes
        bounds = [0, *range(n_tokens % capacity or capacity, n_tokens + 1, capacity)]
        return [
            (start, stop - start, ids[start * id_bytes : stop * id_bytes])
            for start, stop in pairwise(bounds)
        ]

    @F.arrow_udf("array<struct<start: bigint, length: bigint, ids: binary>>")
    def tokenize_to_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrow_type = pa.list_(
            pa.struct({"start": pa.int64(), "length": pa.int64(), "ids": pa.binary()})
        )
        for encoded in tokenizer.encode(batches):
            yield pa.array(
                [split_into_pieces(ids + end_token) for ids in encoded.to_pylist()],
                arrow_type,
            )

    inputs = AliasedInput(docs)
    exploded_pieces = F.posexplode(
        tokenize_to_pieces(null_to_empty(inputs["text"]).cast("binary"))
    ).alias("piece", "part")
    rows = inputs.rows.select("*", exploded_pieces)
    return inputs.restore(
        rows, piece="piece", start="part.start", length="part.length", ids="part.ids"
    )


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, with no gaps between pieces.

    Only the length histogram is collected to the driver, where ``plan_packing`` converts it to configuration counts.
    Pieces of each length are then ranked randomly across all tasks, and the rank determines the placement.
    Duplicate rows are packed once per occurrence. A ``length`` that is null or outside 1 to ``capacity`` raises an
    error. Empty input returns no sequences.
    """
    spark = pieces.sparkSession
    inputs = AliasedInput(pieces)
    with StagingArea(spark) as staging:
        hashed = staging.store(
            inputs.rows.withColumns(
                {"draw": seeded_row_hash(inputs.rows, seed), "size": inputs["length"]}
            )
        )
        valid_size = F.when(
            F.col("size").between(1, capacity), F.col("size")
        ).otherwise(0)
        plan = plan_packing(
            dict(hashed.groupBy(valid_size).count().collect()), capacity
        )
        placements = create_small_df(spark, _iter_placements(plan), PLACEMENT_SCHEMA)
        rehashed = rehash_duplicates(
            hashed, staging.store(find_duplicate_hashes(hashed)), staging
        )
        packed = (
            add_random_rank(rehashed, ["size"], ["draw"], seed)
            .join(F.broadcast(placements), "size")
            .filter("rank BETWEEN first_rank AND last_rank")
            .selectExpr(
                *inputs.rows.columns,
                "first_sequence + (rank - first_rank) div uses AS sequence_id",
                "first_offset + (rank - first_rank) % uses * size AS offset",
            )
        )
        return inputs.restore(store(packed), sequence_id="sequence_id", offset="offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with the concatenated ``ids`` and start ``offsets`` of its pieces."""
    parts = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    return parts.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> joined || ids) AS ids",
        "parts.offset AS offsets",
    )


def _iter_placements(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield one row per configuration and piece length, mapping a range of ranks to sequences and offsets."""
    assigned_counts, first_sequence = Counter(), 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for size, n_slots in Counter(configuration).items():
            yield size, assigned_counts[size] + 1, assigned_counts[
                size
            ] + n_slots * n_sequences, first_sequence, n_slots, offset
            assigned_counts[size] += n_slots * n_sequences
            offset += n_slots * size
        first_sequence += n_sequences
