"""Grouping of spelling variants: every word points to a much more frequent word that is one edit away.

One edit moves a word's vector of letter counts by a squared distance of at most two. A block holds words of two
adjacent lengths; one matrix product gives all their distances, and only the closest pairs are compared as text.

A block looks for edits in a stretch of the shorter word, at first all of it, and its words agree outside that
stretch. A crowded block is replaced by the blocks of the two halves of its stretch. That loses no pair, and keeps
the work in proportion to the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.joins import attach
from hearthstat.llm.staging import StagingArea, store
from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.operators.columns import derive_columns
from hearthstat.operators.joins import union_all
from hearthstat.runtime import get_task_count

LETTERS = "A-Za-zÀ-ÿ"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLOCK_WORDS = 1024
# Rows of the matrix product computed at a time. Small blocks are batched into the same tile.
TILE_WORDS = 128
VERIFY_BATCH_LETTERS = 2**21


def extract_word_occurrences(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` Latin-1 letters in ``text``.

    Only A to Z are lowercased. A null text produces no rows.
    """
    matches = F.explode(
        F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), 0)
    ).alias("run")
    # For ASCII, lower() gives the same result as translate() and is several times faster.
    word_expr = f"IF(octet_length(run) = length(run), lower(run), translate(run, '{ASCII_UPPERCASE}', '{ASCII_UPPERCASE.lower()}'))"
    return docs.select("doc_id", matches).selectExpr("doc_id", f"{word_expr} AS word")


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return one row per distinct ``word`` of at least ``min_length`` code points that occurs ``n >= min_count`` times.

    ``n_near`` counts its neighbors: words that differ by one inserted, deleted or substituted code point. ``form`` is
    the most frequent neighbor (the lexicographically smallest on a tie) if ``form_n >= dominance * n``; otherwise both
    ``form`` and ``form_n`` are null. ``root`` is the word reached by following ``form`` links transitively.

    Null and empty words are dropped, duplicate rows count as separate occurrences, and other columns are ignored.
    Empty input produces empty output. Each task holds a small multiple of ``block_words`` full words in memory.
    """
    if min_length < 1 or dominance <= 1:
        raise ValueError(
            "words need at least one letter, and a form must be more frequent than its variants"
        )
    spark = occurrences.sparkSession
    with StagingArea(spark) as staging:
        counts_df = aggregate_by_keys(
            occurrences.select("word"), ["word"], {"n": "count(*)"}
        )
        # Tying the length check to the count prevents predicate pushdown, so it runs per word instead of per occurrence.
        words_df = staging.store(
            counts_df.filter(
                f"IF(length(word) >= {min_length}, n, 0) >= {max(min_count, 1)}"
            )
        )
        num_buckets = words_df.count() // (2 * block_words) + 1
        matches_df = (
            derive_columns(
                _blocks(words_df, min_length, block_words, staging),
                bucket=f"pmod(block, {num_buckets})",
            )
            .repartition(get_task_count(spark), "length", "bucket")
            .groupBy("length", "bucket")
            .applyInArrow(
                _compare_blocks,
                "word string, n long, n_near long, form string, form_n long",
            )
        )
        aggregations = {
            "n_near": "coalesce(sum(n_near), 0)",
            "best": "min(struct(-coalesce(form_n, 0), form, form_n))",
        }
        is_dominant = f"best.form_n >= {dominance} * n"
        forms_df = aggregate_by_keys(
            union_all([matches_df, words_df]), ["word", "n"], aggregations
        )
        forms_df = derive_columns(
            forms_df,
            form=f"IF({is_dominant}, best.form, NULL)",
            form_n=f"IF({is_dominant}, best.form_n, NULL)",
        )
        resolved_df = _resolve_roots(staging.store(forms_df.drop("best")), staging)
        return store(
            resolved_df.select("word", "form", "root", "n", "n_near", "form_n")
        )


def _blocks(
    words_df: DataFrame, min_length: int, block_words: int, staging: StagingArea
) -> DataFrame:
    """Return one row per word and ``block``, with the block's shorter word ``length`` and its ``start``/``stop`` range."""
    blocking_key = (
        "xxhash64(length, start, stop, left(word, start), right(word, length - stop))"
    )
    midpoint = "int((start + stop) div 2)"
    split_range = f"inline(arrays_zip(array(start, {midpoint}), array({midpoint}, stop))) AS (start, stop)"
    blocks_df = derive_columns(
        words_df, length="explode(array(length(word) - 1, length(word)))"
    ).filter(f"length >= {min_length}")
    blocks_df = derive_columns(blocks_df, start="0", stop="length")
    final_dfs = []
    while True:
        blocks_df = staging.store(derive_columns(blocks_df, block=blocking_key))
        sizes_df = blocks_df.filter("stop - start > 1").groupBy("block").count()
        oversized_df = staging.store(sizes_df.filter(f"count > {block_words}"))
        if oversized_df.isEmpty():
            return union_all([*final_dfs, blocks_df])
        flagged_df = attach(blocks_df, oversized_df, ["block"], sizes=oversized_df)
        final_dfs.append(flagged_df.filter("count IS NULL").drop("count"))
        blocks_df = flagged_df.filter("count IS NOT NULL").selectExpr(
            "word", "n", "length", split_range
        )


def _compare_blocks(seats: pa.Table) -> pa.Table:
    """Return the neighbor count and most frequent neighbor for each word that has neighbors in its block."""
    seats = seats.sort_by(
        [("block", "ascending"), ("n", "descending"), ("word", "ascending")]
    )
    neighbor_counts = np.zeros(len(seats), np.int64)
    best_idx = np.full(len(seats), len(seats))
    for left, right in _find_single_edit_pairs(seats):
        for word_idx, neighbor_idx in ((left, right), (right, left)):
            np.add.at(neighbor_counts, word_idx, 1)
            np.minimum.at(best_idx, word_idx, neighbor_idx)
    matched = seats.filter(neighbor_counts > 0)
    forms = seats.take(best_idx[neighbor_counts > 0])
    columns = [
        matched["word"],
        matched["n"],
        neighbor_counts[neighbor_counts > 0],
        forms["word"],
        forms["n"],
    ]
    return pa.table(columns, ["word", "n", "n_near", "form", "form_n"])


def _find_single_edit_pairs(seats: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs at edit distance one. Only the block whose range contains a pair's first mismatch emits it."""
    length = seats["length"][0].as_py()
    code_points = (
        np.array(seats["word"].to_pylist(), f"U{length + 1}")
        .view(np.uint32)
        .reshape(len(seats), -1)
    )
    is_long = pc.utf8_length(seats["word"]).to_numpy() > length
    blocks, starts, stops = (
        seats[name].to_numpy() for name in ("block", "start", "stop")
    )
    for candidates in _find_candidate_pairs(
        _build_letter_count_matrix(code_points, is_long), blocks, is_long
    ):
        for left, right in np.array_split(
            candidates, candidates.size * length // VERIFY_BATCH_LETTERS + 1, axis=1
        ):
            left_chars = code_points[left, :-1]
            right_chars = code_points[right]
            mismatches = left_chars != right_chars[:, :-1]
            suffix_mask = np.logical_or.accumulate(mismatches, axis=1)
            is_insertion = ~(suffix_mask & (left_chars != right_chars[:, 1:])).any(
                axis=1
            )
            edit_pos = length - np.maximum(suffix_mask.sum(axis=1), 1)
            is_match = np.where(
                is_long[right], is_insertion, mismatches.sum(axis=1) == 1
            )
            is_match &= (
                (starts[left] == starts[right])
                & (starts[left] <= edit_pos)
                & (edit_pos < stops[left])
            )
            yield left[is_match], right[is_match]


def _build_letter_count_matrix(
    code_points: np.ndarray, is_long: np.ndarray
) -> np.ndarray:
    """Build a word-by-letter count matrix, using the narrowest float dtype that keeps dot products exact."""
    alphabet, letter_ids = np.unique(code_points, return_inverse=True)
    weights = np.ones(code_points.shape)
    weights[:, -1] = is_long
    flat_idx = np.arange(len(code_points))[:, None] * len(alphabet) + letter_ids
    counts = np.bincount(
        flat_idx.ravel(), weights.ravel(), len(code_points) * len(alphabet)
    ).reshape(len(code_points), -1)
    return counts.astype(np.float32 if code_points.shape[1] <= 2**11 else np.float64)


def _find_candidate_pairs(
    counts: np.ndarray, blocks: np.ndarray, is_long: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per tile, index pairs of a short word and another word in its block with squared distance at most two."""
    squared_norms = np.einsum("ij,ij->i", counts, counts)
    short_idx = np.flatnonzero(~is_long)
    for offset in range(0, len(short_idx), TILE_WORDS):
        tile = short_idx[offset : offset + TILE_WORDS]
        low = np.searchsorted(blocks, blocks[tile[0]])
        high = np.searchsorted(blocks, blocks[tile[-1]], "right")
        distances = (
            squared_norms[tile, None]
            + squared_norms[low:high]
            - 2 * counts[tile] @ counts[low:high].T
        )
        rows, columns = np.nonzero(
            (distances <= 2) & (blocks[tile, None] == blocks[low:high])
        )
        left, right = tile[rows], low + columns
        yield np.array([left, right])[:, is_long[right] | (left < right)]


def _resolve_roots(words_df: DataFrame, staging: StagingArea) -> DataFrame:
    """Add ``root`` by pointer doubling. Counts grow geometrically along a chain, so a few passes reach its end."""
    links_df = staging.store(
        words_df.filter("form IS NOT NULL").selectExpr(
            "word", "form AS root", "true AS moved"
        )
    )
    while not links_df.filter("moved").isEmpty():
        next_links_df = attach(
            links_df, links_df.selectExpr("word AS root", "root AS further"), ["root"]
        )
        next_links_df = derive_columns(
            next_links_df, root="coalesce(further, root)", moved="further IS NOT NULL"
        )
        links_df = staging.store(next_links_df.drop("further"))
    return derive_columns(
        words_df.join(links_df.hint("merge"), "word", "left"),
        root="coalesce(root, word)",
    )
