"""License notice detection using an exact set-similarity join between text blocks and templates.

Words are ordered by ascending corpus frequency. A block that meets a template's overlap threshold must share a word
with it in the prefixes of both sorted sets, so only those prefixes are joined. Length and positional filters prune
most candidate pairs before the overlap is computed (Xiao, Wang, Lin and Yu, 2008).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.syntax import array_literal, literal, is_in
from hearthstat.llm.frames import AliasedInput, digest
from hearthstat.llm.joins import attach
from hearthstat.llm.license_notices import NOTICES, Notice
from hearthstat.llm.staging import StagingArea, store
from hearthstat.llm.words import (
    WordSpans,
    split_bytes,
    flatten_bytes,
    limit_arrow_batch_size,
)
from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.operators.columns import derive_columns
from hearthstat.operators.joins import union_all
from hearthstat.runtime import create_small_df

# Byte lookup table that lowercases A-Z and maps non-alphanumeric ASCII to a space.
BYTE_NORMALIZATION_TABLE = np.frombuffer(
    b"".join(
        bytes([n]).lower() if n > 127 or chr(n).isalnum() else b" " for n in range(256)
    ),
    "u1",
)
# Token ID for out-of-vocabulary words, which appear in no template.
OOV_TOKEN_ID = 0
MIN_STRIDE = 8
# Cap the index size: it is broadcast to every executor, and each prefix row repeats its template's words.
MAX_INDEX_WORDS = 4_000_000

MATCH_SCHEMA = (
    "label string, first_word bigint, last_word bigint, score double, verbatim boolean"
)
INDEX_SCHEMA = """stride int, rank int, left_in_template int, needed int, template array<int>, required array<int>,
    phrase array<int>, label string"""


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Scan ``text`` for license notices and add ``n_words``, ``matches``, sorted ``labels`` and the best ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are indexed from 0.
    Each match has a ``label``, ``first_word``, ``last_word``, ``score`` (the fraction of the template it contains)
    and ``verbatim`` flag. For each template, blocks of ``2 * stride`` words start every ``stride`` words, where the
    stride is the smallest power of two that is at least ``MIN_STRIDE`` and the template length. Every template-length
    span therefore falls within a block. A verbatim notice matches once per occurrence. A label is omitted if all its
    matches are part of a narrower license, so a non-commercial text is not also labelled as free to use.

    Null or empty texts have no words, and texts without matches score 0. Identical texts get identical results,
    regardless of other columns. Empty input returns an empty DataFrame, and output columns overwrite input columns of
    the same name. Each text is loaded in full, using memory linear in its length.
    """
    spark = docs.sparkSession
    inputs = AliasedInput(docs)
    limit_arrow_batch_size(spark)
    vocabulary = sorted(
        {word for notice in notices for word in split_words(notice.text)}
    )
    rows = inputs.rows.withColumn("digest", digest(inputs["text"]))
    with StagingArea(spark) as staging:
        tokenized = staging.store(
            rows.select(
                "digest", _to_token_ids(inputs["text"], vocabulary).alias("tokens")
            )
        )
        ranks = _ranks(tokenized, vocabulary)
        index = [
            entry
            for notice in notices
            for entry in _build_prefix_entries(notice, ranks)
        ]
        if not 0 < sum(len(entry["template"]) for entry in index) <= MAX_INDEX_WORDS:
            raise ValueError(
                f"the index must hold 1 to {MAX_INDEX_WORDS} words; give long notices as passages"
            )
        blocks = _blocks(
            tokenized, [OOV_TOKEN_ID, *(ranks[word] for word in vocabulary)], index
        )
        matches = _match_templates(
            blocks,
            create_small_df(spark, (entry.values() for entry in index), INDEX_SCHEMA),
        )
        agg_exprs = {
            "count": "count(n_words)",
            "n_words": "max(n_words)",
            "matches": "sort_array(collect_set(match))",
        }
        word_counts = tokenized.selectExpr("digest", "bigint(size(tokens)) AS n_words")
        scan_results = store(
            aggregate_by_keys(union_all([word_counts, matches]), ["digest"], agg_exprs)
        )
    return inputs.restore(
        attach(rows, scan_results, ["digest"], sizes=scan_results),
        n_words="n_words",
        matches="matches",
        labels=_resolve_labels(notices),
        score=F.coalesce(F.array_max("matches.score"), F.lit(0.0)),
    )


def split_words(text: str) -> list[bytes]:
    """Split a single text into words, using the same normalization as the scan."""
    return _split(pa.array([text]))[0].to_pylist()


def _resolve_labels(notices: Sequence[Notice]) -> Column:
    """Return the distinct labels of ``matches``, omitting any whose matches all end inside a narrower license match."""
    labels = "array_distinct(matches.label)"
    for broader_label in sorted(
        {notice.narrows for notice in notices if notice.narrows}
    ):
        is_narrower = is_in(
            "match.label",
            (notice.label for notice in notices if notice.narrows == broader_label),
        )
        spans = f"transform(filter(matches, match -> {is_narrower}), match -> sequence(match.first_word, match.last_word))"
        ends = f"filter(matches, match -> match.label = {literal(broader_label)}).last_word"
        has_standalone_match = f"size(array_except({ends}, flatten({spans}))) > 0"
        labels = f"filter({labels}, label -> label != {literal(broader_label)} OR {has_standalone_match})"
    return F.expr(labels)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the normalized words of all texts, and the word count of each text."""
    data, offsets = flatten_bytes(texts)
    words = WordSpans.of(split_bytes(BYTE_NORMALIZATION_TABLE.take(data), offsets))
    ends = np.cumsum(words.ends - words.starts)
    return (
        split_bytes(words.data[words.data != ord(" ")], np.append(0, ends)),
        words.counts,
    )


def _to_token_ids(text: Column, vocabulary: Sequence[bytes]) -> Column:
    """Map each word of a text to its 1-based vocabulary index, or to ``OOV_TOKEN_ID`` if it has none."""

    @F.arrow_udf("array<int>")
    def template_tokens(texts: pa.Array) -> pa.Array:
        words, counts = _split(texts)
        tokens = pc.index_in(words, pa.array([b"", *vocabulary], words.type)).fill_null(
            OOV_TOKEN_ID
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)).astype(np.int32), tokens
        )

    return template_tokens(text)


def _ranks(tokenized: DataFrame, vocabulary: Sequence[bytes]) -> dict[bytes, int]:
    """Rank template words from 1 by ascending corpus frequency. Other words cannot contribute to an overlap."""
    counts = dict(
        tokenized.selectExpr(f"explode(array_remove(tokens, {OOV_TOKEN_ID}))")
        .groupBy("col")
        .count()
        .collect()
    )
    rarest_first = sorted(
        enumerate(vocabulary, start=1), key=lambda entry: counts.get(entry[0], 0)
    )
    return {word: rank for rank, (_, word) in enumerate(rarest_first, start=1)}


def _build_prefix_entries(notice: Notice, ranks: dict[bytes, int]) -> list[dict]:
    """Build one ``INDEX_SCHEMA`` row per prefix (rarest) word of a notice. Any match contains at least one of them."""
    words = split_words(notice.text)
    required = split_words(notice.required)
    if not (words and set(required) <= set(words) and 0 < notice.threshold <= 1):
        raise ValueError(
            f"{notice} needs words, all required ones among them, and a threshold above 0 and at most 1"
        )
    template = sorted({ranks[word] for word in words})
    min_overlap = (
        len(template)
        if notice.verbatim
        else math.ceil(Fraction(str(notice.threshold)) * len(template))
    )
    return [
        {
            "stride": max(MIN_STRIDE, 1 << (len(words) - 1).bit_length()),
            "rank": rank,
            "left_in_template": len(template) - position,
            "needed": min_overlap,
            "template": template,
            "required": [ranks[word] for word in required],
            "phrase": [ranks[word] for word in words] if notice.verbatim else None,
            "label": notice.label,
        }
        for position, rank in enumerate(template[: len(template) - min_overlap + 1])
    ]


def _blocks(
    tokenized: DataFrame, rank_by_token: Sequence[int], index: Sequence[dict]
) -> DataFrame:
    """Return the blocks that contain a prefix word, with their ``stride``, ``start`` and ``words`` (as ranks)."""
    prefix_ranks = {entry["rank"] for entry in index}
    prefix_tokens = [
        token for token, rank in enumerate(rank_by_token) if rank in prefix_ranks
    ]

    def build_blocks_expr(stride: int) -> str:
        block = f"struct({stride} AS stride, start, slice(ranks, start + 1, {2 * stride}) AS words)"
        stride_prefix_ranks = array_literal(
            sorted({entry["rank"] for entry in index if entry["stride"] == stride})
        )
        blocks = f"transform(sequence(0, size(ranks), {stride}), start -> {block})"
        return f"filter({blocks}, block -> arrays_overlap(block.words, {stride_prefix_ranks}))"

    return (
        tokenized.filter(f"arrays_overlap(tokens, {array_literal(prefix_tokens)})")
        .selectExpr(
            "digest",
            f"transform(tokens, token -> {array_literal(rank_by_token)}[token]) AS ranks",
        )
        .selectExpr(
            "digest",
            f"inline({' || '.join(map(build_blocks_expr, sorted({entry['stride'] for entry in index})))})",
        )
    )


def _match_templates(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """Return every ``match`` between a block and a template. Each pair is verified once, at its rarest shared word."""
    word_sets = derive_columns(
        blocks,
        members=f"sort_array(array_distinct(array_remove(words, {OOV_TOKEN_ID})))",
    )
    candidates = (
        word_sets.selectExpr("*", "posexplode(members) AS (place, rank)")
        .join(F.broadcast(index), ["stride", "rank"])
        .filter(
            "size(members) >= needed AND least(size(members) - place, left_in_template) >= needed"
        )
    )
    verified = derive_columns(
        candidates, shared="array_intersect(members, template)"
    ).filter(
        "get(shared, 0) = rank AND size(shared) >= needed AND size(array_except(required, shared)) = 0"
    )
    # Blocks overlap by half, so report only phrases that start in a block's first half to avoid duplicates.
    phrase_starts = "filter(sequence(0, stride - 1), first -> slice(words, first + 1, size(phrase)) = phrase)"
    spans = f"""IF(phrase IS NULL, array(array(array_min(places), array_max(places))),
        transform({phrase_starts}, first -> array(first, first + size(phrase) - 1)))"""
    with_positions = derive_columns(
        verified,
        places="transform(words, (word, n) -> IF(array_contains(shared, word), n, NULL))",
    )
    match = "struct(label, start + span[0], start + span[1], size(shared) / size(template), phrase IS NOT NULL)"
    return derive_columns(with_positions, span=f"explode({spans})").selectExpr(
        "digest", f"cast({match} AS struct<{MATCH_SCHEMA}>) AS match"
    )
