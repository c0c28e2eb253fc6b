"""Near-duplicate grouping with an exact, vertically partitioned Jaccard self-join on word shingles.

The shingle hash space is range-partitioned into *fragments*, and each text into one *segment* per fragment. The
overlap of two texts is computed per fragment and summed per pair (Rong et al., "Fast and scalable distributed set
similarity joins for big data analytics", 2017). Three lossless filters prune the candidate pairs:

1. A text with too many shingles unique to it, counted in the low end of the hash space only, cannot match any other.
2. Matching texts share one of their rarest shingles, early enough in both to reach the required overlap.
3. Texts that are already connected need no comparison. Each text is first compared with one leader per rare
   shingle, which connects a large near-duplicate cluster in linear time, and then only with texts of other components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.llm.components import connected_components
from hearthstat.llm.frames import (
    AliasedInput,
    digest,
    deduplicate_texts,
    id_sort_key,
    filter_unique_keys,
)
from hearthstat.llm.joins import attach, salted_join
from hearthstat.llm.staging import StagingArea, store
from hearthstat.llm.words import WordSpans, limit_arrow_batch_size
from hearthstat.operators.columns import derive_columns

# Fraction of the hash space probed for unique shingles, as a multiple of the fraction that a matching text may have.
PROBE_FACTOR = Fraction(8, 5)
MAX_HASH = 2**64 - 1


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, fragments: int = 4
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum doc_id) and ``kept`` (true for that doc).

    A text's shingle set holds the 64-bit hashes of its distinct ``shingle_words``-word n-grams, with ASCII letters
    lowercased; a shorter text forms one shingle. Two documents match if their Jaccard similarity is at least
    ``threshold``.

    A text that is null or has no words has an empty set and matches nothing, not even its exact duplicates. Null ids
    sort last. Rows with the same doc_id and text are one document and get the same result; if distinct texts share the
    component's id, only one is kept. Empty input gives empty output, and input columns named like an output column are
    replaced. Each text is loaded whole, using memory linear in its length.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    limit_arrow_batch_size(docs.sparkSession)
    inputs = AliasedInput(docs)
    similarity = Fraction(str(threshold)).limit_denominator(10**6)
    with StagingArea(docs.sparkSession) as staging:
        texts = staging.store(deduplicate_texts(inputs))
        isolated = staging.store(_find_isolated_texts(texts, shingle_words, similarity))
        candidate_texts = attach(
            texts, isolated.select("text_id"), ["text_id"], "left_anti"
        )
        segments = staging.store(
            _build_segments(candidate_texts, shingle_words, fragments)
        )
        components = _find_components(segments, similarity, fragments, staging)
        sizes = isolated.union(
            segments.filter("fragment = 0").select("text_id", "size")
        )
        groups = store(
            _assign_component_ids(
                texts.drop("text").join(sizes, "text_id"), components, staging
            )
        )

    keyed = inputs.rows.withColumn("digest", digest(inputs["text"]))
    rows = attach(
        keyed,
        groups.drop("copies"),
        ["digest"],
        sizes=groups.selectExpr("digest", "copies AS count"),
    )
    is_empty = F.col("size") == 0
    return inputs.restore(
        rows,
        n_shingles="size",
        component_id=F.when(is_empty, inputs["doc_id"]).otherwise(
            F.col("component_id")
        ),
        kept=is_empty
        | (F.col("leads") & inputs["doc_id"].eqNullSafe(F.col("component_id"))),
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int, max_hash: int = MAX_HASH
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's sorted distinct shingles up to ``max_hash``, and the size of its full shingle set."""
    sets, sizes = [], []
    for shingles in map(
        np.sort, WordSpans.of(texts, fold_case=True).ngrams(shingle_words)
    ):
        distinct_shingles = np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )
        sets.append(
            distinct_shingles[
                : distinct_shingles.searchsorted(np.uint64(max_hash), "right")
            ]
        )
        sizes.append(len(distinct_shingles))
    return sets, np.array(sizes, np.int64)


def _find_isolated_texts(
    texts: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Return the ``text_id`` and ``size`` of texts with too many shingles unique to them to match any other text."""
    max_distance = 1 - similarity
    max_probe_hash = int(
        min(max(PROBE_FACTOR * max_distance, Fraction(1, 20)), 1) * MAX_HASH
    )

    def emit_probe_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, sizes = _build_shingle_sets(
                batch["text"], shingle_words, max_probe_hash
            )
            text_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
            shingles = np.concatenate(sets).view(np.int64)
            text_ids = batch["text_id"].take(text_indices)
            yield pa.record_batch(
                {"shingle": shingles, "text_id": text_ids, "size": sizes[text_indices]}
            )

    rows = texts.select("text_id", "text").mapInArrow(
        emit_probe_shingles, "shingle long, text_id long, size long"
    )
    unique_counts = (
        filter_unique_keys(rows, "shingle").groupBy("text_id", "size").count()
    )
    return unique_counts.filter(
        f"count * {max_distance.denominator} > size * {max_distance.numerator}"
    ).drop("count")


def _build_segments(texts: DataFrame, shingle_words: int, fragments: int) -> DataFrame:
    """Return one row per text and ``fragment``, with that fragment's ``shingles`` and the ``size`` of the full set."""
    pivots = np.array(
        [MAX_HASH * fragment // fragments for fragment in range(1, fragments + 1)],
        np.uint64,
    )

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, sizes = _build_shingle_sets(batch["text"], shingle_words)
            text_indices = np.repeat(np.arange(len(sets)), fragments)
            ends = (np.cumsum(sizes) - sizes)[text_indices] + np.concatenate(
                [s.searchsorted(pivots, "right") for s in sets]
            )
            yield pa.record_batch(
                {
                    "text_id": batch["text_id"].take(text_indices),
                    "size": sizes[text_indices],
                    "fragment": np.tile(
                        np.arange(fragments, dtype=np.int32), len(sets)
                    ),
                    "shingles": pa.ListArray.from_arrays(
                        np.append(0, ends), np.concatenate(sets).view(np.int64)
                    ),
                }
            )

    schema = "text_id long, size long, fragment int, shingles array<long>"
    return texts.select("text_id", "text").mapInArrow(split_into_segments, schema)


def _find_components(
    segments: DataFrame, similarity: Fraction, fragments: int, staging: StagingArea
) -> DataFrame:
    """Compute the connected components of the graph of matching texts."""

    def find_edges(candidates: DataFrame) -> DataFrame:
        return _verified(candidates, segments, similarity, fragments)

    prefixes = staging.store(_build_prefix_index(segments, similarity, staging))
    # A shingle's leader is the text with the smallest fraction of rarer shingles, i.e. the closest to a common source.
    leader = F.min(F.struct(F.expr("-rest / size"), "text_id", "size", "rest"))
    leaders = prefixes.groupBy("shingle").agg(
        leader.alias("other"), F.count("*").alias("count")
    )
    leaders = staging.store(leaders.filter("count > 1"))
    with_leaders = attach(prefixes, leaders, ["shingle"], "inner", sizes=leaders)
    leader_pairs = staging.store(_apply_positional_filter(with_leaders, similarity))
    components = connected_components(find_edges(leader_pairs), staging)

    labelled = attach(prefixes, components.toDF("text_id", "root"), ["text_id"])
    cross_component = _find_cross_component_candidates(
        derive_columns(labelled, root="coalesce(root, text_id)"), similarity, staging
    )
    remaining = staging.store(
        _apply_positional_filter(cross_component, similarity).join(
            leader_pairs, leader_pairs.columns, "left_anti"
        )
    )
    if remaining.isEmpty():
        return components
    return connected_components(components.union(find_edges(remaining)), staging)


def _build_prefix_index(
    segments: DataFrame, similarity: Fraction, staging: StagingArea
) -> DataFrame:
    """Index each text's rarest shared shingles. ``rest`` is the suffix length from that shingle on, rarest first."""
    rows = segments.select("text_id", "size", F.explode("shingles").alias("shingle"))
    shared_counts = staging.store(rows.groupBy("shingle").count().filter("count > 1"))
    frequency_window = Window.partitionBy("text_id").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    return (
        salted_join(rows, shared_counts, ["shingle"], sizes=shared_counts)
        .select(
            "shingle",
            "text_id",
            "size",
            F.row_number().over(frequency_window).cast("bigint").alias("rest"),
        )
        .filter(f"rest * {similarity.denominator} >= size * {similarity.numerator}")
    )


def _find_cross_component_candidates(
    prefixes: DataFrame, similarity: Fraction, staging: StagingArea
) -> DataFrame:
    """Pair each prefix entry with every ``other`` entry of its shingle that has a different ``root`` and is no larger.

    Members of a shingle's largest component are only joined to entries outside it, never to each other.
    """
    component_counts = prefixes.groupBy("shingle", "root").count().groupBy("shingle")
    shingle_stats = component_counts.agg(
        F.max(F.struct("count", "root"))["root"].alias("main"),
        F.count("*").alias("roots"),
    )
    entries = attach(
        prefixes,
        staging.store(shingle_stats.filter("roots > 1").drop("roots")),
        ["shingle"],
        "inner",
    )
    entries = staging.store(derive_columns(entries, inside="root = main"))
    smaller_side = entries.filter(
        _meets_jaccard_threshold(F.col("rest"), 2 * F.col("size"), similarity)
    ).selectExpr(
        "shingle",
        "explode(IF(inside, array(false), array(false, true))) AS inside",
        "struct(text_id, size, rest, root) AS other",
    )
    return salted_join(entries, smaller_side, ["shingle", "inside"]).filter(
        "root != other.root AND (other.size < size OR other.size = size AND other.text_id < text_id)"
    )


def _apply_positional_filter(matches: DataFrame, similarity: Fraction) -> DataFrame:
    """Keep the pairs that could meet the threshold if the shingle they joined on were their rarest shared one."""
    can_match = _meets_jaccard_threshold(
        F.least("rest", "other.rest"), F.col("size") + F.col("other.size"), similarity
    )
    pairs = matches.filter(can_match & (F.col("text_id") != F.col("other.text_id")))
    return pairs.selectExpr(
        "least(text_id, other.text_id) AS a", "greatest(text_id, other.text_id) AS b"
    ).distinct()


def _verified(
    pairs: DataFrame, segments: DataFrame, similarity: Fraction, fragments: int
) -> DataFrame:
    """Return the candidate pairs whose overlap, summed over all fragments, meets the Jaccard threshold."""
    pair_fragments = pairs.selectExpr(
        "*", f"explode(sequence(0, {fragments - 1})) AS fragment"
    )
    joined = pair_fragments
    for side in pairs.columns:
        side_segments = segments.toDF(
            side, f"{side}_size", "fragment", f"{side}_shingles"
        )
        needed_segments = attach(
            side_segments, pairs.select(side).distinct(), [side], "left_semi"
        )
        joined = salted_join(
            joined,
            needed_segments,
            [side, "fragment"],
            sizes=pair_fragments.groupBy(side, "fragment").count(),
        )
    partial_overlap = F.size(F.array_intersect("a_shingles", "b_shingles"))
    overlaps = joined.groupBy("a", "b", "a_size", "b_size").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    return overlaps.filter(
        _meets_jaccard_threshold(
            F.col("overlap"), F.col("a_size") + F.col("b_size"), similarity
        )
    ).select("a", "b")


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, similarity: Fraction
) -> Column:
    return (
        overlap * similarity.denominator
        >= (total_size - overlap) * similarity.numerator
    )


def _assign_component_ids(
    texts: DataFrame, components: DataFrame, staging: StagingArea
) -> DataFrame:
    """Label each text with its component's minimum doc_id. ``leads`` marks the text of that representative document."""
    labelled = texts.join(components.toDF("text_id", "root"), "text_id", "left")
    labelled = staging.store(derive_columns(labelled, root="coalesce(root, text_id)"))
    first_doc = F.min(F.struct(id_sort_key(F.col("first_id")), "digest", "first_id"))
    representatives = labelled.groupBy("root").agg(
        first_doc.alias("first"), F.count("*").alias("count")
    )
    representatives = staging.store(representatives.filter("count > 1"))
    return attach(
        labelled, representatives, ["root"], sizes=representatives
    ).selectExpr(
        "digest",
        "copies",
        "size",
        "coalesce(first.first_id, first_id) AS component_id",
        "coalesce(first.digest = digest, true) AS leads",
    )
