"""Five-stage ``hearthstat.llm`` pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve their input columns, regardless of
column names. Every stage returns empty output for empty input, and long texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.llm.frames import AliasedInput
from hearthstat.llm.jaccard_join import group_near_duplicates
from hearthstat.llm.line_dedup import remove_repeated_chunks
from hearthstat.llm.packing import pack_pieces
from hearthstat.llm.quality_rules import QualityRules, apply_quality_rules
from hearthstat.llm.queries import SEQUENCE_TOKENS, split_documents, read_table
from hearthstat.llm.staging import StagingArea
from hearthstat.llm.suffix_dedup import remove_repeated_substrings

# Columns read by the operators. Other columns pass through under aliases, so operator output cannot overwrite them.
INPUT_COLUMNS = ("doc_id", "text", "source")
MIN_WORDS_FILTER = rf"regexp_count(text, '\\S+') >= {QualityRules.min_words}"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules (including null and empty texts) or whose source mostly fails them.

    Documents without a source are evaluated individually. Duplicate rows all count and are kept or dropped together.
    """
    inputs = AliasedInput(docs, INPUT_COLUMNS)
    return inputs.restore(apply_quality_rules(inputs.rows).filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate blocks of lines, and drop documents that become too short as a result.

    Each block is kept in the document with the lowest doc_id (nulls last). Null and empty texts pass through.
    Duplicate rows get identical edits.
    """
    inputs = AliasedInput(docs, INPUT_COLUMNS)
    cleaned = remove_repeated_chunks(inputs.rows).filter(
        f"n_removed_chunks = 0 OR {MIN_WORDS_FILTER}"
    )
    return _select_with_updated_n_chars(inputs, cleaned)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by Jaccard similarity of five-word shingles, with a threshold of 0.8.

    Each group keeps its lowest doc_id (nulls last), and documents without words are kept.
    Duplicate rows are reduced to one.
    """
    inputs = AliasedInput(docs, INPUT_COLUMNS)
    deduplicated = group_near_duplicates(
        inputs.rows, shingle_words=5, threshold=0.8
    ).filter("kept")
    # Duplicate rows all pass the filter above. Check ids first to avoid shuffling the full text when there are none.
    if not inputs.rows.groupBy("doc_id").count().filter("count > 1").isEmpty():
        deduplicated = deduplicated.dropDuplicates(["doc_id", "text"])
    return inputs.restore(deduplicated)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 100 bytes, and drop documents that become too short as a result.

    Each passage is kept in the document with the lowest doc_id (nulls last). Null and empty texts pass through.
    Duplicate rows get identical edits.
    """
    inputs = AliasedInput(docs, INPUT_COLUMNS)
    cleaned = remove_repeated_substrings(inputs.rows, min_bytes=100).filter(
        f"size(removed_spans) = 0 OR {MIN_WORDS_FILTER}"
    )
    return _select_with_updated_n_chars(inputs, cleaned)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece, with its ids, a position in a sequence.

    Null text is treated as empty. Duplicate rows are packed once per occurrence.
    """
    return pack_pieces(split_documents(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging intermediate results as Parquet."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    staged = []
    with StagingArea(spark) as staging:
        for _, stage in cleaning_stages:
            docs = staging.store(stage(spark, docs, sf_dir))
            staging.discard(*staged)
            staged = [docs]
        # Packing materializes its own result, so it stays valid after the staging tables are cleaned up.
        return last_stage(spark, docs, sf_dir)


def _select_with_updated_n_chars(inputs: AliasedInput, cleaned: DataFrame) -> DataFrame:
    """Restore the input columns, recomputing ``n_chars`` from the cleaned text if the input has that column."""
    overrides = (
        {"n_chars": F.length("text").cast("bigint")} if "n_chars" in inputs else {}
    )
    return inputs.restore(cleaned, **overrides)
