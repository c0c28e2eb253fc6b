"""Queries that run each operator on a full table from a data directory and return a compact report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.llm.bpe import decode_ids, encode_texts, read_ranks
from hearthstat.llm.embedding_dedup import group_similar_vectors
from hearthstat.llm.jaccard_join import group_near_duplicates
from hearthstat.llm.joins import attach
from hearthstat.llm.license_scan import scan_licenses
from hearthstat.llm.line_dedup import remove_repeated_chunks
from hearthstat.llm.packing import tokenize_and_split, pack_pieces
from hearthstat.llm.perplexity import filter_by_perplexity, train_on_trusted
from hearthstat.llm.quality_rules import QUALITY_METRICS, apply_quality_rules
from hearthstat.llm.sharding import shuffle_into_shards
from hearthstat.llm.suffix_dedup import remove_repeated_substrings
from hearthstat.llm.token_memo import resolve_tokenizer_path
from hearthstat.llm.url_filter import filter_urls
from hearthstat.runtime import create_small_df
from hearthstat.sources.inputs import input_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SHARDS = 16

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(input_path(data_dir, table))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token IDs and decoded bytes."""
    ranks = read_ranks(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    encoded = encode_texts(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id", "ids"
    )
    return decode_ids(encoded, ranks).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label by cosine similarity of at least 0.93, marking one per group as kept."""
    groups = group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )
    return groups.select(
        "vec_id", "n_links", F.col("component_id").cast("bigint"), "kept"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against ``URL_RULES``. URLs that match no rule are allowed."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return filter_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate blocks of lines removed, along with removal counts."""
    cleaned = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_removed_lines", "n_removed_chunks", "text"
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token IDs."""
    pieces = split_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def split_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces of at most ``SEQUENCE_TOKENS`` tokens, with their ``ids`` and a CRC-32 checksum."""
    pieces = tokenize_and_split(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pieces.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32", "ids"
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a trigram model trained on those labelled good and non-toxic; the worst 10% are not kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    trusted_ids = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
        .distinct()
    )
    model = train_on_trusted(attach(docs, trusted_ids, ["doc_id"], "left_semi"))
    return filter_by_perplexity(docs, model).drop("text")


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 100 bytes, returning removal counts and a digest of the remaining text."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, with pass/fail flags for the document and its source."""
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        "host_failure_rate",
        "host_failed",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents in random order to ``SHARDS`` shards of equal row counts, and return a manifest of them."""
    return shuffle_into_shards(
        read_table(spark, data_dir, "documents"), SHARDS, output_dir
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document. The ``base`` matches are those whose phrase appears verbatim."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.expr("filter(matches, match -> match.verbatim)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_distinct(base.label), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )
