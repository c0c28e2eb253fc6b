"""URL allowlist/blocklist filtering via equi-joins on hashed host/path candidates. Uses only built-in functions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.frames import AliasedInput, digest, null_to_empty
from hearthstat.llm.joins import attach
from hearthstat.llm.staging import StagingArea, store

URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
VERDICTS = ("allow", "block")


def filter_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    url_col: str = "url",
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best-matching ``rule``, and the resulting ``verdict``.

    ``rules_df`` has ``host``, ``path`` and ``verdict`` (allow or block) columns and can be any size. A rule matches
    its host and all subdomains when the URL path starts with the rule path. The longest rule wins; ties go to the
    longer host, then to block. Unmatched URLs get a null rule and the ``default`` verdict.

    Each distinct URL is expanded into the cross product of its host suffixes and path prefixes, limited to lengths
    that occur in the rules. Candidates are joined to the rules on the first ``prefix_bytes`` of their SHA-256, and
    matches are verified against the full digest.

    The host is the text from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate rows get the same
    verdict. In a rule, a null path is treated as empty, a missing host matches nothing, and an invalid verdict raises
    an error. Empty input returns an empty DataFrame. Input columns named like an output column are overwritten.
    """
    inputs = AliasedInput(pages_df)
    url = null_to_empty(inputs[url_col])
    parsed_df = inputs.rows.withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, URL_PARTS_PATTERN, 1)),
            "path": F.regexp_extract(url, URL_PARTS_PATTERN, 2),
        }
    )
    with StagingArea(pages_df.sparkSession) as staging:
        hashed_rules_df = staging.store(_hash_rules(rules_df, prefix_bytes))
        candidates_df = _expand_url_candidates(
            parsed_df.select("host", "path").distinct(), hashed_rules_df, prefix_bytes
        )
        matches_df = attach(candidates_df, hashed_rules_df, ["prefix"], "inner").filter(
            "digest = rule_digest"
        )
        best_matches_df = store(
            matches_df.groupBy("host", "path").agg(F.max("precedence").alias("winner"))
        )
    return inputs.restore(
        attach(parsed_df, best_matches_df, ["host", "path"]),
        host="host",
        path="path",
        rule="winner.rule",
        verdict=F.coalesce("winner.verdict", F.lit(default)),
    )


def _hash_rules(rules_df: DataFrame, prefix_bytes: int) -> DataFrame:
    rule = F.concat(_ascii_lower(F.col("host")), null_to_empty(F.col("path")))
    invalid_verdict_error = F.raise_error(
        F.lit("a rule's verdict must be allow or block")
    )
    verdict = F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict")).otherwise(
        invalid_verdict_error
    )
    host_length = F.length("host").alias("host_length")
    return rules_df.filter("host != ''").select(
        F.substring(digest(rule), 1, prefix_bytes).alias("prefix"),
        digest(rule).alias("rule_digest"),
        host_length,
        F.length(null_to_empty(F.col("path"))).alias("path_length"),
        F.struct(
            F.length(rule), host_length, rule.alias("rule"), verdict.alias("verdict")
        ).alias("precedence"),
    )


def _expand_url_candidates(
    urls_df: DataFrame, hashed_rules_df: DataFrame, prefix_bytes: int
) -> DataFrame:
    # Safe to collect: the number of distinct lengths is bounded by the length of the longest rule.
    lengths = hashed_rules_df.select(
        F.collect_set("host_length"), F.collect_set("path_length")
    ).first()
    host_lengths, path_lengths = (
        F.lit(values).cast("array<int>") for values in lengths
    )
    return (
        urls_df.withColumn("suffix_length", F.explode(host_lengths))
        .filter(
            "suffix_length <= length(host) AND startswith(right('.' || host, suffix_length + 1), '.')"
        )
        .withColumn("prefix_length", F.explode(path_lengths))
        .filter("prefix_length <= length(path)")
        .withColumn(
            "digest",
            digest(F.expr("right(host, suffix_length) || left(path, prefix_length)")),
        )
        .select(
            "host",
            "path",
            "digest",
            F.substring("digest", 1, prefix_bytes).alias("prefix"),
        )
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
