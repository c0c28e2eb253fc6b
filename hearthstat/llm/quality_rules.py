"""Document-level quality rules, and host-level filtering based on each host's document failure rate."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.frames import AliasedInput, null_to_empty
from hearthstat.llm.joins import attach
from hearthstat.llm.staging import store
from hearthstat.llm.words import WordSpans, limit_arrow_batch_size

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Minimum and maximum prior strength, as an equivalent number of documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document and host quality checks.

    A document fails if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of them are in
    repeated n-grams of ``repeat_window`` words. A host fails if its smoothed failure rate exceeds
    ``max_host_failure_rate``.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_host_failure_rate: float = 0.5


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the full-text ``QUALITY_METRICS``, ``base_failed``, ``host_failure_rate``, ``host_failed`` and ``kept``.

    Each host's failure rate is shrunk towards the mean across hosts using the prior from ``fit_beta_prior``, so a few
    failures do not exclude a small host. A document is kept if neither it nor its host fails. Metrics are computed
    twice, for the host counts and for the result, and the texts are never materialized.

    Null texts have no words and fail. Documents with a null or empty host skip the host check and get a null rate.
    Duplicate rows count once per occurrence. Empty input returns an empty DataFrame, and output columns overwrite
    input columns of the same name. Each text is loaded in full, using memory linear in its length.
    """
    limit_arrow_batch_size(docs.sparkSession)
    inputs = AliasedInput(docs)
    with_metrics = inputs.rows.withColumns(
        {
            "host": null_to_empty(inputs[host].cast("string")),
            "measures": _text_metrics_column(inputs["text"], rules.repeat_window),
        }
    )
    n_words = F.col("measures.n_words")
    n_repeat_words = F.col("measures.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    counts = store(
        with_metrics.groupBy("host").agg(
            F.count("*").alias("count"), F.count_if(base_failed).alias("failures")
        )
    )

    host_counts = counts.filter("host != ''")
    prior_failures, prior_passes = fit_beta_prior(host_counts)
    rates = host_counts.select(
        "host",
        (
            (F.col("failures") + prior_failures)
            / (F.col("count") + prior_failures + prior_passes)
        ).alias("rate"),
    )
    host_failed = F.coalesce(F.col("rate") > rules.max_host_failure_rate, F.lit(False))
    return inputs.restore(
        attach(with_metrics, rates, ["host"], sizes=counts),
        **{name: f"measures.{name}" for name in QUALITY_METRICS},
        base_failed=base_failed,
        kept=~(base_failed | host_failed),
        host_failure_rate="rate",
        host_failed=host_failed,
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates and return it as (failure, pass) pseudo-counts.

    Uses the method of moments on each host's ``failures`` out of ``count``. Sampling variance is subtracted, and the
    remaining between-host variance sets the strength: similar rates across hosts give a strong prior.
    """
    mean, variance, mean_inverse_count = host_counts.selectExpr(
        "avg(failures / count)", "var_pop(failures / count)", "avg(1 / count)"
    ).first()
    if mean is None:
        return 1.0, 1.0
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    bernoulli_var = mean * (1 - mean)
    between_host_var = variance - bernoulli_var * mean_inverse_count
    strength = (
        bernoulli_var * (1 - mean_inverse_count) / between_host_var - 1
        if between_host_var > 0 and mean_inverse_count < 1
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    # Round away floating-point differences caused by the order in which tasks sum the moments.
    return round(mean * strength, 6), round((1 - mean) * strength, 6)


def compute_text_metrics(texts: pa.Array, repeat_window: int) -> pa.Array:
    """Compute the ``QUALITY_METRICS`` for each text.

    Counts words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an earlier line, and words in any
    n-gram of ``repeat_window`` words that occurs more than once. N-grams are compared by 64-bit hash.
    """
    words = WordSpans.of(texts)
    rows = []
    for text, n_words, ngram_hashes in zip(
        texts.to_pylist(), words.counts, words.ngrams(repeat_window)
    ):
        lines = [line for line in text.split(b"\n") if line.strip()]
        word_chars = len(text.translate(None, NON_WORD_BYTES))
        n_symbols = len(text) - len(text.translate(None, SYMBOLS))
        rows.append(
            (
                n_words,
                word_chars,
                n_symbols,
                len(lines) - len(set(lines)),
                _count_repeated_words(ngram_hashes, repeat_window),
            )
        )
    return pa.StructArray.from_arrays(
        list(np.array(rows, np.int64).reshape(-1, len(QUALITY_METRICS)).T),
        QUALITY_METRICS,
    )


def _count_repeated_words(ngram_hashes: np.ndarray, ngram_size: int) -> int:
    sorted_hashes = np.sort(ngram_hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    return (
        ngram_size
        + np.minimum(
            np.diff(np.flatnonzero(np.isin(ngram_hashes, duplicates))), ngram_size
        ).sum()
    )


def _text_metrics_column(text: Column, repeat_window: int) -> Column:
    @F.arrow_udf(", ".join(f"{name} bigint" for name in QUALITY_METRICS))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return compute_text_metrics(texts, repeat_window)

    return compute_metrics(null_to_empty(text).cast("binary"))
