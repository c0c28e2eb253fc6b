"""Test quality metrics against a reference implementation, and host filtering against hand-written cases."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthstat.llm.quality_rules import (
    QUALITY_METRICS,
    apply_quality_rules,
    fit_beta_prior,
    compute_text_metrics,
)
from hearthstat.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    collect_checking_passthrough,
    random_text,
    sample,
    words_of,
)

SOURCED_DOCS_SCHEMA = "doc_id bigint, text string, source string"
TEXT_FRAGMENTS = [
    "a",
    "é",
    "#",
    "\0",
    "\xa0",
    "abcdefghijklmnopq",
    "abcdefghijklmnopr",
    " ",
    " ",
    "\n",
    "\r",
    "\x0b",
    "\x1c",
]


def measures(text, ngram_size=8):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(ngram_size)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def expected_quality_metrics(text):
    n_words, *_, n_repeat_words = metrics = measures(text)
    return *metrics, n_words < 20 or 100 * n_repeat_words > 30 * n_words


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join), max_size=4
    ),
    st.integers(1, 3),
)
def test_text_metrics_match_reference(texts, ngram_size):
    actual = compute_text_metrics(
        pa.array([text.encode() for text in texts], pa.binary()), ngram_size
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        measures(text, ngram_size) for text in texts
    ]


def test_edge_case_texts_and_threshold_boundaries(with_clashes):
    repeated = f"{random_text(1, 15)} between {random_text(1, 15)}"
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(2, 19),
        random_text(2, 20),
        f"{repeated} {random_text(3, 69)}",
        f"{repeated} {random_text(3, 68)}",
    ]
    rows = [
        (n, text, None) for n, text in enumerate([*texts, random_text(4, 400_000)])
    ] + [(None, texts[6], "")] * 2
    result = collect_checking_passthrough(
        apply_quality_rules(with_clashes(SOURCED_DOCS_SCHEMA, rows))
    )
    assert to_multiset(result, "doc_id", *QUALITY_METRICS, "base_failed") == Counter(
        (n, *expected_quality_metrics(text)) for n, text, _ in rows
    )
    assert {row.doc_id for row in result if row.kept} == {6, 7, 9, None}
    assert all(row.host_failure_rate is None for row in result)


def test_smoothed_failure_rate_rejects_spam_host_but_not_small_host(table, either_join):
    rng = random.Random(5)
    hosts = {f"site{n}": (rng.randint(1, 5), 30) for n in range(30)} | {
        "spam": (270, 30),
        "small": (2, 1),
    }
    rows = [
        (0, text, host)
        for host, (n_failed, n_passed) in hosts.items()
        for text in ["short"] * n_failed + [random_text(0, 30)] * n_passed
    ]
    result = apply_quality_rules(
        table(SOURCED_DOCS_SCHEMA, rows).repartition(4)
    ).collect()
    assert {row.source for row in result if row.host_failed} == {"spam"}
    assert sum(row.kept for row in result) == 30 * 30 + 1

    n_failed, n_passed = np.transpose(list(hosts.values()))
    rates = n_failed / (n_failed + n_passed)
    sampling_noise = np.mean(1 / (n_failed + n_passed))
    correlation = (
        rates.var() / (rates.mean() * (1 - rates.mean())) - sampling_noise
    ) / (1 - sampling_noise)
    host_weights = (n_failed + n_passed) / (n_failed + n_passed + 1 / correlation - 1)
    smoothed_rates = dict(
        zip(hosts, host_weights * rates + (1 - host_weights) * rates.mean())
    )
    assert {row.source: row.host_failure_rate for row in result} == pytest.approx(
        smoothed_rates, rel=1e-5
    )


def test_fit_beta_prior_recovers_true_parameters(table):
    rng = np.random.default_rng(6)
    sizes = rng.integers(5, 200, 5000)
    hosts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()
    )
    assert fit_beta_prior(
        table("count bigint, failures bigint", hosts)
    ) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize("rows", [[], [(1, random_text(0, 30), "only")]])
def test_too_few_hosts_to_fit_prior(table, rows):
    assert [
        row.kept
        for row in apply_quality_rules(table(SOURCED_DOCS_SCHEMA, rows)).collect()
    ] == [True] * len(rows)


def test_sample_documents(spark, data_dir):
    expected = Counter(
        (doc_id, *expected_quality_metrics(text))
        for doc_id, text in sample(data_dir, "documents", "doc_id", "text")
    )
    result = quality_verdicts(spark, data_dir).collect()
    assert to_multiset(result, "doc_id", *QUALITY_METRICS, "base_failed") == expected
    assert all(row.kept != row.base_failed for row in result)
