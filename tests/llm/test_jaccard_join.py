"""Tests for near-duplicate grouping against a brute-force all-pairs comparison of shingle sets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from hearthstat.llm import jaccard_join
from hearthstat.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from hearthstat.llm.jaccard_join import group_near_duplicates
from hearthstat.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    collect_checking_passthrough,
    random_text,
    smallest_reachable,
)
from tests.support import assert_same_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force(rows, width, threshold):
    words = {doc_id: (text or "").encode().lower().split() for doc_id, text in rows}
    shingles = {
        n: {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for n, w in words.items()
    }
    min_jaccard = Fraction(str(threshold))
    edges = [
        (m, n)
        for (m, a), (n, b) in combinations(shingles.items(), 2)
        if a and len(a & b) >= min_jaccard * len(a | b)
    ]
    roots = smallest_reachable(shingles, edges)
    return Counter((n, len(shingles[n]), roots[n], n == roots[n]) for n, _ in rows)


def edited(text, rng, num_edits, vocabulary=10**9):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(vocabulary)}"
    return " ".join(words)


def test_clusters_chains_and_edge_cases_match_brute_force(documents, either_join):
    rng = random.Random(7)
    words = random_text(1, 300).split()
    long_text = random_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\nwords",
        "two words more",
        "É",
        "é",
    ]
    texts += [long_text, f"{long_text} x"]
    texts += [
        edited(random_text(seed, 80), rng, rng.randint(0, 3))
        for seed in range(10, 16)
        for _ in range(12)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 80, 8)]
    texts += [random_text(3, size) for size in (44, 54)] + [
        random_text(4, size) for size in (43, 54)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    rows += rows[20:23]
    result = collect_checking_passthrough(group_near_duplicates(documents(rows)))
    assert to_multiset(result, *RESULT_COLUMNS) == brute_force(rows, 5, 0.8)


@pytest.mark.parametrize(("width", "threshold", "fragments"), [(1, 0.6, 3), (2, 1, 1)])
def test_finds_edges_missed_by_leader_comparison(
    documents, width, threshold, fragments
):
    rows = [(n, random_text(n % 290, 5 + n % 5, vocabulary=22)) for n in range(300)]
    result = group_near_duplicates(
        documents(rows), width, threshold, fragments
    ).collect()
    assert to_multiset(result, *RESULT_COLUMNS) == brute_force(rows, width, threshold)


def test_large_near_duplicate_cluster_needs_linear_comparisons(documents, monkeypatch):
    rng = random.Random(8)
    pair_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    rows = [(n, edited(random_text(0, 150), rng, 1)) for n in range(1, 1500)]
    rows += [(None, rows[7][1]), (1, f"{rows[0][1]} under the same id")]
    result = group_near_duplicates(documents(rows)).collect()
    assert {row.component_id for row in result} == {1} and [
        row.doc_id for row in result if row.kept
    ] == [1]
    assert sum(pair_counts) < 5 * len(rows)


def test_handles_empty_input(documents):
    assert group_near_duplicates(documents([])).collect() == []


def test_sample_documents(spark, data_dir):
    expected = duckdb.read_parquet(f"{data_dir}/documents.parquet").query(
        "documents", NEAR_DUPLICATE_GROUPS_SQL
    )
    assert_same_rows(near_duplicate_groups(spark, data_dir), expected.to_arrow_table())
