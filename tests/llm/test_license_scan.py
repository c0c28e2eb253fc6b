"""Tests for the license scan's filtered join against a brute-force comparison of every block and template."""

import random
import re
from collections import Counter

import pytest

from hearthstat.llm.license_notices import NOTICES, Notice
from hearthstat.llm.license_scan import scan_licenses
from hearthstat.llm.queries import license_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_checking_passthrough,
    random_text,
    sample,
)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(text, notices=NOTICES):
    words, matches = tokenize(text), set()
    for notice in notices:
        template = tokenize(notice.text)
        if notice.verbatim:
            starts = [
                n for n in range(len(words)) if words[n : n + len(template)] == template
            ]
            matches |= {
                (notice.label, n, n + len(template) - 1, 1.0, True) for n in starts
            }
            continue
        stride = next(size for size in (8, 16, 32, 64) if size >= len(template))
        template_words = set(template)
        for start in range(0, len(words), stride):
            overlap = template_words.intersection(
                block := words[start : start + 2 * stride]
            )
            if len(overlap) / len(
                template_words
            ) >= notice.threshold and overlap.issuperset(tokenize(notice.required)):
                positions = [
                    start + n for n, word in enumerate(block) if word in overlap
                ]
                matches.add(
                    (
                        notice.label,
                        positions[0],
                        positions[-1],
                        len(overlap) / len(template_words),
                        False,
                    )
                )
    return sorted(matches)


def expected_labels(matches, notices=NOTICES):
    suppressed = {
        (notice.narrows, position)
        for notice in notices
        for label, first, last, *_ in matches
        if label == notice.label
        for position in range(first, last + 1)
    }
    return sorted(
        {label for label, _, last, *_ in matches if (label, last) not in suppressed}
    )


def assert_equals_brute_force(docs_df, notices=NOTICES):
    rows = collect_checking_passthrough(scan_licenses(docs_df, notices))
    assert len(rows) == docs_df.count()
    for row in rows:
        expected = brute_force(row.text, notices)
        assert list(map(tuple, row.matches)) == expected and row.n_words == len(
            tokenize(row.text)
        )
        assert row.labels == expected_labels(expected, notices)
        assert row.score == max((match[3] for match in expected), default=0)
    return rows


def test_labels_match_hand_computed_examples(documents):
    labels_by_text = {
        "Released UNDER the\nMIT-License.": ["mit"],
        "the MIT license, under which": [],
        "under the MIT licenseé": [],
        "This program is licensed to you under the GNU Public License.": ["gpl"],
        "Licensed under the Mozilla Public License, Version 2.0": [],
        "CC_BY_NC; all rights are reserved": ["all-rights-reserved", "cc-by-nc"],
    }
    assert {
        row.text: row.labels
        for row in assert_equals_brute_force(documents(enumerate(labels_by_text)))
    } == labels_by_text


def test_restrictive_license_suppresses_overlapping_permissive_label(documents):
    permissive = "licensed under a Creative Commons Attribution 4.0 License"
    restrictive = permissive.replace(
        "Attribution", "Attribution-NonCommercial-ShareAlike"
    )
    labels_by_text = {
        f"{random_text(n, n)} {restrictive} {random_text(n, 9)}": [
            "cc-by-nc",
            "cc-by-sa",
        ]
        for n in range(17)
    }
    labels_by_text |= {
        permissive: ["cc-by"],
        f"{permissive} {random_text(0, 20)} {restrictive}": [
            "cc-by",
            "cc-by-nc",
            "cc-by-sa",
        ],
    }
    assert {
        row.text: row.labels
        for row in assert_equals_brute_force(documents(enumerate(labels_by_text)))
    } == labels_by_text


def test_finds_notices_at_varying_offsets_with_edge_case_rows(documents, either_join):
    texts = [
        f"{random_text(n, n)} {notice.text} {random_text(n, n % 3)}"
        for notice in NOTICES
        for n in range(0, 34, 3)
    ]
    long_text = " ".join(f"{random_text(n, 97)} cc by nc" for n in range(1000))
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, long_text, "cc by nc " * 50]),
        *[(None, texts[0])] * 9,
    ]
    rows_by_text = {row.text: row for row in assert_equals_brute_force(documents(rows))}
    assert (
        all(rows_by_text[text].score == 1 for text in texts)
        and len(rows_by_text[long_text].matches) == 1000
    )


def test_filters_have_no_false_negatives_near_threshold(documents):
    rng = random.Random(1)
    notices = [
        Notice(
            f"n{n}", random_text(n, 2 + n, 40), threshold=rng.choice([0.5, 0.6, 0.8])
        )
        for n in range(24)
    ]
    notices.append(Notice("echo", "w1 w1", verbatim=True))
    texts = [
        random_text(100 + n, rng.randint(0, 150), rng.choice([3, 40, 90]))
        for n in range(60)
    ]
    assert (
        sum(
            len(row.matches)
            for row in assert_equals_brute_force(documents(enumerate(texts)), notices)
        )
        > 500
    )


def test_handles_empty_input(documents):
    assert scan_licenses(documents([])).collect() == []


@pytest.mark.parametrize(
    "notices",
    [[], [Notice("x", "...")], [Notice("x", "a b", "c")], [Notice("x", "a", "", 0)]],
)
def test_rejects_invalid_notices(documents, notices):
    with pytest.raises(ValueError, match="words"):
        scan_licenses(documents([]), notices)


def test_sample_documents(spark, data_dir):
    expected = []
    for doc_id, text in sample(data_dir, "documents", "doc_id", "text"):
        matches = brute_force(text)
        verbatim_matches = [match for match in matches if match[4]]
        starts = [match[1] for match in verbatim_matches]
        verbatim_stats = (
            len(verbatim_matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        labels = (
            ",".join(expected_labels(subset)) for subset in (verbatim_matches, matches)
        )
        expected.append(
            (
                doc_id,
                len(tokenize(text)),
                *verbatim_stats,
                *labels,
                max((m[3] for m in matches), default=0),
            )
        )
    assert Counter(map(tuple, license_labels(spark, data_dir).collect())) == Counter(
        expected
    )
    assert {"mit", "apache-2", "cc-by-nc", "gpl"} <= {row[-2] for row in expected}
