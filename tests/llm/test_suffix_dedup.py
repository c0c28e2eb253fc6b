"""Test the column-wise BWT against sorted suffixes, and substring deduplication against a brute-force window scan."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from hearthstat.llm.collection_bwt import build_collection_bwt
from hearthstat.llm.queries import repeated_substring_removal
from hearthstat.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_checking_passthrough,
    random_text,
    sample,
)
from tests.support import to_sorted_tuples


def brute_force(rows, width):
    """Map each doc_id to its size in bytes, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                removed_mask[start : start + width] = True
            seen.add(window)
        spans = tuple(
            run.span() for run in re.finditer(b"\x01+", removed_mask.tobytes())
        )
        results[doc_id] = (
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return results


@pytest.mark.parametrize("block_entries", [1, 7, 1000])
@pytest.mark.parametrize(
    ("alphabet", "longest"), [(b"a", 9), (b"\x00\xff", 20), (b"abcdefg", 12)]
)
def test_bwt_matches_sorted_suffixes(tmp_path, block_entries, alphabet, longest):
    rng = random.Random(block_entries)
    strings = [
        bytes(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(25)
    ]
    bwt = build_collection_bwt(pa.array(strings), str(tmp_path), block_entries)
    suffix_ranks = bwt.suffix_rows(longest + 1)
    entries = sorted(
        (suffix_ranks[n, pos], s[pos:], (b"\0" + s)[pos])
        for n, s in enumerate(strings)
        for pos in range(len(s) + 1)
    )
    ranks, suffixes, symbols = map(list, zip(*entries))
    assert (
        ranks == list(range(len(entries)))
        and suffixes == sorted(suffixes)
        and bwt.symbols.tolist() == symbols
    )
    assert bwt.common_prefixes.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)),
    ]
    assert not any(tmp_path.iterdir())


def test_common_prefix_lengths_above_255_do_not_overflow(tmp_path):
    assert (
        build_collection_bwt(
            pa.array([b"ab" * 200, b"ab" * 170 + b"c"]), str(tmp_path)
        ).common_prefixes.max()
        == 398
    )


@pytest.mark.parametrize(("width", "collection_segments"), [(100, 10_000), (30, 12)])
def test_deduplication_matches_brute_force_on_edge_cases(
    documents, either_join, width, collection_segments
):
    passage = random_text(1, 80)
    phrase = random_text(2, 4)
    long_text = random_text(3, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        passage[:width],
        passage[: width - 1],
        long_text,
    ]
    texts += [
        "a" * width,
        "b" * (width + 1),
        "é語" * 300,
        long_text[131_000:131_400],
        f"{random_text(4, 30)}|{random_text(4, 30)}",
    ]
    texts += [
        f"{random_text(n, 9)} {passage[n : n + width - 10 + n]}#{phrase} {random_text(99 + n, 9)}"
        for n in range(5, 45)
    ]
    rows = [(900 - n, text) for n, text in enumerate(texts)]
    rows += [rows[11], rows[-1], (None, f"{passage} without an id")]
    result = collect_checking_passthrough(
        remove_repeated_substrings(documents(rows), width, collection_segments)
    )
    expected = brute_force(rows, width)
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in result
    )
    assert actual == Counter((doc_id, *expected[doc_id]) for doc_id, _ in rows)


def test_output_is_valid_utf8_and_duplicate_ids_keep_one_occurrence(documents):
    passage = random_text(5, 40)
    other_passage = random_text(6, 40)
    rows = [
        (1, f"{passage}é"),
        (2, f"x{passage}è!"),
        (3, None),
        (4, f"<{other_passage}"),
        (4, f">{other_passage}"),
    ]
    result = to_sorted_tuples(
        remove_repeated_substrings(documents(rows)).select(
            "doc_id", "text", "kept_bytes"
        )
    )
    assert result[1:3] == [(2, "x!", b"x\xa8!"), (3, None, b"")]
    assert sorted(len(text) for _, text, _ in result[3:]) == [1, len(other_passage) + 1]


def test_empty_table(documents):
    assert remove_repeated_substrings(documents([])).collect() == []


def test_sample_documents(spark, tiny_dir):
    expected = brute_force(sample(tiny_dir, "documents", "doc_id", "text"), 100)
    assert to_sorted_tuples(repeated_substring_removal(spark, tiny_dir)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in expected.items()
    ]
