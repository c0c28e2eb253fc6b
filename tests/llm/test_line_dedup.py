"""Tests for content-defined line chunking, and for chunk deduplication against a sequential reference."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise, product

import pytest
import xxhash

from hearthstat.llm.line_dedup import (
    BASE,
    FORCED_CUT_FACTOR,
    MODULUS,
    split_line_chunks,
    remove_repeated_chunks,
)
from hearthstat.llm.queries import repeated_line_removal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    collect_checking_passthrough,
    random_text,
    sample,
)
from tests.support import get_physical_plan

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed_lines", "n_removed_chunks")
SPARK_HASH_SEED = 42


def spark_hash(text):
    return int.from_bytes(
        xxhash.xxh64(text.encode(), seed=SPARK_HASH_SEED).digest(), signed=True
    )


def split_into_chunks(lines, window, divisor):
    hashes = [0] * (window - 1) + list(map(spark_hash, lines))
    rolling_hashes = (
        sum(h * BASE**k for k, h in enumerate(hashes[n : n + window]))
        for n in range(len(lines))
    )
    hash_matches = [value % MODULUS % divisor == 0 for value in rolling_hashes]
    cut_points = [
        n + 1
        for n in range(1, len(lines) - 2)
        if hash_matches[n] and not hash_matches[n - 1]
    ]
    run_bounds = [0, *accumulate(len(list(group)) for _, group in groupby(lines))]
    runs = {(start, stop) for start, stop in pairwise(run_bounds) if stop - start > 1}
    starts = []
    for start, stop in pairwise(
        sorted(set(cut_points).intersection(run_bounds).union({0, len(lines)}, *runs))
    ):
        starts += range(
            start,
            max(stop - 1, start + 1),
            2 if (start, stop) in runs else FORCED_CUT_FACTOR * divisor,
        )
    return [tuple(lines[start:stop]) for start, stop in pairwise([*starts, len(lines)])]


def brute_force(rows, window=2, divisor=2):
    seen_chunks = set()
    seen_pairs = set()
    results = {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, start, chunk_ranges, pair_indices = (
            text.split("\n") if text else [],
            0,
            [],
            set(),
        )
        for chunk in split_into_chunks(lines, window, divisor):
            if chunk in seen_chunks and sum(bool(line.strip()) for line in chunk) > 1:
                chunk_ranges.append(range(start, start + len(chunk)))
            seen_chunks.add(chunk)
            start += len(chunk)
        pairs = list(pairwise(lines))
        for n, pair in enumerate(pairs):
            if pair in seen_pairs and all(map(str.strip, pair)):
                pair_indices |= {n, n + 1}
            seen_pairs.update(pairs[max(n - 1, 0) : n])
        seen_pairs.update(pairs)
        removed, pair_only = pair_indices.union(*chunk_ranges), pair_indices.difference(
            *chunk_ranges
        )
        deduped_text = (
            "\n".join(line for n, line in enumerate(lines) if n not in removed)
            if removed
            else text
        )
        results[doc_id] = (
            doc_id,
            deduped_text,
            len(lines),
            len(removed),
            len(chunk_ranges) + sum(n - 1 not in pair_only for n in pair_only),
        )
    return Counter(results[doc_id] for doc_id, _ in rows)


def test_insertions_shift_only_nearby_chunk_boundaries(table):
    lines = [random_text(n, 3) for n in range(400)]
    edited_lines = ["new first line", *lines[:200], "another", *lines[200:]]
    rows = split_line_chunks(
        table(
            "edited boolean, lines array<string>",
            [(False, lines), (True, edited_lines)],
        ),
        2,
        2,
    ).collect()
    before, after = (
        [row.chunk for row in rows if row.edited == is_edited]
        for is_edited in (False, True)
    )
    assert "\n".join(before) == "\n".join(lines) and len(before) > 60
    assert len(set(before) - set(after)) <= 4


@pytest.mark.parametrize(
    ("window", "divisor", "fingerprint_bits"), [(2, 2, 64), (3, 4, 2)]
)
def test_removes_duplicate_blocks_with_edge_case_rows(
    documents, either_join, window, divisor, fingerprint_bits
):
    rng = random.Random(4)
    footer = "\n".join(random_text(n, 4) for n in range(40))
    texts = [
        f"{random_text(n, rng.randint(1, 9)).replace(' ', chr(10))}\n{footer}"
        for n in range(100, 130)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\nb",
        "a\nb ",
        "\n".join([footer[::-1]] * 500),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (5, texts[5]), (None, footer)]
    result = collect_checking_passthrough(
        remove_repeated_chunks(documents(rows), window, divisor, fingerprint_bits)
    )
    assert to_multiset(result, *RESULT_COLUMNS) == brute_force(rows, window, divisor)
    assert all(
        (row.n_removed_lines > 20) == (row.doc_id > 0)
        for row in result
        if row.doc_id in range(30)
    )


def test_fully_removes_short_duplicate_blocks_among_unique_lines(documents):
    rows, expected = [], []
    for size, position in product(range(2, 9), range(4)):
        block = [f"shared {size} {position} {n}" for n in range(size)]
        for insert_at, num_removed in ((1, 0), (position, size)):
            unique_lines = [f"own {len(rows)} {n}" for n in range(3)]
            text = "\n".join(
                unique_lines[:insert_at] + block + unique_lines[insert_at:]
            )
            expected.append(
                (
                    len(rows),
                    "\n".join(unique_lines) if num_removed else text,
                    num_removed,
                )
            )
            rows.append((len(rows), text))
    result = remove_repeated_chunks(documents(rows)).collect()
    assert to_multiset(result, "doc_id", "text", "n_removed_lines") == Counter(expected)


def test_keeps_single_duplicate_lines_next_to_blank_lines(documents):
    texts = ["int f() {\n  stop();\n}\n\nint g;", "void h() {\n  run();\n}\n\nlong k;"]
    texts += [f"Part {n}.\n\nSummary\n\nEnd {n}." for n in range(20)]
    assert sorted(
        row.text
        for row in remove_repeated_chunks(documents(enumerate(texts))).collect()
    ) == sorted(texts)


def test_removes_duplicate_paragraphs_by_chunk_match(documents):
    paragraphs = "\n\n".join(random_text(n, 6) for n in range(60))
    rows = [(n, f"own {n}\n\n{paragraphs}") for n in range(2)]
    result = sorted(remove_repeated_chunks(documents(rows)).collect())
    assert to_multiset(result, *RESULT_COLUMNS) == brute_force(rows)
    assert result[0].n_removed_lines == 0 and result[1].n_removed_lines > 80


def test_breaks_doc_id_ties_by_lowest_text_hash(documents):
    texts = [f"own {n}\nshared\nblock" for n in range(3)]
    min_hash_text = min(texts, key=spark_hash)
    result = remove_repeated_chunks(documents([(7, text) for text in texts])).collect()
    assert {row.text for row in result} == {
        text if text == min_hash_text else text[:5] for text in texts
    }


def test_collapses_long_runs_of_identical_lines(documents):
    rows = [
        (0, "\n".join(["again"] * 1000)),
        (1, "\n".join(["head", *["more"] * 1001, "foot"])),
    ]
    result = remove_repeated_chunks(documents(rows)).collect()
    assert to_multiset(result, *RESULT_COLUMNS) == Counter(
        [
            (0, "again\nagain", 1000, 998, 499),
            (1, "head\nmore\nmore\nfoot", 1003, 999, 499),
        ]
    )


def test_caps_chunk_size_when_no_hash_boundary_is_found(table):
    texts = [(n, [f"tick {n}", f"tock {n}"] * 100) for n in range(20)]
    chunks = split_line_chunks(
        table("n int, lines array<string>", texts), 2, 2
    ).collect()
    sizes = [row.end_line - row.first_line for row in chunks]
    assert sum(sizes) == 20 * 200 and max(sizes) <= 17


def test_low_cardinality_lines_match_brute_force(documents):
    rng = random.Random(7)
    texts = [
        rng.choices(["", f"a{n // 2}", f"b{n // 3}"], k=rng.randint(1, 40))
        for n in range(300)
    ]
    rows = list(enumerate(map("\n".join, texts)))
    assert to_multiset(
        remove_repeated_chunks(documents(rows)).collect(), *RESULT_COLUMNS
    ) == brute_force(rows)


def test_handles_empty_input(documents):
    assert remove_repeated_chunks(documents([])).collect() == []


def test_sample_documents(spark, data_dir):
    result = repeated_line_removal(spark, data_dir)
    assert to_multiset(result.collect(), *RESULT_COLUMNS) == brute_force(
        sample(data_dir, "documents", "doc_id", "text")
    )
    assert "Python" not in get_physical_plan(result)
