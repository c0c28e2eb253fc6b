"""Test spelling variants against a brute-force search at edit distance 1. All misspellings are synthetic."""

import random
from collections import Counter

import pytest

from hearthstat.llm.spelling_variants import (
    group_spelling_variants,
    extract_word_occurrences,
)
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import to_sorted_tuples


def brute_force(occurrences, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word or "") >= min_length and n >= min_count
    }
    alphabet, results = {"", *"".join(counts)}, {}
    for word, n in sorted(counts.items(), key=lambda entry: -entry[1]):
        splits = [
            (word[:pos], word[pos + n_deleted :])
            for pos in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        neighbors = {
            edited
            for prefix, suffix in splits
            for char in alphabet
            if (edited := prefix + char + suffix) in counts
        } - {word}
        best = min(
            neighbors, key=lambda neighbor: (-counts[neighbor], neighbor), default=None
        )
        preferred_form = best if best and counts[best] >= 2 * n else None
        results[word] = (
            word,
            preferred_form,
            results[preferred_form][2] if preferred_form else word,
            n,
            len(neighbors),
            counts.get(preferred_form),
        )
    return sorted(results.values())


def test_extracts_latin_words_and_lowercases_only_ascii(documents):
    docs_df = documents([*enumerate(EDGE_CASE_TEXTS), (None, "ÉCOLE×2 it's")])
    words = to_sorted_tuples(extract_word_occurrences(docs_df, min_length=2))
    assert words == [
        (None, "it"),
        (None, "École×"),
        (4, "end"),
        (4, "Ünï"),
        (4, "çödé"),
    ]


def test_resolves_variant_chains_and_ties(with_clashes):
    counts = {
        "colour": 40,
        "colours": 20,
        "kolours": 10,
        "kolors": 3,
        "kolor": 2,
        "bread": 6,
        "broad": 6,
        "braad": 3,
    }
    words_df = with_clashes(
        "word string, n string",
        [(word, "other") for word in Counter(counts).elements()],
    )
    assert to_sorted_tuples(group_spelling_variants(words_df)) == [
        ("braad", "bread", "bread", 3, 2, 6),
        ("bread", None, "bread", 6, 2, None),
        ("broad", None, "broad", 6, 2, None),
        ("colour", None, "colour", 40, 1, None),
        ("colours", "colour", "colour", 20, 2, 40),
        ("kolors", "kolours", "colour", 3, 1, 10),
        ("kolours", "colours", "colour", 10, 2, 20),
    ]


def make_similar_words():
    rng = random.Random(3)
    words = [
        "".join(rng.choices("aaabé語🙂", k=rng.randint(1, 8))) for _ in range(2500)
    ]
    return [word for word in words for _ in range(int(rng.paretovariate(1.5)))] + [
        None,
        "",
        "a\0",
        "a\0",
    ]


def test_splitting_oversized_blocks_preserves_all_pairs(table, either_join):
    words = make_similar_words()
    result_df = group_spelling_variants(
        table("word string", zip(words)), min_length=1, min_count=1, block_words=20
    )
    assert to_sorted_tuples(result_df) == brute_force(words, min_length=1, min_count=1)


def test_unsplit_length_blocks_match_brute_force(table):
    words = make_similar_words()
    result_df = group_spelling_variants(
        table("word string", zip(words)), min_length=3, min_count=2, block_words=10_000
    )
    assert to_sorted_tuples(result_df) == brute_force(words, min_length=3, min_count=2)


def test_very_long_words(documents):
    word = "ab" * 50_000
    docs_df = documents(
        [(1, " ".join([word] * 6 + [word[1:], word[:-1] + "c", word[::-1] + "cc"] * 3))]
    )
    actual = {
        row.word: (row.form, row.n_near)
        for row in group_spelling_variants(extract_word_occurrences(docs_df)).collect()
    }
    assert actual == {
        word: (None, 2),
        word[1:]: (word, 1),
        word[:-1] + "c": (word, 1),
        word[::-1] + "cc": (None, 0),
    }


def test_empty_table(documents):
    assert (
        group_spelling_variants(extract_word_occurrences(documents([]))).collect() == []
    )


def test_rejects_dominance_ratio_of_one(table):
    with pytest.raises(ValueError, match="more frequent"):
        group_spelling_variants(table("word string", []), dominance=1)
