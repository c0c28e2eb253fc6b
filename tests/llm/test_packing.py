"""Tests for the knapsack solver, the configuration LP and sequence packing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hearthstat.llm.configuration_lp import (
    find_best_configuration,
    pack_best_fit_decreasing,
    plan_packing,
    solve_covering_lp,
)
from hearthstat.llm.json_tokenizer import to_tiktoken_encoding
from hearthstat.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from hearthstat.llm.queries import PACKING_TOKENIZER, sequence_packing
from hearthstat.llm.token_memo import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    collect_checking_passthrough,
    random_text,
    sample,
)
from tests.support import to_sorted_tuples


def expected_pieces(rows, capacity, tokenizer_file=PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_file)))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            yield doc_id, piece, start, stop - start, ids[start:stop].tobytes()


def pack_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    return sequence_lengths


@pytest.mark.parametrize("capacity", [1, 2, 3, 7, 16, 33, 100])
def test_knapsack_solution_is_optimal(capacity):
    rng = np.random.default_rng(capacity)
    for _ in range(50):
        prices = (
            np.arange(capacity + 1)
            * rng.uniform(0.7, 1, capacity + 1)
            * (rng.random(capacity + 1) < 0.3)
        )
        best_values = [0.0]
        for size in range(1, capacity + 1):
            best_values.append(
                max(
                    prices[length] + best_values[size - length]
                    for length in range(1, size + 1)
                )
            )
        configuration = list(find_best_configuration(prices))
        assert sum(configuration) <= capacity and prices[
            configuration
        ].sum() == pytest.approx(best_values[-1])


def test_lp_solves_best_fit_decreasing_worst_case():
    histogram = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    demand = np.array([histogram.get(length, 0) for length in range(101)])
    covered = Counter()
    for configuration, count in solve_covering_lp(demand, np.arange(101) / 100).items():
        for length in configuration:
            covered[length] += count
    assert dict(covered) == pytest.approx(histogram, rel=0.05)
    assert pack_best_fit_decreasing(demand, Counter()).total() == 11 * 10**9
    assert plan_packing(histogram, 100).total() <= 9 * 10**9 * 1.001


@pytest.mark.parametrize(
    ("low", "high", "waste"), [(1, 129, 0.01), (30, 55, 0.01), (20, 100, 0.005)]
)
def test_plan_packs_every_piece_with_low_waste(low, high, waste):
    lengths = np.random.default_rng(low).integers(low, high, 100_000)
    plan = plan_packing(Counter(lengths.tolist()), 128)
    assert Counter(
        length for configuration in plan.elements() for length in configuration
    ) == Counter(lengths.tolist())
    assert max(map(sum, plan)) <= 128 and plan.total() <= lengths.sum() / 128 * (
        1 + waste
    )
    assert (
        plan.total()
        <= pack_best_fit_decreasing(
            np.bincount(lengths, minlength=129), Counter()
        ).total()
    )


@pytest.mark.parametrize("seed", range(12))
def test_small_plans_are_within_one_sequence_of_optimal(seed):
    def count_min_bins(unpacked, free_space):
        if not unpacked:
            return len(free_space)
        length, *rest = unpacked
        placements = [
            [*free_space[:n], free - length, *free_space[n + 1 :]]
            for n, free in enumerate([*free_space, 24])
            if free >= length
        ]
        return min(count_min_bins(rest, placement) for placement in placements)

    lengths = np.random.default_rng(seed).integers(4, 15, 9).tolist()
    assert (
        0
        <= plan_packing(Counter(lengths), 24).total() - count_min_bins(lengths, [])
        <= 1
    )
    assert plan_packing(Counter(lengths * 1000), 24).total() <= 1005 * count_min_bins(
        lengths, []
    )


def test_tiktoken_encoding_matches_source_tokenizer(tiny_dir):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    rng = np.random.default_rng(0)
    texts = [
        f"a{char}1{char} {char}{char}.{char}'s  {char}"
        for char in map(chr, range(0x240))
    ]
    texts += [
        tokenizer.decode(ids) for ids in rng.integers(256, 50_000, (50, 200)).tolist()
    ]
    texts += [text for (text,) in sample(tiny_dir, "documents", "text")]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    assert list(map(to_tiktoken_encoding(tokenizer).encode_ordinary, texts)) == expected


@pytest.mark.parametrize("file", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_documents_round_trip_through_packing(documents, file):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        random_text(0, 5000),
        *(" a" * num_words for num_words in (30, 31, 32, 63)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(99, "the same row")] * 40]
    packed_df = pack_pieces(
        tokenize_and_split(documents(rows), resolve_tokenizer_path(file), 32, end_id=2),
        32,
    )
    result = collect_checking_passthrough(packed_df)
    assert to_multiset(result, "doc_id", "piece", "start", "length", "ids") == Counter(
        expected_pieces(rows, 32, file)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == pack_sequences(result, 32)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in result
    )


def test_packing_is_independent_of_partitioning(table):
    pieces_df = table("id int, length int", [(n % 150, n % 10 + 1) for n in range(200)])
    assert to_sorted_tuples(pack_pieces(pieces_df.coalesce(1), 16)) == to_sorted_tuples(
        pack_pieces(pieces_df.repartition(7), 16)
    )


def test_handles_empty_input_and_rejects_invalid_lengths(documents, table):
    assert (
        pack_pieces(
            tokenize_and_split(
                documents([]), resolve_tokenizer_path(PACKING_TOKENIZER), 8, 2
            ),
            8,
        ).collect()
        == []
    )
    for length in (None, 9):
        with pytest.raises(ValueError, match="from 1 to 8"):
            pack_pieces(table("length int", [(length,)]), 8)


def test_sample_documents(spark, data_dir):
    result = sequence_packing(spark, data_dir).collect()
    pieces = expected_pieces(sample(data_dir, "documents", "doc_id", "text"), 1024)
    expected = Counter((*piece, zlib.crc32(ids)) for *piece, ids in pieces)
    assert (
        to_multiset(result, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert np.mean(list(pack_sequences(result, 1024).values())) > 0.995 * 1024
