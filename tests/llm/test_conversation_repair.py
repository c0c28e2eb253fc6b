"""Tests for conversation repair against a brute-force search of edit sequences. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest

from hearthstat.llm.conversation_repair import (
    DEFAULT_COSTS,
    repair_conversations,
    summarise_repairs,
)
from hearthstat.llm.role_viterbi import (
    END_STATE,
    ROW_TYPES,
    EditCosts,
    RowType,
    Trellis,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_checking_passthrough

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def detect_faults(turns):
    seen = set()
    for role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        yield (
            "blank"
            if not last_char
            else (
                "duplicate"
                if (role, text) in seen
                else "" if last_char in ".!?" else "truncated"
            )
        )
        seen.add((role, text))


def find_min_cost_repair(turns, faults, costs):
    """Return the cheapest complete repair using uniform-cost search, breaking ties by edit string."""
    heap, min_costs = [(0, "", 0, ())], {}
    while True:
        cost, edits, turn_idx, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] for role, _ in repaired)
        if turn_idx == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, repaired
        state = (turn_idx, initials[-1:], len(edits))
        if state in min_costs or min_costs.setdefault(state[:2], cost) < cost:
            continue
        min_costs[state] = cost
        transitions = [
            ("I", costs.insert, 0, ((role, ""),)) for role in ("user", "assistant")
        ]
        if turn_idx < len(turns):
            transitions.append(("D", costs.delete, 1, ()))
            if faults[turn_idx] in ("", "truncated"):
                penalty = costs.truncated * bool(faults[turn_idx])
                transitions.append(("K", penalty, 1, (turns[turn_idx],)))
                transitions += [
                    ("R", costs.rerole + penalty, 1, ((role, turns[turn_idx][1]),))
                    for role in ("user", "assistant")
                ]
        for edit, edit_cost, consumed, emitted in transitions:
            if all(
                role and role[0] in ALLOWED_NEXT_ROLES[initials[-1:]]
                for role, _ in emitted
            ):
                heapq.heappush(
                    heap,
                    (
                        cost + edit_cost,
                        edits + edit,
                        turn_idx + consumed,
                        repaired + emitted,
                    ),
                )


def brute_force(rows, costs=DEFAULT_COSTS):
    conversations, reports = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns, turn_numbers = [row[2:] for row in sorted(conv_rows)], {
            turn for has_turn, turn, *_ in conv_rows if has_turn
        }
        faults = list(detect_faults(turns))
        cost, edits, repaired = find_min_cost_repair(turns, faults, costs)
        reports[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                prev_role[:1] + next_role[:1] not in ("su", "ua", "au")
                for (prev_role, _), (next_role, _) in pairwise(turns)
            ),
            cost,
            edits,
            hashlib.sha256(
                "\n".join(f"{role}:{text}" for role, text in repaired).encode()
            ).hexdigest(),
        )
    return reports


def collect_reports(repaired_df):
    return {
        row.conv_id: tuple(row[1:]) for row in summarise_repairs(repaired_df).collect()
    }


def random_turns(rng, conv_id, num_turns):
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "admin", "tool", "", None]
    for turn in range(num_turns):
        text = rng.choice(
            [f"Line {turn}."] * 6
            + [f"Line {turn}?\n", "Again!", "cut", rng.choice(EDGE_CASE_TEXTS)]
        )
        yield conv_id, rng.choice([2 * turn] * 8 + [turn, None]), rng.choice(
            roles
        ), text


def test_repair_matches_hand_computed_example(with_clashes):
    turns = [
        ("system", "Be brief."),
        *(("user", text) for text in ("Hi.", "Hi.", "Hello!", " ", "So")),
    ]
    result = repair_conversations(
        with_clashes(TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    rows = sorted(collect_checking_passthrough(result), key=lambda row: row.position)
    assert [row.fault for row in rows] == [
        None,
        None,
        "duplicate",
        None,
        "blank",
        "truncated",
    ]
    assert [(row.edits, row.cost) for row in rows] == [
        ("K", 0),
        ("K", 0),
        ("D", 2),
        ("R", 1),
        ("D", 2),
        ("D", 2),
    ]
    assert [tuple(turn) for row in rows for turn in row.repaired] == [
        *turns[:2],
        ("assistant", "Hello!"),
    ]


@pytest.mark.parametrize(
    ("costs", "chunk_rows", "max_fix_ups"),
    [
        (DEFAULT_COSTS, 16, 99),
        (DEFAULT_COSTS, 1, 0),
        (EditCosts(rerole=3, delete=4, insert=1, truncated=2), 3, 1),
    ],
)
def test_random_and_edge_case_conversations_match_brute_force(
    with_clashes, costs, chunk_rows, max_fix_ups
):
    rng = random.Random(chunk_rows)
    rows = [
        row
        for conv_id in [None, *range(300)]
        for row in random_turns(rng, conv_id, rng.randint(1, 9))
    ]
    rows += [
        *random_turns(rng, 300, 120),
        *rows[:20],
        (301, None, "user", "Very long. " * 200_000),
    ]
    repaired_df = repair_conversations(
        with_clashes(TURNS_SCHEMA, rows), costs, chunk_rows, max_fix_ups
    )
    assert sorted(
        row.position for row in collect_checking_passthrough(repaired_df)
    ) == list(range(len(rows)))
    reports = collect_reports(repaired_df)
    assert reports == brute_force(rows, costs)
    assert costs == DEFAULT_COSTS or any(
        "I" in report[-2] for report in reports.values()
    )


def test_long_single_role_run_is_exact_without_convergence(table):
    rows = [(7, turn, "user", f"Line {turn}.") for turn in range(301)] + [
        (8, 0, "user", "Same.")
    ] * 200
    assert collect_reports(
        repair_conversations(table(TURNS_SCHEMA, rows), chunk_rows=15, max_fix_ups=1)
    ) == brute_force(rows)


def test_backward_pass_stops_early_when_vectors_match_previous_run():
    trellis = Trellis(DEFAULT_COSTS)
    row_types = [
        ROW_TYPES.index(RowType(False, False, None, initial)) for initial in "ua" * 50
    ]
    speculative_run = trellis.run_back(row_types, END_STATE)
    for incoming, first_vector in enumerate(trellis.first_vectors(row_types)):
        rerun = trellis.run_back(
            [None] * 50 + row_types[50:], incoming, speculative_run
        )
        assert (
            rerun == trellis.run_back(row_types, incoming) and rerun[0] == first_vector
        )


def test_handles_empty_input(table):
    assert collect_reports(repair_conversations(table(TURNS_SCHEMA, []))) == {}


def test_rejects_zero_cost_edits(table):
    with pytest.raises(ValueError, match="at least 1"):
        repair_conversations(table(TURNS_SCHEMA, []), EditCosts(insert=0))
