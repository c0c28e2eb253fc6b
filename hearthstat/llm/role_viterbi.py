"""Minimum-cost edits that make roles alternate, using rank-convergence parallel Viterbi (Maleki et al., 2014).

All conversations are concatenated and split into equal-sized chunks, regardless of conversation length. Each chunk
runs a backward pass from a guessed cost vector. Two passes over the same rows quickly converge to vectors that differ
by a constant, which affects no decision, so a fix-up pass recomputes only the last rows of chunks with a wrong guess.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.staging import StagingArea
from hearthstat.operators.columns import derive_columns

STATES = OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# ID of the cost vector at the end of a conversation. Also used as every chunk's initial guess.
END_STATE = 0


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for keeping a truncated row. All are small positive integers."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class RowType(NamedTuple):
    """The row features used by the search. ``initial`` is the role's first letter (s, u or a), or "?" otherwise."""

    opens: bool
    closes: bool
    fault: str | None
    initial: str


class Transition(NamedTuple):
    """The edits applied at one row, the roles of the resulting turns, the total cost and the next state."""

    edits: str
    roles: tuple[str, ...]
    cost: int
    state: int

    def then(self, edit: str, cost: int) -> Transition:
        """Return this transition extended by one turn with the next expected role."""
        role, state = (
            ("assistant", AFTER_ASSISTANT)
            if self.state == AFTER_USER
            else ("user", AFTER_USER)
        )
        return Transition(
            self.edits + edit, (*self.roles, role), self.cost + cost, state
        )


ROW_TYPES = [
    RowType(*fields)
    for fields in product(
        (False, True), (False, True), (None, "truncated", "unusable"), "?sua"
    )
]
# A row's index in ROW_TYPES, computed from columns named after the RowType fields.
ROW_TYPE_SQL = """int(24 * int(opens) + 12 * int(closes) + array_position(array('s', 'u', 'a'), initial)
    + CASE WHEN fault IS NULL THEN 0 WHEN fault = 'truncated' THEN 4 ELSE 8 END)"""


class Trellis:
    """Lookup tables for the Viterbi step. Cost vectors that differ by a constant share an ID, so there are few IDs.

    A cost vector holds the cost of finishing the conversation from each state.
    """

    def __init__(self, costs: EditCosts):
        if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
            raise ValueError(
                "every edit must cost at least 1, and truncation at least 0"
            )
        candidates = [
            [sorted(_enumerate_transitions(state, row_type, costs)) for state in STATES]
            for row_type in ROW_TYPES
        ]
        self.moves = sorted(
            {
                t
                for by_state in candidates
                for transitions in by_state
                for t in transitions
            }
        )
        transition_ids = {
            t: transition_id for transition_id, t in enumerate(self.moves)
        }
        vectors = [
            tuple(
                _finalize_transition(Transition("", (), 0, state), costs).cost
                for state in STATES
            )
        ]
        vector_ids = {vectors[END_STATE]: END_STATE}
        self._before = [[] for _ in ROW_TYPES]
        self._choices = [[] for _ in ROW_TYPES]
        for vector in vectors:
            for type_id, row_type in enumerate(ROW_TYPES):
                next_vector = vectors[END_STATE] if row_type.closes else vector
                best = [
                    min(transitions, key=lambda t: t.cost + next_vector[t.state])
                    for transitions in candidates[type_id]
                ]
                totals = [t.cost + next_vector[t.state] for t in best]
                prev_vector = (
                    vectors[END_STATE]
                    if row_type.opens
                    else tuple(total - min(totals) for total in totals)
                )
                if vector_ids.setdefault(prev_vector, len(vectors)) == len(vectors):
                    vectors.append(prev_vector)
                self._before[type_id].append(vector_ids[prev_vector])
                self._choices[type_id].append([transition_ids[t] for t in best])

    def run_back(
        self,
        type_ids: list[int],
        end_vector_id: int,
        previous_run: list[int] | None = None,
    ) -> list[int]:
        """Return the vector ID before each row and after the last, stopping early on convergence with ``previous_run``."""
        vector_ids = [
            *(previous_run[:-1] if previous_run else [None] * len(type_ids)),
            end_vector_id,
        ]
        for row in reversed(range(len(type_ids))):
            vector_id = self._before[type_ids[row]][vector_ids[row + 1]]
            if vector_id == vector_ids[row]:
                break
            vector_ids[row] = vector_id
        return vector_ids

    def first_vectors(self, type_ids: list[int]) -> list[int]:
        """Return the vector ID before the first row, for every possible vector ID after the last row."""
        step_table = np.array(self._before)
        vector_ids = np.arange(step_table.shape[1])
        for type_id in reversed(type_ids):
            vector_ids = step_table[type_id].take(vector_ids)
        return vector_ids.tolist()

    def trace(
        self, type_ids: list[int], vector_ids: list[int], state: int
    ) -> list[int]:
        """Return the ID of each row's minimum-cost transition, breaking ties alphabetically by edit string."""
        path = []
        for type_id, next_vector_id in zip(type_ids, vector_ids[1:]):
            path.append(self._choices[type_id][next_vector_id][state])
            state = self.moves[path[-1]].state
        return path

    def last_states(self, type_ids: list[int], vector_ids: list[int]) -> list[int]:
        """Return the state after the last row, for every possible start state."""
        return [
            self.moves[self.trace(type_ids, vector_ids, state)[-1]].state
            for state in STATES
        ]


def find_min_cost_transitions(
    chunks: DataFrame, trellis: Trellis, max_fixup_passes: int, staging: StagingArea
) -> DataFrame:
    """Return the transition IDs (``moves``) for each ``chunk`` of row types (``kinds``). Chunk IDs must be consecutive.

    Some sequences, such as a long run of one role, never converge and would need one pass per chunk. Boundaries still
    wrong after ``max_fixup_passes`` passes are therefore resolved by recursive doubling over all possible vectors.
    """
    backward_udf = _make_chunk_udf(trellis.run_back)
    costs_df = staging.store(
        chunks.select(
            "chunk", "kinds", backward_udf("kinds", F.lit(END_STATE)).alias("vectors")
        )
    )
    for fixup_pass in count():
        joined_df = _join_neighbor_chunk(
            costs_df, costs_df.selectExpr("chunk", "vectors[0]"), 1, F.lit(END_STATE)
        )
        if joined_df.filter("handed != element_at(vectors, -1)").isEmpty():
            break
        if fixup_pass >= max_fixup_passes:
            exact_df = _resolve_chunk_boundaries(
                costs_df.select(
                    "chunk", _make_chunk_udf(trellis.first_vectors)("kinds")
                ),
                1,
                staging,
            )
            joined_df = _join_neighbor_chunk(costs_df, exact_df, 1, F.lit(END_STATE))
        updated_df = joined_df.select(
            "chunk",
            "kinds",
            backward_udf("kinds", "handed", "vectors").alias("vectors"),
        )
        stale_df = costs_df
        costs_df = staging.store(updated_df)
        staging.discard(stale_df)

    end_states_df = _resolve_chunk_boundaries(
        costs_df.select(
            "chunk", _make_chunk_udf(trellis.last_states)("kinds", "vectors")
        ),
        -1,
        staging,
    )
    start_states_df = _join_neighbor_chunk(costs_df, end_states_df, -1, F.lit(OPENING))
    return start_states_df.select(
        "chunk",
        _make_chunk_udf(trellis.trace)("kinds", "vectors", "handed").alias("moves"),
    )


def _enumerate_transitions(
    state: int, row_type: RowType, costs: EditCosts
) -> Iterator[Transition]:
    """Yield the candidate transitions for a row. A third insertion before it would only reach the same state as the first."""
    penalty = costs.truncated if row_type.fault == "truncated" else 0
    prefix = Transition("", (), 0, OPENING if row_type.opens else state)
    for _ in range(3):
        candidates = [
            prefix._replace(edits=prefix.edits + "D", cost=prefix.cost + costs.delete)
        ]
        if row_type.fault != "unusable":
            keep_transition = prefix.then("K", penalty)
            candidates.append(
                keep_transition
                if keep_transition.roles[-1][0] == row_type.initial
                else prefix.then("R", costs.rerole + penalty)
            )
            if prefix.state == OPENING and row_type.initial == "s":
                candidates.append(Transition("K", ("system",), penalty, AFTER_SYSTEM))
        yield from (
            _finalize_transition(t, costs) if row_type.closes else t for t in candidates
        )
        prefix = prefix.then("I", costs.insert)


def _finalize_transition(transition: Transition, costs: EditCosts) -> Transition:
    """Append the insertions needed to end the conversation in a valid state."""
    while transition.state not in (OPENING, AFTER_ASSISTANT):
        transition = transition.then("I", costs.insert)
    return transition


def _make_chunk_udf(func: Callable[..., list[int]]) -> Callable[..., Column]:
    @F.arrow_udf("array<int>")
    def apply_to_chunks(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            pa.list_(pa.int32()),
        )

    return apply_to_chunks


def _join_neighbor_chunk(
    chunks: DataFrame, values_df: DataFrame, offset: int, default: Column
) -> DataFrame:
    """Add a ``handed`` column with the value of chunk ``chunk + offset``, or ``default`` if there is no such chunk."""
    shifted_df = derive_columns(
        values_df.toDF("chunk", "handed"), chunk=f"chunk - ({offset})"
    )
    return chunks.join(shifted_df, "chunk", "left").withColumn(
        "handed", F.coalesce("handed", default)
    )


def _resolve_chunk_boundaries(
    mappings_df: DataFrame, offset: int, staging: StagingArea
) -> DataFrame:
    """Return each chunk's boundary value, given its output for every possible input from its neighbor.

    Uses recursive doubling: each pass composes the mappings of twice as many chunks, until every mapping is constant.
    """
    composed_df = staging.store(mappings_df.toDF("chunk", "outcomes"))
    while not composed_df.filter("array_min(outcomes) < array_max(outcomes)").isEmpty():
        joined_df = _join_neighbor_chunk(
            composed_df, composed_df, offset, F.col("outcomes")
        )
        composed_df = staging.store(
            joined_df.selectExpr(
                "chunk", "transform(handed, given -> outcomes[given]) AS outcomes"
            )
        )
        offset *= 2
    return composed_df.selectExpr("chunk", "outcomes[0]")
