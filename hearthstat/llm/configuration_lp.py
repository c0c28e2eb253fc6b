"""Bin packing over a histogram of lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits into one sequence (bin). The LP minimizes the number of
configuration copies needed to cover the demand for every length. Its size and solve time depend on the capacity
and are nearly independent of the number of items.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Configuration = tuple[int, ...]

STEPS_PER_LENGTH = 2
MIN_STEPS = 200
LEARNING_RATE = 0.2
ROUNDING_FRACTION = 0.7
MAX_ROUNDING_PASSES = 8


def plan_packing(histogram: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Return the number of sequences per configuration needed to pack exactly the items in the histogram.

    Each pass solves the LP and rounds its configurations to integer counts, longest items first, until most tokens
    are packed. The next pass solves for the residual demand, warm-started from the current prices. Best-fit
    decreasing completes a candidate plan before the first pass and after each one. The candidate with the fewest
    sequences is returned, with ties going to the latest.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have from 1 to {capacity} tokens")
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    partial_plan = Counter()
    prices = np.arange(capacity + 1) / capacity
    candidates = [pack_best_fit_decreasing(demand, partial_plan)]
    for _ in range(MAX_ROUNDING_PASSES):
        _pack_exact_fits(demand, partial_plan)
        if demand.any():
            _round_solution(solve_covering_lp(demand, prices), demand, partial_plan)
        candidates.append(pack_best_fit_decreasing(demand, partial_plan))
        if not demand.any() or candidates[-1].total() == lower_bound:
            break
    return min(reversed(candidates), key=Counter.total)


def solve_covering_lp(
    demand: np.ndarray, prices: np.ndarray
) -> dict[Configuration, float]:
    """Return fractional configuration counts that approximately cover the demand, using multiplicative weights.

    Each step picks the highest-value configuration at the current ``prices``, adds as many copies as its bottleneck
    length allows, and lowers the price of each of its lengths according to the fraction of demand covered. The counts
    are then scaled to the total token count. ``prices`` is updated in place and converges towards the dual solution.
    """
    solution, has_demand = Counter(), demand > 0
    for _ in range(max(STEPS_PER_LENGTH * has_demand.sum(), MIN_STEPS)):
        configuration = find_best_configuration(prices * has_demand)
        lengths, multiplicities = np.unique(configuration, return_counts=True)
        step = (demand[lengths] / multiplicities).min()
        solution[configuration] += step
        prices[lengths] *= np.exp(
            -LEARNING_RATE * step * multiplicities / demand[lengths]
        )
    scale = (demand @ np.arange(len(demand))) / sum(
        sum(lengths) * count for lengths, count in solution.items()
    )
    return {configuration: count * scale for configuration, count in solution.items()}


def find_best_configuration(prices: np.ndarray) -> Configuration:
    """Solve the unbounded knapsack: return the lengths with the highest total price that fit in ``len(prices) - 1``.

    ``best_value[space]`` is the highest total price that fits in ``space``. Any packing splits into one item and two
    parts that each use at most half the space, so two max-plus convolutions double the range of the table.
    """
    capacity = len(prices) - 1
    best_value = np.zeros(1)
    for shift in reversed(range(capacity.bit_length())):
        size = (capacity >> shift) + 1
        pair_values = _max_plus_convolve(best_value, best_value, size)
        best_value = (
            _max_plus_convolve(pair_values, prices[:size], size)
            if shift
            else best_value
        )
    first_length = int(np.argmax(prices[1:] + pair_values[-2::-1])) + 1
    space = capacity - first_length
    part_sizes = np.minimum(np.arange(space + 1), len(best_value) - 1)
    split = int(np.argmax(best_value[part_sizes] + best_value[part_sizes[::-1]]))
    selected = [first_length]
    for space in (part_sizes[split], part_sizes[space - split]):
        while best_value[space] > 0:
            selected.append(
                int(np.argmax(prices[1 : space + 1] + best_value[space - 1 :: -1])) + 1
            )
            space -= selected[-1]
    return tuple(
        sorted((length for length in selected if prices[length] > 0), reverse=True)
    )


def pack_best_fit_decreasing(
    demand: np.ndarray, plan: Counter[Configuration]
) -> Counter[Configuration]:
    """Return the plan extended with the demand, longest item first, each in the fullest sequence it fits or a new one."""
    capacity = len(demand) - 1
    bins_by_space = [Counter() for _ in demand]
    for configuration, count in plan.items():
        bins_by_space[capacity - sum(configuration)][configuration] = count
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            space = next(
                (space for space in range(length, capacity) if bins_by_space[space]),
                capacity,
            )
            configuration, available_bins = (
                bins_by_space[space].popitem() if space < capacity else ((), remaining)
            )
            items_per_bin = min(space // length, remaining)
            used_bins = min(available_bins, remaining // items_per_bin)
            bins_by_space[space - items_per_bin * length][
                configuration + (length,) * items_per_bin
            ] += used_bins
            if configuration and available_bins > used_bins:
                bins_by_space[space][configuration] = available_bins - used_bins
            remaining -= items_per_bin * used_bins
    return Counter(
        {
            configuration: count
            for bins in bins_by_space
            for configuration, count in bins.items()
        }
    )


def _max_plus_convolve(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    """Return the first ``size`` terms of the max-plus convolution, padding ``first`` with its last value."""
    padded = np.concatenate(
        [
            np.full(len(second) - 1, -np.inf),
            first,
            np.full(max(size - len(first), 0), first[-1]),
        ]
    )
    return (sliding_window_view(padded, size)[: len(second)] + second[::-1, None]).max(
        axis=0
    )


def _pack_exact_fits(demand: np.ndarray, plan: Counter[Configuration]) -> None:
    """Pack single items and pairs that exactly fill a sequence. Some optimal packing always does the same."""
    capacity = len(demand) - 1
    _allocate_configuration((capacity,), demand[capacity], demand, plan)
    for length in np.flatnonzero(demand[: capacity // 2 + 1]).tolist():
        _allocate_configuration(
            (capacity - length, length), demand[length], demand, plan
        )


def _round_solution(
    solution: dict[Configuration, float],
    demand: np.ndarray,
    plan: Counter[Configuration],
) -> None:
    token_budget = ROUNDING_FRACTION * (demand @ np.arange(len(demand)))
    for configuration in sorted(
        solution, key=lambda lengths: (-lengths[0], -sum(lengths), -solution[lengths])
    ):
        token_budget -= sum(configuration) * _allocate_configuration(
            configuration, np.ceil(solution[configuration]), demand, plan
        )
        if token_budget <= 0:
            return


def _allocate_configuration(
    configuration: Configuration,
    max_copies: int,
    demand: np.ndarray,
    plan: Counter[Configuration],
) -> int:
    """Move up to ``max_copies`` copies of a configuration from the demand to the plan and return the number moved."""
    lengths, multiplicities = np.unique(configuration, return_counts=True)
    if count := int(min(max_copies, (demand[lengths] // multiplicities).min())):
        demand[lengths] -= count * multiplicities
        plan[configuration] += count
    return count
