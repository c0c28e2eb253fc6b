"""Shapley values: each feature's contribution to a row's prediction, relative to a base value.

Every ``explain_`` function adds ``phi``, an array in the order of ``features``, and ``base``. For each row,
``base`` plus the sum of ``phi`` equals the model's output.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, MutableMapping
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.learning.batches import (
    aggregate_batches,
    apply_vector_udf,
    apply_vector_udf_in_bulk,
)
from hearthstat.learning.ensemble import Tree, TreeEnsemble
from hearthstat.learning.kernel import KernelModel
from hearthstat.learning.linear import LinearModel
from hearthstat.workers import tune_worker_memory

# Rows per block, small enough for the cumulative products to fit in the CPU cache.
KERNEL_BLOCK_ROWS = 16
# The leaves of a subtree share one lookup table if its key needs at most this many bits.
LOOKUP_TABLE_BITS = 12

# Gauss-Legendre rules; the n-point rule is exact for paths of up to 2n distinct features.
_QUADRATURE = [
    np.polynomial.legendre.leggauss(num_points) for num_points in range(1, 32)
]


def explain_linear(
    model: LinearModel, rows: DataFrame, background: np.ndarray
) -> DataFrame:
    """Compute exact Shapley values for a linear model as ``coefficient * (feature - background mean)``."""
    terms = zip(model.slopes.tolist(), background.tolist())
    phi = ", ".join(
        f"{coef!r}D * (features[{index}] - {mean!r}D)"
        for index, (coef, mean) in enumerate(terms)
    )
    base = float(model.intercept + model.slopes @ background)
    return rows.selectExpr("*", f"array({phi}) AS phi", f"{base!r}D AS base")


def explain_trees(model: TreeEnsemble, rows: DataFrame) -> DataFrame:
    """Compute exact Shapley values for a tree model (Lundberg, Erion and Lee, 2018), without a shuffle.

    A split on a feature outside the coalition follows both children, weighted by their training row counts.
    """
    base = sum(
        (tree.value * tree.cover)[tree.left < 0].sum() / max(tree.cover[0], 1)
        for tree in model.trees
    )

    def compute_contributions(features: np.ndarray) -> np.ndarray:
        tune_worker_memory()
        columns = np.ascontiguousarray(features.T)
        phi = np.zeros_like(columns)
        # Mask NaN and +inf as missing: they match neither branch of a split.
        missing = {
            feature: ~(values < np.inf)
            for feature, values in enumerate(columns)
            if not values.max() < np.inf
        }
        for tree in model.trees:
            _add_tree_contributions(phi, columns, tree, missing)
        return phi.T

    return rows.withColumns(
        {
            "phi": apply_vector_udf_in_bulk(compute_contributions),
            "base": F.lit(float(base)),
        }
    )


def explain_kernel(
    model: KernelModel, rows: DataFrame, background: DataFrame, orders: int, seed: int
) -> DataFrame:
    """Estimate Shapley values for a kernel model, marginalizing absent features over all background rows.

    Each Fourier component is a product of one factor per feature. For any set of absent features, its background
    mean is therefore a single number shared by all rows, which avoids a cross join with the background. Only the
    feature permutations are sampled: ``orders`` of them, each also used in reverse (antithetic sampling).
    """
    sampled = np.random.default_rng(seed).permuted(
        np.tile(np.arange(len(model.frequencies)), (orders, 1)), axis=1
    )
    perms = np.vstack([sampled, sampled[:, ::-1]])

    def iter_factors(features: np.ndarray) -> Iterator[np.ndarray]:
        for block in np.split(
            features, range(KERNEL_BLOCK_ROWS, len(features), KERNEL_BLOCK_ROWS)
        ):
            yield np.exp(1j * block.T[:, :, None] * model.frequencies[:, None, :])

    def sum_absent_products(features: np.ndarray) -> np.ndarray:
        return sum(
            np.array(
                [
                    [
                        prod.sum(axis=0)
                        for prod in _cumulative_products(block, perm[::-1])
                    ][::-1]
                    for perm in perms
                ]
            )
            for block in iter_factors(features)
        )

    summary_bytes = len(perms) * (len(model.frequencies) + 1) * model.amplitudes.nbytes
    sums = aggregate_batches(
        background.select("features"), sum_absent_products, summary_bytes=summary_bytes
    )
    # With no absent features every background row contributes 1, so the last entry is the row count.
    weights = sums / sums[0, -1, 0] * model.amplitudes

    def explain_block(block: np.ndarray) -> np.ndarray:
        phi = np.zeros(block.shape[:2])
        for perm, step_weights in zip(perms, weights):
            outputs = [
                (prod @ weight).real
                for prod, weight in zip(_cumulative_products(block, perm), step_weights)
            ]
            phi[perm] += np.diff(outputs, axis=0)
        return phi.T / len(perms)

    phi = apply_vector_udf(
        lambda features: np.vstack(
            [explain_block(block) for block in iter_factors(features)]
        )
    )
    return rows.withColumns(
        {"phi": phi, "base": F.lit(float(model.intercept + weights[0, 0].sum().real))}
    )


def _cumulative_products(
    factors: np.ndarray, permutation: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the product of the first 0, 1, 2, ... factors in permutation order, updating one array in place."""
    product = np.ones_like(factors[0])
    yield product
    for feature in permutation:
        product *= factors[feature]
        yield product


def _add_tree_contributions(
    phi: np.ndarray, columns: np.ndarray, tree: Tree, missing: dict
) -> None:
    """Add one tree's contributions to ``phi``, using precomputed lookup tables for small subtrees.

    A node's ``path`` maps each feature split on above it to the fraction of training rows that pass those splits.
    A row's ``pattern`` is a bitmask with one bit per path feature, set if a split on it sends the row off the path.
    """

    def goes_left(node: int) -> np.ndarray:
        return columns[tree.feature[node]] < tree.threshold[node]

    stack = [(0, {}, np.zeros(columns.shape[1], np.uint8))]
    while stack:
        node, path, pattern = stack.pop()
        splits, sums = list(
            islice(_iter_subtree_splits(tree, node), LOOKUP_TABLE_BITS + 1)
        ), defaultdict(float)
        key_bits = len(path) + len(splits)
        if splits and key_bits > LOOKUP_TABLE_BITS:
            stack += reversed(
                _expand_children(tree, node, path, pattern, goes_left(node), missing)
            )
        elif not splits or missing or len(pattern) < 2 << key_bits:
            _add_leaf_contributions(sums, tree, node, path, pattern, goes_left, missing)
            for feature, row_contributions in sums.items():
                phi[feature] += row_contributions
        else:
            all_keys, row_keys = np.arange(
                1 << key_bits, dtype=np.uint16
            ), pattern.astype(np.uint16)
            flags = {
                split: np.uint16(1 << bit)
                for bit, split in enumerate(splits, len(path))
            }
            left_masks = {split: all_keys & flag > 0 for split, flag in flags.items()}
            _add_leaf_contributions(
                sums, tree, node, path, all_keys % (1 << len(path)), left_masks.get, {}
            )
            for split, flag in flags.items():
                row_keys |= goes_left(split) * flag
            row_keys = row_keys.astype(np.intp)
            for feature, lookup_table in sums.items():
                phi[feature] += lookup_table.take(row_keys, mode="wrap")


def _iter_subtree_splits(tree: Tree, node: int) -> Iterator[int]:
    if tree.left[node] >= 0:
        yield node
        yield from _iter_subtree_splits(tree, tree.left[node])
        yield from _iter_subtree_splits(tree, tree.right[node])


def _expand_children(
    tree: Tree,
    node: int,
    path: dict,
    pattern: np.ndarray,
    left: np.ndarray,
    missing: dict,
) -> list[tuple]:
    """Return ``(child, path, pattern)`` for both children of a split."""
    feature, children = tree.feature[node], []
    for child, off_path in ((tree.left[node], ~left), (tree.right[node], left)):
        child_path = path | {
            feature: path.get(feature, 1.0) * tree.cover[child] / tree.cover[node]
        }
        flag = np.min_scalar_type((1 << len(child_path)) - 1).type(
            1 << list(child_path).index(feature)
        )
        off_path = off_path | missing[feature] if feature in missing else off_path
        children.append((child, child_path, pattern | off_path.view(np.uint8) * flag))
    return children


def _add_leaf_contributions(
    sums: MutableMapping,
    tree: Tree,
    node: int,
    path: dict,
    pattern: np.ndarray,
    goes_left: Callable,
    missing: dict,
) -> None:
    if tree.left[node] >= 0:
        for child in _expand_children(
            tree, node, path, pattern, goes_left(node), missing
        ):
            _add_leaf_contributions(sums, tree, *child, goes_left, missing)
    elif path:
        _add_leaf(sums, tree.value[node], path, pattern)


def _add_leaf(
    sums: MutableMapping, value: float, path: dict, pattern: np.ndarray
) -> None:
    """Add one leaf's per-feature contributions to ``sums``. They depend only on a row's pattern.

    The leaf's weight is a product of one factor per feature, which moves from the cover fraction to 0 or 1 as
    the feature joins the coalition. Shapley values are the integrals of its partial derivatives along the diagonal
    (Owen, 1972), which Gaussian quadrature evaluates exactly.
    """
    if 1 << len(path) <= len(pattern):
        patterns = np.arange(1 << len(path))
        pattern = pattern.astype(np.intp)
    else:
        patterns, pattern = np.unique(pattern, return_inverse=True)
    cover_fractions = np.array(list(path.values()))[:, None]
    deltas = (~patterns >> np.arange(len(path))[:, None] & 1) - cover_fractions
    points, weights = _QUADRATURE[(len(path) - 1) // 2]
    factors = cover_fractions + deltas * ((points[:, None, None] + 1) / 2)
    derivatives = (factors.prod(axis=1, keepdims=True) / factors).reshape(
        len(points), -1
    )
    lookup_table = value * deltas * (weights / 2 @ derivatives).reshape(deltas.shape)
    for feature, pattern_contributions in zip(path, lookup_table):
        sums[feature] += pattern_contributions.take(pattern, mode="wrap")
