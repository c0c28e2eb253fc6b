"""Inverted multi-index that buckets similar vectors into cells (Babenko and Lempitsky, 2012).

The index operates on residuals: unit vectors projected onto their principal axes, minus their label's mean. The axes
are split round-robin into two subspaces, each with its own k-means centroids. A cell is a pair of centroids, so a
thousand centroids per subspace yield a million cells. Each vector is assigned to its nearest few cells, and two
vectors are a candidate pair if they share a cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

MAX_CENTROIDS = 1024
MAX_PROBES = 32
MIN_ROWS_PER_CENTROID = 16
KMEANS_ITERATIONS = 8
CALIBRATION_PAIRS = 4000


@dataclass(frozen=True)
class CellGrid:
    """A multi-index at one resolution.

    Each vector is assigned to ``probes`` cells. ``share`` is the expected fraction of its label's vectors in each.
    """

    centres: tuple[np.ndarray, ...] = ()
    probes: int = 1
    share: float = 1.0

    def cells(self, residuals: np.ndarray) -> np.ndarray:
        """Return each vector's cell IDs, nearest first. A grid without centroids has a single cell."""
        cell_ids = np.zeros((len(residuals), 1), np.int64)
        distances = np.zeros((len(residuals), 1), np.float32)
        for subspace, centroids in enumerate(self.centres):
            nearest, subspace_distances = _top_k_smallest(
                _centroid_distances(residuals[:, subspace::2], centroids), self.probes
            )
            candidate_ids = (
                cell_ids[:, :, None] * len(centroids) + nearest[:, None]
            ).reshape(len(cell_ids), -1)
            top_indices, distances = _top_k_smallest(
                (distances[:, :, None] + subspace_distances[:, None]).reshape(
                    len(cell_ids), -1
                ),
                self.probes,
            )
            cell_ids = np.take_along_axis(candidate_ids, top_indices, axis=1)
        return cell_ids

    def copies(self, label_rows: np.ndarray, tile_rows: int) -> np.ndarray:
        """Estimate a vector's replication factor in the shuffle: one copy per tile of each probed cell."""
        return self.probes * np.maximum(np.ceil(label_rows * self.share / tile_rows), 1)


SINGLE_CELL = CellGrid()


def fit_grids(
    unit_vectors: np.ndarray,
    label_means: np.ndarray,
    threshold: float,
    recall: float,
    min_share: float,
) -> list[CellGrid]:
    """Fit increasingly fine grids to a sample of unit vectors until the cell share drops to ``min_share``.

    Each grid uses the fewest probes that reach the target ``recall`` on calibration pairs. These pairs have a cosine
    similarity of exactly ``threshold``, so more similar pairs have higher recall. They are generated from a held-out
    quarter of the sample, because training vectors pull their own centroids closer. Refinement stops early if it
    would need more than ``MAX_PROBES`` probes or a larger sample.
    """
    rng = np.random.default_rng(0)
    residuals = unit_vectors - label_means
    holdout_size = math.ceil(len(unit_vectors) / 4)
    query_idx, to_idx, from_idx = rng.integers(
        holdout_size, size=(3, CALIBRATION_PAIRS)
    )
    neighbours = (
        _rotate_to_cosine(
            unit_vectors[query_idx], residuals[to_idx] - residuals[from_idx], threshold
        )
        - label_means[query_idx]
    )
    train_residuals, grids, num_centroids = residuals[holdout_size:], [SINGLE_CELL], 2
    while grids[-1].share > min_share and num_centroids <= min(
        MAX_CENTROIDS, len(train_residuals) // MIN_ROWS_PER_CENTROID
    ):
        max_probe_grid = CellGrid(
            tuple(
                _fit_kmeans(train_residuals[:, subspace::2], num_centroids, rng)
                for subspace in (0, 1)
            ),
            MAX_PROBES,
        )
        required_probes = _min_probes_to_overlap(
            max_probe_grid.cells(residuals[query_idx]), max_probe_grid.cells(neighbours)
        )
        grid = replace(
            max_probe_grid,
            probes=int(np.quantile(required_probes, recall, method="higher")),
        )
        if grid.probes > MAX_PROBES:
            break
        cell_sizes = np.bincount(grid.cells(residuals).ravel())
        grids.append(
            replace(
                grid,
                share=cell_sizes
                @ (cell_sizes - 1)
                / cell_sizes.sum()
                / (len(unit_vectors) - 1),
            )
        )
        num_centroids *= 2
    return grids


def _rotate_to_cosine(
    unit_vectors: np.ndarray, directions: np.ndarray, cosine: float
) -> np.ndarray:
    """Rotate each unit vector towards its direction so that its cosine similarity to the original is ``cosine``."""
    orthogonal = directions - unit_vectors * np.sum(
        unit_vectors * directions, axis=1, keepdims=True
    )
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(np.float32).eps
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _min_probes_to_overlap(
    left_cells: np.ndarray, right_cells: np.ndarray
) -> np.ndarray:
    """Return the minimum number of probes at which each pair of ranked cell lists shares a cell."""
    ranks = np.arange(1, left_cells.shape[1] + 1)
    return np.where(
        left_cells[:, :, None] == right_cells[:, None],
        np.maximum.outer(ranks, ranks),
        MAX_PROBES + 1,
    ).min((1, 2))


def _fit_kmeans(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_centroids, replace=False)]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _centroid_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=num_centroids)[:, None]
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, omitting each point's squared norm as it does not affect ranking."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _top_k_smallest(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` smallest entries in each row, in ascending order."""
    indices = values.argsort(axis=1)[:, :k]
    return indices, np.take_along_axis(values, indices, axis=1)
