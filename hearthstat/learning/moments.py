"""Correlation, collinearity and least squares, all computed in a single pass over the data.

The pass is a tall-and-skinny QR decomposition (Demmel, Grigori, Hoemmen and Langou, 2012). Unlike a Gram matrix,
its small triangular factor retains enough precision to distinguish collinear features from highly correlated ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from hearthstat.learning.batches import aggregate_batches

# A column is collinear if regressing it on the others leaves less than this fraction of its sum of squares.
COLLINEARITY_TOLERANCE = 1e-12
VIF_THRESHOLD = 10

_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """The first and second moments of named columns.

    ``factor`` is the R factor of the data matrix with a leading column of ones. Its remaining columns have the same
    inner products as the data columns; dropping its first row gives those of the centred data columns.
    """

    names: tuple[str, ...]
    factor: np.ndarray
    constant: np.ndarray

    def means(self, names: Sequence[str]) -> np.ndarray:
        """Return the mean of each named column."""
        return self._columns(names, centred=False)[0] / self.factor[0, 0]

    def correlation(self, col1: str, col2: str) -> float | None:
        """Return the Pearson correlation coefficient, or None if either column is constant."""
        a, b = self._columns(sorted([col1, col2]), centred=True).T
        if not (a.any() and b.any()):
            return None
        return (
            1.0
            if col1 == col2
            else float(np.clip(a @ b / np.sqrt((a @ a) * (b @ b)), -1, 1))
        )

    def variance_inflation(
        self, names: Sequence[str], centred: bool = False
    ) -> dict[str, float | None]:
        """Return each column's variance inflation factor (VIF), from regressing it on the other named columns.

        The regression has an intercept only if ``centred``. Collinear columns get infinity and all-zero columns None.
        """
        columns, _ = _normalise_columns(self._columns(names, centred))
        vifs = {}
        for index, name in enumerate(names):
            target = columns[:, index]
            predictors = np.delete(columns, index, axis=1)
            residual = (
                target
                - predictors
                @ np.linalg.lstsq(predictors, target, rcond=_RANK_TOLERANCE)[0]
            )
            rss = float(residual @ residual)
            vif = np.inf if rss < COLLINEARITY_TOLERANCE else max(1 / rss, 1.0)
            vifs[name] = vif if target.any() else None
        return vifs

    def least_squares(
        self, features: Sequence[str], target: str
    ) -> tuple[np.ndarray, float]:
        """Return the least-squares coefficients and intercept, using the minimum-norm solution if rank-deficient."""
        columns, norms = _normalise_columns(self._columns(features, centred=True))
        # Determine the rank on normalised columns, but minimise the coefficient norm in the original feature units.
        u, singular_values, vt = np.linalg.svd(columns)
        rank = int(np.sum(singular_values > _RANK_TOLERANCE))
        projected = u[:, :rank].T @ self._columns([target], centred=True)[:, 0]
        coefs = vt[:rank].T @ (projected / singular_values[:rank]) / norms
        null_space, _ = np.linalg.qr((vt[rank:] / norms).T)
        coefs -= null_space @ (null_space.T @ coefs)
        return coefs, float(self.means([target])[0] - self.means(features) @ coefs)

    def _columns(self, names: Sequence[str], centred: bool) -> np.ndarray:
        indices = [self.names.index(name) for name in names]
        columns = self.factor[:, 1:][:, indices]
        return columns[1:] * ~self.constant[indices] if centred else columns


def compute_moments(
    df: DataFrame, feature_names: Sequence[str], target: str
) -> Moments:
    """Compute the moments of the ``features`` array, labelled by ``feature_names``, and of the ``target`` column."""
    num_columns = len(feature_names) + 1

    def summarise_batch(features: np.ndarray, targets: np.ndarray) -> tuple:
        values = np.column_stack([features, targets])
        return (
            np.linalg.qr(np.column_stack([np.ones(len(values)), values]), mode="r"),
            values.min(0),
            values.max(0),
        )

    def merge(a: tuple, b: tuple) -> tuple:
        return (
            np.linalg.qr(np.vstack([a[0], b[0]]), mode="r"),
            np.minimum(a[1], b[1]),
            np.maximum(a[2], b[2]),
        )

    zero_value = (
        np.zeros((num_columns + 1, num_columns + 1)),
        np.full(num_columns, np.inf),
        np.full(num_columns, -np.inf),
    )
    r_factor, mins, maxs = merge(
        aggregate_batches(df.select("features", target), summarise_batch, merge)
        or zero_value,
        zero_value,
    )
    return Moments((*feature_names, target), r_factor, constant=mins >= maxs)


def _normalise_columns(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(columns, axis=0)
    norms[norms == 0] = 1
    return columns / norms, norms
