"""Naive reference implementations of decision trees and gradient boosting, used to validate the library."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def find_best_split(
    features, gradient, hessian, l2_penalty, min_child_weight
) -> tuple[float, int, float]:
    """Search all splits and return the best one's gain, feature index and threshold (the largest left value)."""

    def compute_score(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + l2_penalty)

    best = 0.0, -1, 0.0
    for feature, values in enumerate(features.T):
        for threshold in np.unique(values):
            left_mask = values <= threshold
            if (
                min(hessian[left_mask].sum(), hessian[~left_mask].sum())
                >= min_child_weight
            ):
                gain = (
                    compute_score(left_mask)
                    + compute_score(~left_mask)
                    - compute_score(slice(None))
                )
                best = (gain, feature, threshold) if gain > best[0] + 1e-10 else best
    return best


def compute_newton_steps(
    features, gradient, hessian, max_depth, l2_penalty=1.0, min_child_weight=1.0
) -> np.ndarray:
    """Return the Newton step of each row's leaf. Rows with a zero Hessian are only routed through the splits."""
    gain, feature, threshold = (
        find_best_split(features, gradient, hessian, l2_penalty, min_child_weight)
        if max_depth
        else (0, -1, 0)
    )
    steps = np.full(len(features), -gradient.sum() / (hessian.sum() + l2_penalty))
    if gain > 1e-6:
        for mask in (
            features[:, feature] <= threshold,
            features[:, feature] > threshold,
        ):
            steps[mask] = compute_newton_steps(
                features[mask],
                gradient[mask],
                hessian[mask],
                max_depth - 1,
                l2_penalty,
                min_child_weight,
            )
    return steps


def boosted_margins(
    features, labels, weights, params, is_classification
) -> Iterator[np.ndarray]:
    """Yield the raw margins of all rows after each boosting round."""
    mean = np.average(labels, weights=weights)
    margins = np.full(
        len(labels), np.log(mean / (1 - mean)) if is_classification else mean
    )
    while True:
        predictions = 1 / (1 + np.exp(-margins)) if is_classification else margins
        hessian = (
            weights * predictions * (1 - predictions) if is_classification else weights
        )
        steps = compute_newton_steps(
            features, weights * (predictions - labels), hessian, params["max_depth"]
        )
        margins = margins + params["learning_rate"] * steps
        yield margins
