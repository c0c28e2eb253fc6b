"""L2-regularised linear models, fitted by Newton's method.

Each iteration is one aggregation of gradients and Hessians over the rows. On unscaled features this converges in
under ten passes, where quasi-Newton solvers need hundreds, and all cross-validation folds share the same passes.
Hessians are updated incrementally from the rows whose second derivative changed; with the SVM losses, those are the
few that crossed the margin. Large Hessians are never collected to the driver: the task that merges them takes the
Newton step and writes them to shared scratch space for the next pass.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from copy import copy
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from hearthstat.learning.batches import MAX_COLLECTED_BYTES, aggregate_batches
from hearthstat.learning.tuning import NO_FOLD
from hearthstat.runtime import cached, get_qualified_uri, scratch_space, create_small_df

MAX_NEWTON_PASSES = 200
INTERCEPT = "(intercept)"
SVR_EPSILON = 0.1

# Maps (margins, labels) to the per-row loss and its first and second derivatives with respect to the margin.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def logistic_loss(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the log loss and its derivatives, treating margins as log-odds."""
    probabilities = np.exp(-np.logaddexp(0, -margins))
    return (
        np.logaddexp(0, (1 - 2 * labels) * margins),
        probabilities - labels,
        probabilities * (1 - probabilities),
    )


def squared_hinge_loss(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the squared hinge loss and its derivatives, for support vector classification."""
    signs = 2 * labels - 1
    slack = np.maximum(1 - signs * margins, 0)
    return slack**2, -2 * signs * slack, 2.0 * (slack > 0)


def squared_insensitive_loss(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the squared epsilon-insensitive loss and its derivatives, for support vector regression."""
    errors = margins - labels
    excess = errors - np.clip(errors, -SVR_EPSILON, SVR_EPSILON)
    return excess**2, 2 * excess, 2.0 * (excess != 0)


@dataclass(frozen=True)
class LinearModel:
    """A linear model with coefficients ``slopes``. Its output is a prediction, or log-odds for classification."""

    names: tuple[str, ...]
    slopes: np.ndarray
    intercept: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the model output for a feature matrix."""
        return features @ self.slopes + self.intercept

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``score`` column with the model output."""
        terms = "".join(
            f" + features[{index}] * {coef!r}D"
            for index, coef in enumerate(self.slopes.tolist())
        )
        return rows.selectExpr("*", f"{self.intercept!r}D{terms} AS score")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one ``coefficient`` per ``term``."""
        terms = [(INTERCEPT, self.intercept), *zip(self.names, self.slopes.tolist())]
        return create_small_df(spark, terms, "term string, coefficient double")

    @classmethod
    def from_table(cls, df: DataFrame, names: Sequence[str]) -> LinearModel:
        """Load a model for the features in ``names`` from the output of ``to_table``."""
        coefs = dict(df.filter(df.term.isin(INTERCEPT, *names)).collect())
        return cls(
            tuple(names), np.array([coefs[name] for name in names]), coefs[INTERCEPT]
        )


def fit_logistic(
    rows: DataFrame, names: Sequence[str], label: str, cost: float = 1.0
) -> LinearModel:
    """Fit an L2-regularised logistic regression to convergence on unscaled features. Both classes must be present."""
    rows = rows.selectExpr("features", f"double({label}) AS label", "0 AS fold")
    # Shift the features by the first row so that large constant offsets do not cost the intercept its precision.
    origin = np.array(rows.first().features)
    initial_coefs = np.zeros(len(names) + 1)
    with cached(rows):
        ((solution,),) = minimise(
            rows,
            lambda values: values - origin,
            logistic_loss,
            [cost],
            [NO_FOLD],
            initial_coefs,
            1e-13,
        )
    return LinearModel(
        tuple(names), solution[1:], float(solution[0] - solution[1:] @ origin)
    )


def minimise(
    rows: DataFrame,
    basis: Callable[[np.ndarray], np.ndarray],
    loss: Loss,
    costs: Sequence[float],
    held_out_folds: Sequence[int],
    start: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise ``cost * sum(loss) + ||coefficients||^2 / 2`` over ``basis(features)`` for each cost and held-out fold.

    Returns an array of shape (folds, costs, 1 + coefficients), with the intercept first. Each cost is warm-started
    from the previous one, and converges when the predicted relative decrease in its objective is below ``tolerance``.
    """
    solvers = [_NewtonSolver(costs, fold, start) for fold in held_out_folds]
    paths = [[] for _ in held_out_folds]
    rows = rows.select("features", "label", "fold")
    bytes_per_trial = start.nbytes * (len(start) + 3) // 2
    with (
        scratch_space(rows.sparkSession)
        if bytes_per_trial > MAX_COLLECTED_BYTES
        else nullcontext()
    ) as scratch_dir:
        uri = scratch_dir and get_qualified_uri(rows.sparkSession, scratch_dir)
        for _ in range(MAX_NEWTON_PASSES * len(costs)):
            active = {
                solver: path for solver, path in zip(solvers, paths) if solver.costs
            }
            if not active:
                return np.array(paths)
            trials = [
                (solver.trial, solver.measured, solver.without_fold)
                for solver in active
            ]
            summarise_batch = _make_derivative_aggregator(basis, loss, trials)
            finalise = uri and partial(_advance_in_task, list(active), tolerance, uri)
            results = aggregate_batches(
                rows,
                summarise_batch,
                summary_bytes=len(trials) * bytes_per_trial,
                finish=finalise,
            )
            for (solver, path), result in zip(active.items(), results):
                path += (
                    solver.resume(*result)
                    if finalise
                    else solver.advance(result, tolerance)
                )
    raise ArithmeticError(f"no convergence in {MAX_NEWTON_PASSES} passes per cost")


def _advance_in_task(
    descents: Sequence[_NewtonSolver], tolerance: float, uri: str, summary: np.ndarray
) -> list[tuple]:
    """Advance each solver inside a task and return its next state and new solutions.

    Hessians are always written to new files, so the task is safe to retry.
    """
    (file_system, scratch_dir), results = fs.FileSystem.from_uri(uri), []
    file_system.create_dir(scratch_dir)
    for solver, sums in zip(map(copy, descents), summary):
        if solver.curvature_file:
            with file_system.open_input_stream(solver.curvature_file) as source:
                solver.curvatures = np.frombuffer(source.read())
        solutions = solver.advance(sums, tolerance)
        hessian_path = f"{scratch_dir}/{uuid.uuid4().hex}"
        with file_system.open_output_stream(hessian_path) as sink:
            sink.write(solver.curvatures.tobytes())
        results.append(
            (
                vars(solver) | {"curvatures": None, "curvature_file": hessian_path},
                solutions,
            )
        )
    return results


def _make_derivative_aggregator(
    basis: Callable, loss: Loss, trials: Sequence[tuple]
) -> Callable:
    """Build a function that summarises a batch as one row per trial: the loss, its gradient, and the change in the
    Hessian's upper triangle since the previously evaluated coefficients.
    """

    def summarise_batch(
        features: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        design = np.column_stack([np.ones(len(labels)), basis(features)])
        upper = _upper_triangle_mask(design.shape[1])
        sums = []

        def gram(weights: np.ndarray) -> np.ndarray:
            weighted = design[weights > 0] * np.sqrt(weights[weights > 0, None])
            return weighted.T @ weighted

        for trial_coefs, previous_coefs, held_out_fold in trials:
            losses, gradients, hess_delta = np.array(
                loss(design @ trial_coefs, labels)
            ) * (folds != held_out_fold)
            if previous_coefs is not None:
                hess_delta -= loss(design @ previous_coefs, labels)[2] * (
                    folds != held_out_fold
                )
            sums.append(
                np.concatenate(
                    [
                        [losses.sum()],
                        gradients @ design,
                        (gram(hess_delta) - gram(-hess_delta))[upper],
                    ]
                )
            )
        return np.array(sums)

    return summarise_batch


def _upper_triangle_mask(size: int) -> np.ndarray:
    return ~np.tri(size, k=-1, dtype=bool)


class _NewtonSolver:
    """Newton's method along the regularisation path ``costs``. Backtracks by halving a step until the objective falls."""

    def __init__(self, costs: Sequence[float], without_fold: int, start: np.ndarray):
        self.costs = tuple(costs)
        self.without_fold = without_fold
        self.trial = self.accepted = start
        self.measured = None
        self.curvatures = 0.0
        self.curvature_file = None
        self.objective = np.inf

    def resume(self, state: dict, solutions: list[np.ndarray]) -> list[np.ndarray]:
        """Apply the state from an ``advance`` call that ran in a task, and return its solutions."""
        vars(self).update(state)
        return solutions

    def advance(self, sums: np.ndarray, tolerance: float) -> list[np.ndarray]:
        """Take a step using the aggregates at ``trial``, and return the solutions for any costs that converged.

        The aggregates do not depend on the cost, so the next cost takes its first step without another pass.
        """
        num_coefs = len(self.trial)
        is_penalised = np.arange(len(self.trial)) > 0
        self.measured, self.curvatures = (
            self.trial,
            self.curvatures + sums[num_coefs + 1 :],
        )
        hessian = np.empty((num_coefs, num_coefs))
        upper = _upper_triangle_mask(num_coefs)
        hessian[upper] = hessian.T[upper] = self.curvatures
        # Rounding error can leave the diagonal slightly negative once no rows violate the margin.
        np.fill_diagonal(hessian, np.abs(hessian.diagonal()))
        solutions = []
        for cost in self.costs:
            objective = cost * sums[0] + self.measured[1:] @ self.measured[1:] / 2
            if objective > self.objective * (1 + 1e-12):
                self.trial = (self.measured + self.accepted) / 2
                break
            gradient = cost * sums[1 : num_coefs + 1] + is_penalised * self.measured
            step = _solve_preconditioned(
                cost * hessian + np.diag(np.where(is_penalised, 1, 1e-9)), gradient
            )
            self.accepted, self.objective, self.trial = (
                self.measured,
                objective,
                self.measured - step,
            )
            if gradient @ step > tolerance * max(objective, tolerance):
                break
            solutions.append(self.trial)
            self.objective = np.inf
        self.costs = self.costs[len(solutions) :]
        return solutions


def _solve_preconditioned(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    scale = np.sqrt(hessian.diagonal())
    return (
        np.linalg.solve(
            hessian / np.outer(scale, scale) + 1e-13 * np.eye(len(scale)),
            gradient / scale,
        )
        / scale
    )
