"""Support vector models with the RBF kernel ``exp(-gamma * squared distance)``.

An exact kernel machine compares all pairs of rows. Random Fourier features (Rahimi and Recht, 2007) approximate it
with a linear model whose training time is linear in the row count. Features should be scaled first. A grid point
sets ``cost``, ``gamma`` and optionally ``waves``, the number of Fourier components. Without ``waves``, tuning uses
the smallest of ``FOURIER_FEATURE_COUNTS``, and the final fit adds components based on its estimated approximation error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hearthstat.learning.batches import aggregate_batches, apply_scalar_udf
from hearthstat.learning.linear import (
    minimise,
    squared_hinge_loss,
    squared_insensitive_loss,
)
from hearthstat.learning.tuning import (
    NO_FOLD,
    ParamMap,
    GridSearchResult,
    TrainingSet,
    score_validation_folds,
)
from hearthstat.runtime import cached, run_concurrently, create_small_df

FOURIER_FEATURE_COUNTS = (128, 256, 512, 1024)
MAX_RELATIVE_CHANGE = 0.03
TOLERANCE = 1e-4
# Sum the Fourier components in chunks that fit in the CPU cache.
PHASES_PER_CHUNK = 2**17


@dataclass(frozen=True)
class KernelModel:
    """A linear model over random Fourier features.

    ``frequencies`` has shape (features, components). ``slopes`` holds all cosine coefficients, then all sine coefficients.
    """

    frequencies: np.ndarray
    slopes: np.ndarray
    intercept: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return predictions for a feature matrix, or signed decision values for classification."""
        return (
            _compute_fourier_features(self.frequencies, features) @ self.slopes
            + self.intercept
        )

    def calls(self, features: np.ndarray) -> np.ndarray:
        """Return ``predict(features) > 0`` at a fraction of the cost of ``predict``.

        Each cosine/sine pair is combined into one phase-shifted cosine, evaluated in single precision. Rows whose
        output is within the rounding error bound of 0 are recomputed in double precision.
        """
        magnitudes = np.abs(self.amplitudes)
        projection = np.vstack([self.frequencies, np.angle(self.amplitudes)])
        design = np.column_stack([features, np.ones(len(features))])
        outputs = np.empty(len(features))
        error_scale = (len(projection) + 4) * (
            np.abs(design) @ (np.abs(projection) @ magnitudes)
        ) + 8 * magnitudes.sum()
        design = design.astype(np.float32)
        projection = projection.astype(np.float32)
        step = PHASES_PER_CHUNK // len(magnitudes) + 1
        for start in range(0, len(design), step):
            phases = design[start : start + step] @ projection
            outputs[start : start + step] = (
                np.cos(phases, out=phases) @ magnitudes + self.intercept
            )
        is_ambiguous = ~(np.abs(outputs) > error_scale * 2.0**-24)
        outputs[is_ambiguous] = self.predict(features[is_ambiguous])
        return outputs > 0

    def score(self, df: DataFrame, features: str = "features") -> DataFrame:
        """Add a ``score`` column with the model output."""
        return df.withColumn("score", apply_scalar_udf(self.predict, features))

    @property
    def amplitudes(self) -> np.ndarray:
        """Complex weights such that the score is the intercept plus ``Re(exp(i * x @ frequencies) @ amplitudes)``."""
        cos_coefs, sin_coefs = np.split(self.slopes, 2)
        return (cos_coefs - 1j * sin_coefs) / np.sqrt(len(cos_coefs))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per Fourier component, keyed by ``wave``."""
        components = zip(
            self.frequencies.T.tolist(), *self.slopes.reshape(2, -1).tolist()
        )
        schema = "wave int, frequencies array<double>, cosine double, sine double, intercept double"
        return create_small_df(
            spark,
            [(i, *component, self.intercept) for i, component in enumerate(components)],
            schema,
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> KernelModel:
        """Load a model from the output of ``to_table``."""
        _, frequencies, cos_coefs, sin_coefs, intercepts = zip(*sorted(df.collect()))
        return cls(
            np.column_stack(frequencies), np.array(cos_coefs + sin_coefs), intercepts[0]
        )


def fit_kernel_adaptively(
    train: TrainingSet, point: ParamMap, seed: int
) -> list[tuple[KernelModel, float | None]]:
    """Fit a grid point on all rows, doubling the components until the change is at most ``MAX_RELATIVE_CHANGE``.

    Returns each model with its change from the previous one (None for the first): the RMS difference in outputs
    divided by their standard deviation. Half of the components are shared, so this also estimates the larger
    model's error relative to the exact kernel model.
    """
    models = []
    initial_coefs = np.zeros(2 * _get_kernel_params(point)[1] + 1)
    with cached(train.for_fit()) as train_df:
        for num_components in (
            [point["waves"]] if "waves" in point else FOURIER_FEATURE_COUNTS
        ):
            frequencies = _sample_frequencies(
                train, point["gamma"], num_components, seed
            )
            ((solution,),) = _fit_coefficients(
                train, train_df, frequencies, [point["cost"]], [NO_FOLD], initial_coefs
            )
            model = KernelModel(frequencies, solution[1:], float(solution[0]))
            models.append(
                (
                    model,
                    relative_change := (
                        _relative_rms_change(train, models[-1][0], model)
                        if models
                        else None
                    ),
                )
            )
            if relative_change is not None and relative_change <= MAX_RELATIVE_CHANGE:
                break
            warm_start_coefs = np.pad(
                math.sqrt(2) * model.slopes.reshape(2, num_components),
                [(0, 0), (0, num_components)],
            )
            initial_coefs = np.append(model.intercept, warm_start_coefs)
    return models


def fit_kernel(train: TrainingSet, point: ParamMap, seed: int) -> KernelModel:
    """Fit one grid point on all rows and return the final model of ``fit_kernel_adaptively``."""
    return fit_kernel_adaptively(train, point, seed)[-1][0]


def tune_kernel(
    train: TrainingSet, points: Sequence[ParamMap], seed: int
) -> GridSearchResult:
    """Cross-validate a parameter grid.

    All folds for a given gamma share their passes over the data, and each cost is warm-started from the next lower one.
    """
    journal = train.journal(
        "kernel", seed=seed, waves=FOURIER_FEATURE_COUNTS[0], tolerance=TOLERANCE
    )
    pending = sorted(
        journal.unfinished(points, train.folds), key=lambda point: point["cost"]
    )

    def cross_validate(df: DataFrame, kernel: tuple[float, int]) -> None:
        kernel_points = [
            point for point in pending if _get_kernel_params(point) == kernel
        ]
        frequencies = _sample_frequencies(train, *kernel, seed)
        costs = [point["cost"] for point in kernel_points]
        paths = zip(
            train.folds,
            _fit_coefficients(
                train, df, frequencies, costs, train.folds, np.zeros(2 * kernel[1] + 1)
            ),
        )
        predictors = {
            fold: KernelModel(frequencies, path.T[1:], path.T[0]).predict
            for fold, path in paths
        }
        scores = score_validation_folds(train, predictors, cutoff=0)
        journal.record(
            (point, fold, score)
            for fold in train.folds
            for point, score in zip(kernel_points, scores[fold])
        )

    with cached(train.for_fit()) as train_df:
        kernels = sorted(set(map(_get_kernel_params, pending)))
        run_concurrently(
            train_df.sparkSession,
            [partial(cross_validate, train_df, kernel) for kernel in kernels],
            len(points),
        )
    return GridSearchResult(
        points,
        journal.scores(points, train.folds),
        partial(fit_kernel, train, seed=seed),
    )


def _get_kernel_params(point: ParamMap) -> tuple[float, int]:
    return point["gamma"], point.get("waves", FOURIER_FEATURE_COUNTS[0])


def _sample_frequencies(
    train: TrainingSet, gamma: float, num_components: int, seed: int
) -> np.ndarray:
    """Sample a (features, components) matrix in fixed-size blocks, so smaller samples are prefixes of larger ones."""
    shape = (
        math.ceil(num_components / FOURIER_FEATURE_COUNTS[0]),
        len(train.names),
        FOURIER_FEATURE_COUNTS[0],
    )
    return (
        np.sqrt(2 * gamma)
        * np.hstack(np.random.default_rng(seed).standard_normal(shape))[
            :, :num_components
        ]
    )


def _compute_fourier_features(
    frequencies: np.ndarray, features: np.ndarray, precision: type = np.float64
) -> np.ndarray:
    phases = (features @ frequencies).astype(precision, copy=False)
    return np.hstack([np.cos(phases), np.sin(phases)]) / math.sqrt(phases.shape[1])


def _relative_rms_change(
    train: TrainingSet, previous_model: KernelModel, current_model: KernelModel
) -> float:
    def summarise_batch(features: np.ndarray) -> np.ndarray:
        outputs = current_model.predict(features)
        return np.array(
            [
                np.square(outputs - previous_model.predict(features)).sum(),
                outputs.sum(),
                outputs @ outputs,
            ]
        )

    mse, mean, mean_sq = (
        aggregate_batches(
            train.rows.select("features"), summarise_batch, expected_rows=train.size
        )
        / train.size
    )
    return math.sqrt(mse / (mean_sq - mean**2)) if mean_sq > mean**2 else 0.0


def _fit_coefficients(
    train: TrainingSet,
    df: DataFrame,
    frequencies: np.ndarray,
    costs: list,
    folds: Sequence[int],
    initial_coefs: np.ndarray,
) -> np.ndarray:
    # Recompute the Fourier features on every pass: they are cheap in float32 and far larger than the input if cached.
    basis = partial(_compute_fourier_features, frequencies, precision=np.float32)
    loss = squared_hinge_loss if train.classify else squared_insensitive_loss
    return minimise(df, basis, loss, costs, folds, initial_coefs, TOLERANCE)
