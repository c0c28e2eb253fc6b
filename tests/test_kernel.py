"""Test kernel models against exact solutions computed from the full kernel matrix."""

import numpy as np
import pytest

from hearthstat.learning import linear
from hearthstat.learning.kernel import (
    MAX_RELATIVE_CHANGE,
    FOURIER_FEATURE_COUNTS,
    KernelModel,
    fit_kernel,
    fit_kernel_adaptively,
    tune_kernel,
)
from hearthstat.learning.linear import (
    minimise,
    squared_hinge_loss,
    squared_insensitive_loss,
)
from hearthstat.learning.tuning import build_param_grid, training_set
from hearthstat.runtime import checkpoint
from tests.support import make_training_df

FEATURE_NAMES = ("a", "b", "c")


@pytest.fixture(scope="module")
def features():
    return np.random.default_rng(5).uniform(-1, 1, (400, 3))


@pytest.fixture(scope="module", params=["classes", "numbers"])
def problem(request, spark, features):
    target = (
        np.sin(3 * features[:, 0])
        + features[:, 1] ** 2
        + np.random.default_rng(6).normal(0, 0.2, 400)
    )
    classify = request.param == "classes"
    labels, loss = (
        (target > 0.3, squared_hinge_loss)
        if classify
        else (target, squared_insensitive_loss)
    )
    return (
        training_set(
            make_training_df(spark, features, labels), FEATURE_NAMES, "label", classify
        ),
        labels,
        loss,
    )


def exact_outputs(kernel_matrix, labels, loss, cost):
    """Return the optimal kernel machine's predictions, using one coefficient per row and an unpenalized intercept."""
    design = np.c_[np.ones(len(labels)), kernel_matrix]
    solution = np.zeros(len(labels) + 1)
    optimality_matrix = np.eye(len(solution))
    optimality_matrix[0] = 1 - optimality_matrix[0]
    for _ in range(60):
        _, gradient, hessian = loss(design @ solution, labels)
        residuals = optimality_matrix @ solution + np.r_[0, cost * gradient]
        jacobian = (
            optimality_matrix + np.r_[0 * design[:1], cost * hessian[:, None] * design]
        )
        solution -= np.linalg.solve(jacobian, residuals) / 2
    assert np.abs(residuals).max() < 1e-8
    return design @ solution


@pytest.mark.parametrize("gamma", [2**-4, 1.0])
def test_model_approximates_exact_kernel_machine(features, problem, gamma):
    train, labels, loss = problem
    expected = exact_outputs(
        np.exp(-gamma * np.square(features[:, None] - features).sum(axis=2)),
        labels,
        loss,
        cost=1,
    )
    model = fit_kernel(train, {"cost": 1, "gamma": gamma}, seed=1)
    assert (
        np.sqrt(np.mean((model.predict(features) - expected) ** 2))
        < 0.05 * expected.std()
    )
    reloaded = KernelModel.from_table(model.to_table(train.rows.sparkSession))
    np.testing.assert_array_equal(reloaded.predict(features), model.predict(features))


def test_fourier_feature_count_doubles_until_predictions_converge(features, problem):
    low_gamma_fits, high_gamma_fits = (
        fit_kernel_adaptively(problem[0], {"cost": 16, "gamma": gamma}, seed=1)
        for gamma in (2**-10, 64)
    )
    predictions = [model.predict(features) for model, _ in high_gamma_fits]
    relative_changes = np.sqrt(
        np.mean(np.diff(predictions, axis=0) ** 2, axis=1)
    ) / np.std(predictions[1:], axis=1)
    assert [change for _, change in high_gamma_fits] == [
        None,
        *map(pytest.approx, relative_changes),
    ] and relative_changes[:-1].min() > MAX_RELATIVE_CHANGE
    assert (
        tuple(model.frequencies.shape[1] for model, _ in high_gamma_fits)
        == FOURIER_FEATURE_COUNTS
    )
    assert len(low_gamma_fits) == 2 and low_gamma_fits[-1][1] <= MAX_RELATIVE_CHANGE


def test_regularization_path_reaches_optimum_for_each_cost(features, problem):
    (train, labels, loss), costs, train_mask = (
        problem,
        [2.0**-8, 2.0**-2, 4.0],
        np.arange(400) % 5 != 3,
    )
    (path,) = minimise(
        train.rows, lambda values: values, loss, costs, [3], np.zeros(4), 1e-12
    )
    for cost, solution in zip(costs, path):
        expected = exact_outputs(
            features[train_mask] @ features[train_mask].T,
            labels[train_mask],
            loss,
            cost,
        )
        np.testing.assert_allclose(
            solution[0] + features[train_mask] @ solution[1:], expected, atol=1e-6
        )


def test_warm_start_scores_match_cold_start(problem):
    param_grid = build_param_grid(cost=(64.0, 2.0**-6, 1.0), gamma=(0.25,), waves=(16,))
    cold_start_scores = [
        tune_kernel(problem[0], [params], seed=1).fold_scores[0]
        for params in param_grid
    ]
    np.testing.assert_allclose(
        tune_kernel(problem[0], param_grid, seed=1).fold_scores,
        cold_start_scores,
        atol=1e-3,
    )


def test_each_pass_collects_one_summary_regardless_of_partition_count(
    problem, monkeypatch
):
    train, _, loss = problem
    frequencies = np.random.default_rng(7).normal(size=(3, 256))
    row_counts = []
    partitioned_dfs = [
        checkpoint(train.rows.repartition(num_partitions)) for num_partitions in (1, 6)
    ]
    original_collect = type(train.rows).collect

    def collect_and_measure(df):
        row_counts.append(len(collected := original_collect(df)))
        return collected

    monkeypatch.setattr(type(train.rows), "collect", collect_and_measure)
    single_partition_result, multi_partition_result = (
        minimise(
            df,
            lambda values: np.cos(values @ frequencies),
            loss,
            [0.001],
            [3],
            np.zeros(257),
            1e-4,
        )
        for df in partitioned_dfs
    )
    np.testing.assert_allclose(
        multi_partition_result, single_partition_result, atol=1e-9
    )
    assert set(row_counts) == {1}


@pytest.mark.parametrize("tasks", [1, 6])
def test_large_hessians_stay_on_the_executors(problem, monkeypatch, tasks):
    train, _, loss = problem
    frequencies = np.random.default_rng(7).normal(size=(3, 256))
    collected_bytes = []
    df = checkpoint(train.rows.repartition(tasks))
    original_collect = type(train.rows).collect

    def collect_and_measure(summaries_df):
        collected = original_collect(summaries_df)
        collected_bytes.append(sum(len(row.summary) for row in collected))
        return collected

    def solve():
        return minimise(
            df,
            lambda values: np.cos(values @ frequencies),
            loss,
            [1e-4, 1e-3],
            [3],
            np.zeros(257),
            1e-4,
        )

    monkeypatch.setattr(type(train.rows), "collect", collect_and_measure)
    executor_result = solve()
    assert len(collected_bytes) > 2 and max(collected_bytes) < 6 * 257 * 8
    monkeypatch.setattr(linear, "MAX_COLLECTED_BYTES", 2**30)
    np.testing.assert_allclose(executor_result, solve(), atol=1e-9)
