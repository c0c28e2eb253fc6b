"""Test boosting against a reference implementation and check hyperparameter search invariants."""

import gc
import pickle
from dataclasses import replace
from itertools import islice
from unittest.mock import Mock

import numpy as np
import pytest

from hearthstat.learning import binned_rows, ensemble
from hearthstat.learning.binned_rows import BinnedDataset, quantize_for_exact_sum
from hearthstat.learning.boosting import (
    BoostingSearchConfig,
    track_early_stopping,
    fit_boosting,
    tune_boosting,
)
from hearthstat.learning.grove import (
    TreeBatch,
    GrowthParams,
    TraversalState,
    add_histogram,
    pack_histogram,
)
from hearthstat.learning.tuning import build_param_grid, training_set
from hearthstat.runtime import scratch_space
from tests.plain_trees import boosted_margins
from tests.support import to_pandas, make_training_df, to_sorted_tuples

FEATURE_NAMES = ("a", "b", "c")
PARAMS = {"learning_rate": 0.1, "max_depth": 2, "column_share": 0.9, "row_share": 0.9}
STUMP_PARAMS = {"learning_rate": 0.3, "max_depth": 1, "column_share": 1, "row_share": 1}


@pytest.fixture(scope="module")
def features():
    return np.random.default_rng(5).integers(0, 8, (600, 3)).astype(float)


@pytest.fixture(scope="module")
def target(features):
    return features[:, 0] - features[:, 1] + np.random.default_rng(8).logistic(size=600)


def test_early_stopping_keeps_first_best_round_and_stays_stopped():
    states = list(track_early_stopping([3, 2, 2, 4, 1], patience=2))
    assert [state.best_round for state in states] == [1, 2, 2, 2, 5]
    assert [state.stopped for state in states] == [False, False, False, True, True]


@pytest.mark.parametrize("classify", [True, False])
def test_weighted_fits_and_unweighted_losses_match_reference(
    spark, features, target, classify
):
    labels = (target > 2).astype(float) if classify else target
    folds = np.arange(600) % 5
    weights = 1 + 3.0 * (labels > 0)
    param_grid = [
        STUMP_PARAMS,
        *build_param_grid(learning_rate=(0.01, 0.1), max_depth=(3,)),
    ]
    train = training_set(
        make_training_df(spark, features, labels),
        FEATURE_NAMES,
        "label",
        classify,
        "IF(label > 0, 4, 1)",
    )
    search = tune_boosting(
        train, BoostingSearchConfig(param_grid, max_rounds=12, patience=50), seed=1
    )

    def compute_reference_margins(params, sample_weights):
        return np.array(
            list(
                islice(
                    boosted_margins(features, labels, sample_weights, params, classify),
                    12,
                )
            )
        )

    for params, curves, mean_curve in zip(
        param_grid, search.fold_losses, search.losses
    ):
        for fold, curve in enumerate(curves):
            val_margins = compute_reference_margins(params, weights * (folds != fold))[
                :, folds == fold
            ]
            val_labels = labels[folds == fold]
            losses = (
                np.logaddexp(0, (1 - 2 * val_labels) * val_margins)
                if classify
                else (val_margins - val_labels) ** 2
            )
            np.testing.assert_allclose(
                curve, losses.mean(axis=1) ** (1 if classify else 0.5)
            )
        assert len(curves) == 5 and mean_curve == np.mean(curves, axis=0).tolist()
        refit_margins = search.refit(params | {"rounds": 12}).ensemble.predict(features)
        np.testing.assert_allclose(
            refit_margins, compute_reference_margins(params, weights)[-1], atol=1e-9
        )


def test_each_candidate_stops_early_and_deep_trees_learn_interaction(spark, features):
    target = 3.0 * ((features[:, 0] > 1) ^ (features[:, 1] > 4))
    df = make_training_df(
        spark, features, target + np.random.default_rng(9).normal(size=600)
    )
    train = training_set(df, FEATURE_NAMES, "label", classify=False)
    search = tune_boosting(
        train,
        BoostingSearchConfig(
            [STUMP_PARAMS, PARAMS | {"learning_rate": 0.3, "max_depth": 3}], 1000, 3
        ),
        1,
    )
    assert search.winner == 1 and [
        len(curve) - np.argmin(curve) - 1 for curve in search.losses
    ] == [3, 3]
    assert (
        np.abs(
            to_pandas(search.model.score(df)).sort_values("rank").score - target
        ).mean()
        < 0.35
    )
    assert len(search.model.ensemble.trees) == search.settings["rounds"]
    for tree in search.model.ensemble.trees:
        values, counts = np.unique(tree.predict(features.T), return_counts=True)
        assert dict(zip(values, counts)) == dict(
            zip(tree.value[tree.left < 0], tree.cover[tree.left < 0])
        )


def test_distributed_fit_gives_same_trees_after_cache_loss(
    spark, features, target, spread_fits, monkeypatch
):
    train = training_set(
        make_training_df(spark, features, target > 0),
        FEATURE_NAMES,
        "label",
        True,
        weight="1 + label / 3",
    )
    config = BoostingSearchConfig(
        [{"learning_rate": 0.1, "max_depth": 3, "column_share": 0.7, "row_share": 0.7}],
        3,
        5,
    )
    baseline = tune_boosting(train, config, seed=1)
    expected_nodes = to_sorted_tuples(baseline.model.node_table)

    def scratch_space_with_cache_loss(session):
        session.catalog.clearCache()
        return scratch_space(session)

    spread_fits()
    monkeypatch.setattr(binned_rows, "scratch_space", scratch_space_with_cache_loss)
    distributed = tune_boosting(train, config, seed=1)
    np.testing.assert_allclose(
        distributed.fold_losses, baseline.fold_losses, rtol=1e-13
    )
    assert to_sorted_tuples(distributed.model.node_table) == expected_nodes


def test_distributed_candidates_share_passes_and_stop_independently(
    spark, features, target, spread_fits, monkeypatch
):
    train = training_set(
        make_training_df(spark, features, target),
        FEATURE_NAMES,
        "label",
        classify=False,
    )
    # A learning rate of 3 overshoots, so those candidates stop early in the second round.
    config = BoostingSearchConfig(
        build_param_grid(
            learning_rate=(0.1, 3), max_depth=(1, 2), column_share=(0.6, 1)
        ),
        3,
        1,
    )
    baseline = tune_boosting(train, config, seed=1)
    spread_fits()
    monkeypatch.setattr(
        binned_rows, "scratch_space", round_spy := Mock(wraps=scratch_space)
    )
    distributed = tune_boosting(train, config, seed=1)
    assert (
        list(map(len, distributed.losses)) == [3] * 4 + [2] * 4
        and round_spy.call_count == 3
    )
    for curves, expected in zip(distributed.fold_losses, baseline.fold_losses):
        np.testing.assert_allclose(curves, expected, rtol=1e-13)


def test_cache_capacity_limits_candidates_per_pass(
    spark, features, target, spread_fits, monkeypatch
):
    train = training_set(
        make_training_df(spark, features, target),
        FEATURE_NAMES,
        "label",
        classify=False,
    )
    config = BoostingSearchConfig(
        build_param_grid(learning_rate=(0.3, 0.1, 0.2), max_depth=(1,)), 1, 1
    )
    baseline = tune_boosting(train, config, seed=1)
    spread_fits()
    monkeypatch.setattr(
        binned_rows,
        "SHARED_ROWS_PER_CORE",
        1500 // spark.sparkContext.defaultParallelism,
    )
    monkeypatch.setattr(
        binned_rows, "scratch_space", round_spy := Mock(wraps=scratch_space)
    )
    np.testing.assert_allclose(
        tune_boosting(train, config, seed=1).fold_losses,
        baseline.fold_losses,
        rtol=1e-13,
    )
    assert round_spy.call_count == 2


def test_interrupted_distributed_search_saves_finished_candidates(
    spark, features, target, spread_fits, monkeypatch, tmp_path
):
    spread_fits()
    train = training_set(
        make_training_df(spark, features, target),
        FEATURE_NAMES,
        "label",
        False,
        journal_dir=str(tmp_path),
    )
    config = BoostingSearchConfig(
        [STUMP_PARAMS, STUMP_PARAMS | {"learning_rate": 3}], 3, 1
    )
    side_effects = [scratch_space(spark), scratch_space(spark), InterruptedError]
    monkeypatch.setattr(binned_rows, "scratch_space", Mock(side_effect=side_effects))
    with pytest.raises(InterruptedError):
        tune_boosting(train, config, seed=1)
    journal = train.journal(
        "boosted", seed=1, rounds=3, patience=1, bins=config.max_bins
    )
    assert journal.unfinished(config.points, train.folds) == [STUMP_PARAMS]


@pytest.mark.parametrize("unstored_bytes", [0, 5000, 10**6])
def test_chunked_levels_give_same_trees(
    spark, features, target, spread_fits, monkeypatch, unstored_bytes
):
    train = training_set(
        make_training_df(spark, features, target),
        FEATURE_NAMES,
        "label",
        classify=False,
    )
    config = BoostingSearchConfig(
        build_param_grid(learning_rate=(0.3,), max_depth=(2, 4)), 2, 5
    )
    baseline = tune_boosting(train, config, seed=1)
    expected_nodes = to_sorted_tuples(baseline.model.node_table)

    def scratch_space_with_cache_loss(session):
        for rdd in session.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return scratch_space(session)

    spread_fits()
    monkeypatch.setattr(binned_rows, "scratch_space", scratch_space_with_cache_loss)
    monkeypatch.setattr(binned_rows, "CELLS_PER_PORTION", 80)
    monkeypatch.setattr(binned_rows, "MAX_UNSTORED_BYTES", unstored_bytes)
    distributed = tune_boosting(train, config, seed=1)
    np.testing.assert_allclose(
        distributed.fold_losses, baseline.fold_losses, rtol=1e-13
    )
    assert to_sorted_tuples(distributed.model.node_table) == expected_nodes


def test_distributed_round_runs_one_job_per_level_plus_one(
    spark, features, target, spread_fits
):
    spread_fits()
    train = training_set(
        make_training_df(spark, features, target),
        FEATURE_NAMES,
        "label",
        classify=False,
    )
    binned = BinnedDataset.of(train, 8)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "one tree")
    try:
        fit_boosting(train, binned, PARAMS | {"max_depth": 3, "rounds": 1}, seed=1)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("one tree")) == 4


@pytest.mark.parametrize("filled", [[], [0], [3, 8, 20]])
def test_packed_histogram_stores_only_nonzero_cells(filled):
    histogram = np.zeros(21, complex)
    sums = np.ones(21, complex)
    histogram[filled] = [1j, -2, 3 + 4j][: len(filled)]
    add_histogram(sums, packed := pack_histogram(histogram))
    assert sums.tolist() == (histogram + 1).tolist() and len(packed) == 3 + 16 * len(
        filled
    )


def test_missing_histograms_raise_error(spark, features, target, spread_fits):
    spread_fits()
    train = training_set(
        make_training_df(spark, features, target),
        FEATURE_NAMES,
        "label",
        classify=False,
    )
    binned = BinnedDataset.of(train, 8)
    with pytest.raises(RuntimeError, match="did not arrive"):
        fit_boosting(
            train,
            replace(binned, blocks=binned.blocks.limit(2)),
            STUMP_PARAMS | {"rounds": 1},
            seed=1,
        )


def test_deep_trees_build_histograms_only_for_smaller_child():
    bins = np.arange(12)[None]
    grad_hess = np.array([3.0 ** np.arange(12) + 1j])
    tree_batch = TreeBatch(
        1,
        np.array([0]),
        np.array([12]),
        GrowthParams(30, 0, 1, 0),
        np.random.default_rng(0),
    )
    traversal = TraversalState(bins, grad_hess)
    parent_hists = np.zeros((0, 12))
    row_counts = []
    while tree_batch.growing:
        (child_hist,) = tree_batch.cumulate(tree_batch.histograms([traversal]))
        row_counts.append(child_hist[-1].imag)
        level_hists = np.vstack([child_hist, parent_hists - child_hist])
        parent_hists = level_hists[
            tree_batch.split(
                tree_batch.best_splits(level_hists, np.arange(len(level_hists)))
            )
        ]
        traversal.descend(tree_batch)
    assert (
        row_counts == [12] + [1] * 11
        and tree_batch.total[traversal.nodes].tolist() == grad_hess.tolist()
    )


def test_quantized_gradient_sum_is_order_independent():
    values = np.random.default_rng(1).normal(size=10_000)
    quantized = quantize_for_exact_sum(values, np.abs(values).sum())
    assert (
        quantized.cumsum()[-1] == np.sort(quantized).cumsum()[-1]
        and np.abs(quantized - values).max() < 1e-11
    )


def test_rejects_model_exceeding_node_limit(
    spark, features, target, spread_fits, monkeypatch
):
    spread_fits()
    monkeypatch.setattr(ensemble, "MAX_MODEL_NODES", 5)
    train = training_set(
        make_training_df(spark, features, target),
        FEATURE_NAMES,
        "label",
        classify=False,
    )
    with pytest.raises(ValueError, match="more than 5 nodes"):
        fit_boosting(
            train, BinnedDataset.of(train, 8), STUMP_PARAMS | {"rounds": 1000}, seed=1
        )


def test_distributed_search_releases_tree_batches_from_earlier_rounds(
    spark, features, target, spread_fits, monkeypatch
):
    spread_fits()
    train = training_set(
        make_training_df(spark, features, target),
        FEATURE_NAMES,
        "label",
        classify=False,
    )
    live_counts = []

    def scratch_space_with_batch_count(session):
        gc.collect()
        live_counts.append(sum(type(obj) is TreeBatch for obj in gc.get_objects()))
        return scratch_space(session)

    monkeypatch.setattr(binned_rows, "scratch_space", scratch_space_with_batch_count)
    tune_boosting(train, BoostingSearchConfig([STUMP_PARAMS], 6, 6), seed=1)
    assert [count - live_counts[0] for count in live_counts] == [0, 1, 1, 1, 1, 1]


def test_cached_record_size_is_independent_of_candidate_count(
    spark, features, target, spread_fits, monkeypatch
):
    spread_fits()
    train = training_set(
        make_training_df(spark, features, target),
        FEATURE_NAMES,
        "label",
        classify=False,
    )
    original_grow = binned_rows._DistributedGrower.grow
    max_record_sizes = []

    def grow_and_measure(grower, tree_batches):
        result = original_grow(grower, tree_batches)
        max_record_sizes.append(grower._cached.map(pickle.dumps).map(len).max())
        return result

    monkeypatch.setattr(binned_rows._DistributedGrower, "grow", grow_and_measure)
    for learning_rates in ([0.1], [0.1, 0.2, 0.3, 0.4]):
        tune_boosting(
            train,
            BoostingSearchConfig(
                build_param_grid(learning_rate=learning_rates, max_depth=(1,)), 1, 1
            ),
            seed=1,
        )
    assert max_record_sizes == [max_record_sizes[0]] * 2


def test_blocks_remain_available_after_first_candidate_stops(
    spark, features, target, spread_fits, monkeypatch, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    monkeypatch.setattr(binned_rows, "JOINED_BLOCK_ROWS", 50)
    train = training_set(
        make_training_df(spark, features, target),
        FEATURE_NAMES,
        "label",
        classify=False,
    )
    # A learning rate of 0 never improves the loss, so the first candidate is also the first to stop early.
    config = BoostingSearchConfig(
        build_param_grid(learning_rate=(0, 0.1, 0.3), max_depth=(2,), row_share=(0.9,)),
        4,
        1,
    )
    baseline = tune_boosting(train, config, seed=1)
    spread_fits()
    distributed = tune_boosting(train, config, seed=1)
    assert list(map(len, distributed.losses)) == [2, 4, 4]
    for curves, expected in zip(distributed.fold_losses, baseline.fold_losses):
        np.testing.assert_allclose(curves, expected, rtol=1e-13)
