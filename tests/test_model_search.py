"""Test resuming interrupted hyperparameter searches and reusing saved scores."""

from pathlib import Path

import numpy as np
import pytest

from hearthstat.learning.boosting import BoostingSearchConfig, tune_boosting
from hearthstat.learning.forest import tune_forest
from hearthstat.learning.journal import ScoreJournal
from hearthstat.learning.kernel import tune_kernel
from hearthstat.learning.trees import tune_tree
from hearthstat.learning.tuning import build_param_grid, training_set
from hearthstat.plans.towns import models
from hearthstat.plans.towns.training import TownData
from tests.support import make_training_df, to_sorted_tuples

BOOSTING_PLAN = BoostingSearchConfig(
    build_param_grid(learning_rate=(0.3,), max_depth=(1, 2, 3)),
    max_rounds=9,
    patience=2,
)
SEARCHES = {
    "tree": lambda train: tune_tree(
        train, build_param_grid(max_depth=(1, 2), min_leaf=(5,)), 1
    ),
    "forest": lambda train: tune_forest(
        train, build_param_grid(max_depth=(1, 2), min_leaf=(5,), trees=(2, 6)), 1
    ),
    "kernel": lambda train: tune_kernel(
        train, build_param_grid(cost=(1, 4), gamma=(0.25, 1, 4), waves=(8,)), 1
    ),
    "boosted": lambda train: tune_boosting(train, BOOSTING_PLAN, 1),
}


@pytest.fixture
def make_train(spark):
    features = np.random.default_rng(5).uniform(-1, 1, (200, 2))

    def build_training_set(journal_dir=None, first_label_offset=0.0):
        labels = features[:, 0] ** 2 + np.r_[first_label_offset, np.zeros(199)]
        return training_set(
            make_training_df(spark, features, labels),
            "ab",
            "label",
            False,
            journal_dir=journal_dir,
        )

    return build_training_set


def count_saved_fits(folder):
    return len(list(Path(folder).rglob("[!.]*.json")))


@pytest.mark.parametrize("kind", SEARCHES)
def test_resumed_search_reruns_only_unfinished_fits(
    make_train, tmp_path, monkeypatch, kind
):
    baseline = SEARCHES[kind](make_train(f"{tmp_path}/whole"))
    original_record = ScoreJournal.record
    remaining_writes = [True, True]

    def record_until_interrupted(journal, entries):
        remaining_writes.pop()
        original_record(journal, entries)

    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(ScoreJournal, "record", record_until_interrupted)
        SEARCHES[kind](make_train(f"{tmp_path}/resumed"))
    assert count_saved_fits(tmp_path / "resumed") == 2
    assert (
        SEARCHES[kind](make_train(f"{tmp_path}/resumed")).fold_scores
        == baseline.fold_scores
    )
    assert (
        count_saved_fits(tmp_path / "resumed")
        == count_saved_fits(tmp_path / "whole")
        > 2
    )


def test_saved_scores_are_not_reused_when_data_or_settings_change(make_train, tmp_path):
    param_grid = build_param_grid(learning_rate=(0.3,), max_depth=(2,))
    for expected_fits, first_label_offset, rounds, seed in [
        (1, 0, 4, 1),
        (1, 0, 4, 1),
        (2, 1e-9, 4, 1),
        (3, 0, 5, 1),
        (4, 0, 4, 2),
    ]:
        tune_boosting(
            make_train(str(tmp_path), first_label_offset),
            BoostingSearchConfig(param_grid, rounds, 2),
            seed,
        )
        assert count_saved_fits(tmp_path) == expected_fits
