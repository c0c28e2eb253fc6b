"""Tests for the person-level models and related jobs, using the sample tables."""

import math

import numpy as np
import pytest

from hearthstat.plans import review
from hearthstat.plans.persons import scoring
from hearthstat.plans.persons.backtest import person_model_backtest
from hearthstat.plans.persons.features import PERSON_FEATURES, build_person_features
from hearthstat.plans.persons.production import train_person_model
from hearthstat.sources.store import TableStore
from hearthstat.workspace import Workspace
from tests.plain_trees import find_best_split
from tests.support import assert_same_rows, to_pandas, pairwise_auc

FEATURES = list(PERSON_FEATURES)


@pytest.fixture(scope="module")
def persons(spark, refreshed):
    return (
        to_pandas(TableStore(spark, refreshed).read("person_features"))
        .set_index("person_sn")
        .sort_index()
    )


def test_each_boosted_tree_fits_residuals_of_previous_trees(
    spark, data_dir, output_dir, persons
):
    nodes = to_pandas(train_person_model(spark, data_dir, output_dir))
    labels = persons.have_child.to_numpy()
    weights = np.where(labels, np.sum(labels == 0) / labels.sum(), 1)
    low_cardinality = persons[
        [name for name in FEATURES if persons[name].nunique() <= 256]
    ].to_numpy(float)
    columns = {name: persons[name].to_numpy() for name in FEATURES}
    assert nodes.groupby("model_no").learning_rate.first().tolist() == [0.01, 0.1]
    for model_no, model in nodes.sort_values("node_no").groupby("model_no"):
        margins = np.zeros(len(labels))
        for tree_no, tree in model.groupby("tree_no"):
            probs = 1 / (1 + np.exp(-margins))
            pending_nodes = {0: (np.arange(len(labels)), 0)}
            gradient, hessian = weights * (probs - labels), weights * probs * (
                1 - probs
            )
            for node in tree.itertuples():
                rows, depth = pending_nodes.pop(node.node_no)
                assert (
                    node.cover == len(rows) and depth <= 5 and hessian[rows].sum() >= 1
                )
                if tree_no % 33 == 0 and depth < 5:
                    assert (
                        find_best_split(
                            low_cardinality[rows], gradient[rows], hessian[rows], 1, 1
                        )[0]
                        <= node.gain + 1e-6
                    )
                if node.left_no < 0:
                    newton_step = -gradient[rows].sum() / (hessian[rows].sum() + 1)
                    assert (
                        abs(node.leaf_value - node.learning_rate * newton_step) < 1e-10
                    )
                    margins[rows] += node.leaf_value
                    continue
                left_mask = columns[node.feature][rows] < node.threshold
                pending_nodes |= {
                    node.left_no: (rows[left_mask], depth + 1),
                    node.right_no: (rows[~left_mask], depth + 1),
                }
                row_subsets = rows[left_mask], rows[~left_mask], rows
                scores = [
                    gradient[subset].sum() ** 2 / (hessian[subset].sum() + 1)
                    for subset in row_subsets
                ]
                assert (
                    abs(node.gain - np.dot(scores, [1, 1, -1])) < 1e-8
                    and node.leaf_value == 0
                )
        model_dir = (
            output_dir if model_no == 2 else f"{output_dir}/person_models/{model_no}"
        )
        rescored = to_pandas(
            scoring.person_scores(spark, data_dir, model_dir)
        ).sort_values("person_sn")
        assert tree_no == 99 and rescored.margin.tolist() == margins.tolist()


def test_approx_roc_auc_is_within_error_bound(spark, data_dir, refreshed):
    scores = to_pandas(scoring.person_scores(spark, data_dir, refreshed))
    exact_auc = pairwise_auc(scores.have_child.to_numpy(), scores.score.to_numpy())
    assert scoring.approx_roc_auc(spark, data_dir, refreshed).first()[
        -1
    ] == pytest.approx(exact_auc, abs=0.002)


def test_backtest_matches_single_year_results(spark, data_dir, output_dir):
    report = person_model_backtest(spark, data_dir, output_dir)
    store = TableStore(spark, output_dir)
    by_county = scoring.roc_auc_by_county(spark, data_dir, output_dir)
    assert_same_rows(report.where("year = 108").select(by_county.columns), by_county)
    prior_year_df = build_person_features(Workspace(spark, data_dir, output_dir), 107)
    assert_same_rows(
        store.read("person_scores_by_year")
        .where("year = 107")
        .select(prior_year_df.columns),
        prior_year_df,
    )


def test_variance_inflation_matches_least_squares_fits(
    spark, data_dir, refreshed, persons
):
    actual = to_pandas(review.variance_inflation(spark, data_dir, refreshed)).set_index(
        ["study", "feature"]
    )
    normalized = persons[FEATURES] / np.linalg.norm(persons[FEATURES], axis=0)
    expected = [
        1 / np.linalg.lstsq(normalized.drop(columns=name), normalized[name])[1][0]
        for name in FEATURES
    ]
    np.testing.assert_allclose(actual.vif["person"][FEATURES], expected, rtol=1e-9)
    assert (actual.flagged == (actual.vif > 10)).all() and len(actual.loc["town"]) == 23


def test_sample_and_deciles_match_feature_table(spark, data_dir, refreshed, persons):
    sample = to_pandas(review.person_sample(spark, data_dir, refreshed))
    assert (
        persons.village[sample.person_sn].tolist() == sample.village.tolist()
        and sample.person_sn.nunique() == 10
    )
    deciles = review.approx_feature_quantiles(spark, data_dir, refreshed).collect()
    assert len(deciles) == 9 * len(FEATURES)
    for name, decile, _, estimate in deciles:
        assert (
            np.mean(persons[name] < estimate) - 0.005
            <= decile / 10
            <= np.mean(persons[name] <= estimate) + 0.005
        )
