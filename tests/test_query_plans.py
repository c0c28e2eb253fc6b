"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest

from hearthstat.cli import find_jobs
from hearthstat.plans.towns.features import build_town_features
from hearthstat.plans.towns.panel import add_village_keys, up_to_year_filter
from hearthstat.sources.inputs import read_input
from hearthstat.workspace import Workspace
from tests.support import get_physical_plan

JOBS = find_jobs()


@pytest.mark.parametrize(
    "job",
    [
        "classification_report",
        "facility_supply_by_town",
        "feature_histogram",
        "roc_curve",
        "town_features_extended",
        "what_if_by_village",
    ],
)
def test_plan_has_no_cross_join_row_udf_or_unpartitioned_window(
    spark, data_dir, refreshed, job
):
    plan = get_physical_plan(JOBS[job](spark, data_dir, refreshed))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_cohort_filter_is_pushed_down(spark, data_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(JOBS["person_cohort"](spark, data_dir))
    assert (
        "EqualTo(year,108), EqualTo(gender_cd,2), EqualTo(marriage_cd,2)" in plan
        and "household_sn" not in plan
    )


@pytest.mark.parametrize("job", ["person_scores"])
def test_scoring_avoids_shuffle_and_evaluates_model_once(
    spark, data_dir, refreshed, job
):
    plan = get_physical_plan(JOBS[job](spark, data_dir, refreshed))
    assert "Exchange" not in plan and plan.count("model_output") == 1


def test_all_workbook_types_share_one_scan(spark, tiny_dir):
    assert (
        get_physical_plan(JOBS["tidy_report_reissues"](spark, tiny_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_reissued_cells_are_shuffled_without_file_names(spark, tiny_dir):
    exchanges = re.findall(
        "Exchange .*", get_physical_plan(JOBS["tidy_report_reissues"](spark, tiny_dir))
    )
    assert len(exchanges) == 2 and not any(
        "file_name" in exchange for exchange in exchanges
    )


@pytest.mark.parametrize("year", [99, 106, 2020])
def test_mart_year_cutoff_is_pushed_down(spark, tiny_dir, year):
    villages = add_village_keys(read_input(spark, tiny_dir, "demographic"))
    filtered_df = villages.filter(up_to_year_filter(year))
    assert "LessThanOrEqual(info_time" in get_physical_plan(filtered_df)
    assert filtered_df.count() == villages.filter(f"year <= {year}").count()


def test_page_regex_is_evaluated_once(spark, tiny_dir):
    assert (
        get_physical_plan(JOBS["directory_page_violations"](spark, tiny_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_town_features_read_demographic_input_once(
    spark, data_dir, refreshed, monkeypatch
):
    workspace = Workspace(spark, data_dir, refreshed)
    tables_read = []
    monkeypatch.setattr(
        workspace,
        "input",
        lambda table: tables_read.append(table) or read_input(spark, data_dir, table),
    )
    assert (
        "demographic" not in get_physical_plan(build_town_features(workspace))
        and tables_read.count("demographic") == 1
    )
