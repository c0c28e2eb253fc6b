"""Compare every deterministic job with its SQL definition on the sample tables."""

import pytest

from hearthstat.cli import find_jobs
from hearthstat.plans.refresh import REFRESH_STEPS
from hearthstat.sources.store import TableStore
from hearthstat.sql_definitions import build_standalone_sql
from tests.support import assert_same_rows, run_sql

JOBS = find_jobs()
REFRESHED_TABLES = [step.table for step in REFRESH_STEPS]


@pytest.mark.parametrize("name", REFRESHED_TABLES)
def test_stored_table_and_export_match_sql(spark, data_dir, refreshed, name):
    store = TableStore(spark, refreshed)
    expected = run_sql(build_standalone_sql(name), data_dir)
    assert_same_rows(store.read(name), expected)
    if name != "postal_code":
        assert_same_rows(store.read(f"exports/{name}"), expected)


def test_person_features_for_another_year_do_not_overwrite_study_table(
    spark, data_dir, output_dir
):
    store = TableStore(spark, output_dir)
    study_table_path = store.location("person_features")
    sql = (
        build_standalone_sql("person_features")
        .replace("year = 108", "year = 107")
        .replace("'108Y'", "'107Y'")
    )
    assert_same_rows(
        JOBS["person_features"](spark, data_dir, output_dir, year=107),
        run_sql(sql, data_dir),
    )
    assert (
        not store.read("person_features_107").isEmpty()
        and store.location("person_features") == study_table_path
    )


@pytest.mark.parametrize(
    "job", ["county_mart", "town_mart", "town_features", "person_features"]
)
def test_job_run_from_raw_inputs_matches_sql(spark, tiny_dir, job):
    assert_same_rows(
        JOBS[job](spark, tiny_dir), run_sql(build_standalone_sql(job), tiny_dir)
    )
