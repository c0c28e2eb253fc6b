"""Test the table jobs on corrupted versions of the sample inputs."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from hearthstat.cli import find_jobs
from hearthstat.operators import joins
from hearthstat.plans.refresh import REFRESH_STEPS
from hearthstat.sources.inputs import SCHEMAS
from hearthstat.sources.store import TableStore
from hearthstat.sql_definitions import build_standalone_sql
from tests.support import assert_same_rows, run_sql

JOBS = find_jobs()

NULLABLE_COLUMNS = {
    "simulation": [
        "addr_village_cd",
        "birthday_date",
        "education_cd",
        "living_type_cd",
        "having_house_type_cd",
    ],
    "demographic": [
        "village",
        "column2",
        "column7",
        "column52",
        "column59",
        "column66",
        "column68",
        "column109",
    ],
    "real_price_immovables": ["city", "township", "transaction_day", "total_price"],
    "unemployment_rate": ["total"],
    "childcare_centers": ["total", "totla_childcare_center"],
}


def replace_values(table, column, mask, value):
    updated_column = pc.if_else(
        mask, pa.scalar(value, table[column].type), table[column]
    )
    return table.set_column(table.column_names.index(column), column, updated_column)


@pytest.fixture(scope="module")
def damaged_dir(tiny_dir, tmp_path_factory):
    """Copy the smallest samples, injecting nulls, missing and malformed cells, and duplicate rows."""
    output_dir = tmp_path_factory.mktemp("damaged")
    rng = np.random.default_rng(13)
    for name in SCHEMAS:
        table = pq.read_table(Path(tiny_dir, f"{name}.parquet"))
        if name in ("simulation", "report_reissues"):
            table = table.group_by(table.column_names, use_threads=False).aggregate([])
        for column in NULLABLE_COLUMNS.get(name, []):
            table = replace_values(table, column, rng.random(len(table)) < 0.05, None)
        if name.startswith("report_"):
            is_numeric = pc.match_substring_regex(
                table["cell_text"], r"^[0-9.]+$"
            ).to_numpy()
            for text in ("1,000", "-2.5", "7.0"):
                table = replace_values(
                    table,
                    "cell_text",
                    is_numeric & (rng.random(len(table)) < 0.02),
                    text,
                )
            table = table.filter(rng.random(len(table)) > 0.001)
        if name in ("simulation", "report_reissues", "real_price_immovables"):
            table = pa.concat_tables(
                [table, table.take(rng.integers(len(table), size=len(table) // 2))]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_refreshed_tables_match_sql_definitions(spark, damaged_dir, tmp_path):
    JOBS["refresh_all_tables"](spark, damaged_dir, str(tmp_path))
    for step in REFRESH_STEPS:
        stored_df = TableStore(spark, str(tmp_path)).read(step.table)
        assert_same_rows(
            stored_df, run_sql(build_standalone_sql(step.table), damaged_dir)
        )


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        ("merge_report_reissues", "report_figures"),
        ("person_features", "person_features"),
        ("person_join_attrition", "person_join_attrition"),
        ("town_price_to_income", "town_price_to_income"),
    ],
)
def test_jobs_match_sql_definitions_with_lookup_broadcast_disabled(
    spark, damaged_dir, monkeypatch, job, definition
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    expected = run_sql(build_standalone_sql(definition), damaged_dir)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[job](spark, damaged_dir), expected)
