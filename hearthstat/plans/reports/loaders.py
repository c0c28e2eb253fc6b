"""Jobs that validate, tidy and store the downloaded reports.

Each loader exports its rows as CSV for review under ``exports/<table>`` and overwrites the stored table with
the data read back from that export, so the two always match. Sheets that fail layout validation produce no rows
and are listed under ``rejected/<table>``. With ``strict``, such a sheet fails the job before the table is written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.operators.joins import union_all
from hearthstat.operators.quality import profile_columns, raise_on_violations
from hearthstat.operators.report_grid import ReportLayout, validate_sheets
from hearthstat.plans.reports import layouts, tidy
from hearthstat.runtime import run_concurrently, create_small_df
from hearthstat.workspace import Workspace


class TidyTableSpec(NamedTuple):
    """The loader job, source input, build function and county column of a tidy table."""

    job: str
    source: str
    build: Callable[[DataFrame], DataFrame]
    county: str = "county"


TIDY_TABLES = {
    "family_income_exp": TidyTableSpec(
        "load_household_budget", "report_cells", tidy.tidy_household_budget
    ),
    "fertility_rate": TidyTableSpec(
        "load_fertility", "report_cells", tidy.tidy_fertility
    ),
    "home_ownership_rate": TidyTableSpec(
        "load_home_ownership", "report_cells", tidy.tidy_home_ownership
    ),
    "house_burden_data": TidyTableSpec(
        "load_housing_burden", "housing_files", tidy.tidy_housing_burden, "city"
    ),
    "kindergarten_data": TidyTableSpec(
        "load_kindergarten", "report_cells", tidy.tidy_kindergarten
    ),
    "labor_force_participation_rate": TidyTableSpec(
        "load_labor_force", "report_cells", tidy.tidy_labor_force, "area"
    ),
}


def get_tidy_table(space: Workspace, table_name: str) -> DataFrame:
    """Return the stored tidy table, or build it from the reports if it has not been stored."""
    return space.stored_or(table_name, lambda: _build_tidy_table(space, table_name))


def load_household_budget(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store 14 household income and spending measures per county and year as ``family_income_exp``."""
    return _load(Workspace(spark, data_dir, output_dir), "family_income_exp")


def load_fertility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store fertility by age band and mean maternal ages per county and year as ``fertility_rate``."""
    return _load(Workspace(spark, data_dir, output_dir), "fertility_rate")


def load_housing_burden(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store quarterly housing affordability and its year-over-year change as ``house_burden_data``."""
    space = Workspace(spark, data_dir, output_dir)
    stored_df = _load(space, "house_burden_data")
    space.store.replace("profiles/house_burden_data", profile_columns(stored_df))
    return stored_df


def load_home_ownership(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Store the home ownership rate per county and year as ``home_ownership_rate``."""
    space = Workspace(spark, data_dir, output_dir)
    rejected_df = _validate_report_sheets(space, [layouts.OWNERSHIP]).filter(
        "NOT passed"
    )
    return _load_with_validation(space, "home_ownership_rate", rejected_df, strict)


def load_kindergarten(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Store school and pupil counts per county and year as ``kindergarten_data``."""
    space = Workspace(spark, data_dir, output_dir)
    rejected_df = _find_rejected_or_missing_sheets(
        space, [(layouts.KINDERGARTEN, layouts.KINDERGARTEN_FILE)]
    )
    return _load_with_validation(space, "kindergarten_data", rejected_df, strict)


def load_labor_force(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Store 24 participation rates per area and year as ``labor_force_participation_rate``."""
    space = Workspace(spark, data_dir, output_dir)
    reports = [
        (layouts.LABOR_MARITAL, layouts.LABOR_MARITAL_FILE),
        (layouts.LABOR_AGE, layouts.LABOR_AGE_FILE),
    ]
    return _load_with_validation(
        space,
        "labor_force_participation_rate",
        _find_rejected_or_missing_sheets(space, reports),
        strict,
    )


def housing_burden_by_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return housing affordability with its change from the same calendar quarter of the previous year.

    The stored table lags by four reported quarters instead, so it is off by one after a missing quarter.
    """
    return tidy.tidy_housing_burden(
        Workspace(spark, data_dir, output_dir).input("housing_files"), by_calendar=True
    )


def indicator_county_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each tidy table's rows per county to detect missing years and unmatched county names."""
    space = Workspace(spark, data_dir, output_dir)
    combined_df = union_all(
        get_tidy_table(space, table_name).selectExpr(
            f"'{spec.job}' AS job", f"{spec.county} AS county", "year"
        )
        for table_name, spec in TIDY_TABLES.items()
    )
    coverage_aggs = {
        "row_count": "count(*)",
        "first_year": "min(year)",
        "last_year": "max(year)",
    }
    known_counties_df = (
        space.input("demographic").selectExpr("county", "true AS known").distinct()
    )
    return (
        aggregate_by_keys(combined_df, ["job", "county"], coverage_aggs)
        .join(known_counties_df, "county", "left")
        .selectExpr("job", "county", *coverage_aggs, "known IS NOT NULL AS known")
    )


def _build_tidy_table(space: Workspace, table_name: str) -> DataFrame:
    return TIDY_TABLES[table_name].build(space.input(TIDY_TABLES[table_name].source))


def _load(space: Workspace, table_name: str) -> DataFrame:
    return space.store.replace(
        table_name,
        space.store.export_csv(
            f"exports/{table_name}", _build_tidy_table(space, table_name), bom=True
        ),
    )


def _load_with_validation(
    space: Workspace, table_name: str, rejected_df: DataFrame, strict: bool
) -> DataFrame:
    store = space.store

    def write_rejected_sheets() -> DataFrame:
        return store.replace(f"rejected/{table_name}", rejected_df.drop("passed"))

    if strict:
        raise_on_violations(write_rejected_sheets())
        return _load(space, table_name)
    return run_concurrently(
        space.spark, [lambda: _load(space, table_name), write_rejected_sheets]
    )[0]


def _validate_report_sheets(
    space: Workspace, report_layouts: Sequence[ReportLayout]
) -> DataFrame:
    return validate_sheets(space.input("report_cells"), report_layouts, ["file_name"])


def _find_rejected_or_missing_sheets(
    space: Workspace, reports: Sequence[tuple[ReportLayout, str]]
) -> DataFrame:
    """Return the yearly sheets that are missing or fail validation, given (layout, file name template) pairs."""
    expected_rows = [
        (template.format(year=year), layout.name, year)
        for layout, template in reports
        for year in layouts.REPORT_YEARS
    ]
    expected_df = create_small_df(
        space.spark, expected_rows, "file_name string, report string, year int"
    )
    validation_df = _validate_report_sheets(space, [layout for layout, _ in reports])
    return (
        expected_df.join(validation_df, expected_df.columns, "left")
        .filter("passed IS NOT TRUE")
        .fillna({"check_name": "absent"})
    )
