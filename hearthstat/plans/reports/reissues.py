"""Validate and tidy reissued workbooks, keeping the latest version of each figure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.text import correct_misspelled_name
from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.operators.columns import derive_columns
from hearthstat.operators.joins import union_all
from hearthstat.operators.quality import raise_on_violations
from hearthstat.operators.report_grid import (
    validate_sheets,
    to_long_format,
    read_figures,
)
from hearthstat.plans.reports.layouts import ALL_LAYOUTS, RENAMED_COUNTIES
from hearthstat.workspace import Workspace

ISSUE_COLUMNS = ("workbook_id", "issued_on")
INDICATOR_KEYS = ("report", "year", "area", "measure")
FIGURES_TABLE = "report_figures"
REJECTED_TABLE = "rejected/report_reissues"


def tidy_figures(
    cells: DataFrame,
    workbook: Sequence[str] = ISSUE_COLUMNS,
    drop_repeats: bool = False,
    gathered: bool = False,
) -> DataFrame:
    """Return one row per workbook, report, year, area and measure, across all five report layouts."""
    figures_df = read_figures(cells, ALL_LAYOUTS, workbook, drop_repeats, gathered)
    return to_long_format(
        derive_columns(
            figures_df, area=correct_misspelled_name("area", RENAMED_COUNTIES)
        ),
        ALL_LAYOUTS,
        workbook,
    )


def check_reissues(cells: DataFrame) -> DataFrame:
    """Validate the sheet layouts of reissued workbooks and return each result with a ``passed`` flag."""
    validation_df = validate_sheets(cells, ALL_LAYOUTS, ["workbook_id", "file_name"])
    return validation_df.select(
        "workbook_id", "sheet_no", "file_name", "check_name", "found", "passed"
    )


def filter_failed_sheets(validation_df: DataFrame) -> DataFrame:
    """Return the sheets that failed validation."""
    return validation_df.filter("NOT passed").drop("passed")


def get_latest_figures(figures_df: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return each indicator's latest figure, even if null, by issue date and then highest workbook id.

    Rows with no issue date rank lowest. Using ``max`` allows partial aggregation before the shuffle and makes
    the result independent of row order and duplicates. ``carried`` columns keep their single non-null value.
    """
    aggregations = {
        "latest": "max((issued_on, workbook_id, figure))",
        **{name: f"max({name})" for name in carried},
    }
    return aggregate_by_keys(figures_df, INDICATOR_KEYS, aggregations).select(
        *INDICATOR_KEYS,
        "latest.figure",
        "latest.workbook_id",
        "latest.issued_on",
        *carried,
    )


def upsert_figures(stored_df: DataFrame, reissued_df: DataFrame) -> DataFrame:
    """Upsert reissued figures into the indicator table, preserving ``original_figure``."""
    return get_latest_figures(
        union_all([stored_df, reissued_df]), carried=["original_figure"]
    )


def report_layout_violations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """List the sheets of reissued workbooks that fail layout validation; with ``strict``, raise if any do."""
    violations_df = filter_failed_sheets(
        check_reissues(Workspace(spark, data_dir, output_dir).input("report_reissues"))
    )
    if strict:
        raise_on_violations(violations_df)
    return violations_df


def tidy_report_reissues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert all reissued workbooks into one long-format table, and store the rejected sheets."""
    space = Workspace(spark, data_dir, output_dir)
    cells = space.input("report_reissues")
    space.store.replace(REJECTED_TABLE, filter_failed_sheets(check_reissues(cells)))
    return tidy_figures(cells, drop_repeats=True)


def merge_report_reissues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert reissued figures into the stored table ``report_figures``, keeping the latest version of each.

    The first run initializes the table from the original reports. The merge is idempotent, so later runs can
    receive reissues in any order and more than once.
    """
    space = Workspace(spark, data_dir, output_dir)
    stored_df = space.stored_once(FIGURES_TABLE, lambda: _read_original_figures(space))
    cells = space.input("report_reissues")
    output_tables = {
        FIGURES_TABLE: upsert_figures(
            stored_df, tidy_figures(cells, drop_repeats=True)
        ),
        REJECTED_TABLE: filter_failed_sheets(check_reissues(cells)),
    }
    return space.store_all(output_tables)[FIGURES_TABLE]


def _read_original_figures(space: Workspace) -> DataFrame:
    return tidy_figures(space.input("report_cells"), ["file_name"]).selectExpr(
        *INDICATOR_KEYS,
        "figure",
        "bigint(NULL) AS workbook_id",
        "date(NULL) AS issued_on",
        "figure AS original_figure",
    )
