"""Transformations that build the six tidy report tables from raw cells and files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthstat.functions.codes import parse_year, split_period
from hearthstat.functions.numbers import to_number
from hearthstat.functions.syntax import alias_expressions, is_in
from hearthstat.functions.text import (
    normalize_variant_characters,
    correct_misspelled_name,
    strip_whitespace,
)
from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.operators.joins import full_outer_join_all
from hearthstat.operators.panel import add_period_change
from hearthstat.operators.report_grid import build_measure_aggregate, read_figures
from hearthstat.plans.reports import layouts
from hearthstat.plans.reports.layouts import RENAMED_COUNTIES
from hearthstat.sources.csv_files import melt_csv_documents

COUNTY_YEAR_KEYS = ("year", "county")

LABOR_TABLE = "labor_force_participation_rate"
WORKBOOK_TABLES = {
    "family_income_exp": (layouts.BUDGET,),
    "home_ownership_rate": (layouts.OWNERSHIP,),
    "kindergarten_data": (layouts.KINDERGARTEN,),
    LABOR_TABLE: layouts.LABOR_LAYOUTS,
}

FERTILITY_FILE = "育齡婦女之年齡別生育率.xlsx"
FERTILITY_LAST_COLUMN = 217
FIRST_FERTILITY_YEAR = 100
# Maps each five-year age band's output column to its header in the fertility sheet.
FERTILITY_BANDS = {
    f"age{age}_{age + 4}_childbearing": f"{age}-{age + 4}歲" for age in range(15, 50, 5)
}

MOTHER_AGE_FILE = "首次生產婦女之平均年齡(生第一胎平均年齡).xls"
MOTHER_AGE_SHEETS = {"mean_age_childbearing": 2, "mean_age_first_childbearing": 3}

# Source files for the price-to-income ratio and the mortgage burden ratio.
HOUSING_FILES = {"pir": "房價所得比.csv", "mbr": "貸款負擔率.csv"}
HOUSING_PERIOD_HEADER = "年度季別"
HOUSING_NOT_REPORTED = "---"
VARIANT_CHARACTERS = {"台": "臺"}


def tidy_household_budget(cells: DataFrame) -> DataFrame:
    """Return 14 income and spending measures per year and county."""
    return _build_workbook_table(cells, "family_income_exp")


def tidy_home_ownership(cells: DataFrame) -> DataFrame:
    """Return the share of households that own their home, per year and county."""
    return _build_workbook_table(cells, "home_ownership_rate")


def tidy_kindergarten(cells: DataFrame) -> DataFrame:
    """Return total and public kindergarten and pupil counts per year and county."""
    return _build_workbook_table(cells, "kindergarten_data")


def tidy_labor_force(cells: DataFrame) -> DataFrame:
    """Return labor force participation rates by marital status and by age band, per year and area."""
    return _build_workbook_table(cells, LABOR_TABLE).withColumnRenamed("county", "area")


def extract_workbook_measures(
    cells: DataFrame, measures_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extract the requested measures of several ``WORKBOOK_TABLES`` in one pass, by ``year`` and ``county``.

    ``in_<table>`` is true if that table contains the row, and null otherwise. A county with two spellings in
    the reports gets one row per spelling, which ``full_outer_join_all`` merges. The labor table contains the
    areas of the marital-status report, limited to years whose age report also passes validation.
    """
    required_layouts = [
        layout for table in measures_by_table for layout in WORKBOOK_TABLES[table]
    ]
    layout_by_measure = {
        measure: layout for layout in required_layouts for measure in layout.measures
    }
    measure_aggs = {
        name: build_measure_aggregate(layout_by_measure[name], name)
        for names in measures_by_table.values()
        for name in names
    }
    presence_aggs = {
        f"in_{layout.name}": f"bool_or(report = '{layout.name}')"
        for layout in required_layouts
    }
    presence_conditions = {
        table: f"in_{WORKBOOK_TABLES[table][0].name}" for table in measures_by_table
    }
    if LABOR_TABLE in measures_by_table:
        presence_conditions[
            LABOR_TABLE
        ] += " AND bool_or(in_labor_age) OVER (PARTITION BY year)"
    return (
        aggregate_by_keys(
            read_figures(cells, required_layouts),
            ["year", "area"],
            measure_aggs | presence_aggs,
        )
        .selectExpr(
            "*",
            *(
                f"IF({condition}, true, NULL) AS in_{table}"
                for table, condition in presence_conditions.items()
            ),
        )
        .selectExpr(
            "year",
            f"{correct_misspelled_name('area', RENAMED_COUNTIES)} AS county",
            *(
                f"IF(in_{table}, {name}, NULL) AS {name}"
                for table, names in measures_by_table.items()
                for name in names
            ),
            *(f"in_{table}" for table in measures_by_table),
        )
    )


def tidy_fertility(cells: DataFrame) -> DataFrame:
    """Return births per 1,000 women in seven age bands and mean maternal ages, per year and county."""
    return _parse_fertility_rates(cells).join(
        _parse_mother_ages(cells), list(COUNTY_YEAR_KEYS), "left"
    )


def tidy_housing_burden(files: DataFrame, by_calendar: bool = False) -> DataFrame:
    """Return price-to-income and mortgage burden ratios per quarter and city, with their four-quarter changes.

    The lag counts the quarters that a file reports for any city, so a quarter missing for all cities is
    skipped. With ``by_calendar``, the change is always relative to the same quarter of the previous year.
    """
    cells = melt_csv_documents(
        files.filter(is_in("file_name", HOUSING_FILES.values())),
        HOUSING_PERIOD_HEADER,
        "Big5",
    )
    key_exprs = split_period("id") | {
        "city": normalize_variant_characters("header", VARIANT_CHARACTERS)
    }
    figures_df = cells.selectExpr(
        "file_name", "cell_text", *alias_expressions(key_exprs)
    ).filter(
        f"cell_text IS DISTINCT FROM '{HOUSING_NOT_REPORTED}' AND year + season IS NOT NULL"
    )
    quarter_index = (
        "4 * year + season"
        if by_calendar
        else "dense_rank() OVER (PARTITION BY file_name ORDER BY year, season)"
    )
    changes_df = add_period_change(
        figures_df,
        ["file_name", "city"],
        quarter_index,
        to_number("cell_text"),
        steps=4,
        digits=4,
    )
    measure_aggs = {
        f"{prefix}{measure}": f"max(IF(file_name = '{file_name}', {value_expr}, NULL))"
        for measure, file_name in HOUSING_FILES.items()
        for prefix, value_expr in (
            ("", to_number("cell_text")),
            ("year_change_", "change"),
        )
    }
    quarterly_df = aggregate_by_keys(
        changes_df, ["year", "season", "city"], measure_aggs | {"files": "count(*)"}
    )
    return quarterly_df.filter(f"files = {len(HOUSING_FILES)}").drop("files")


def _build_workbook_table(cells: DataFrame, table: str) -> DataFrame:
    measures = [name for layout in WORKBOOK_TABLES[table] for name in layout.measures]
    measures_df = (
        extract_workbook_measures(cells, {table: measures})
        .filter(f"in_{table}")
        .drop(f"in_{table}")
    )
    return full_outer_join_all(COUNTY_YEAR_KEYS, [measures_df])


def _parse_fertility_rates(cells: DataFrame) -> DataFrame:
    """Reshape the fertility sheet, which has one row per year and a block of age-band columns per county."""
    block_width = len(FERTILITY_BANDS)
    sheet_df = cells.filter(
        f"file_name = '{FERTILITY_FILE}' AND sheet_no = 0 AND col_no <= {FERTILITY_LAST_COLUMN}"
    )
    with_headers_df = sheet_df.repartition("file_name").selectExpr(
        "row_no",
        "col_no",
        f"{to_number('cell_text')} AS rate",
        "max(IF(col_no = 0, cell_text, NULL)) OVER (PARTITION BY file_name, row_no) AS year_label",
        *(
            f"collect_set(IF(row_no = {header_row}, (col_no, cell_text), NULL)) OVER (PARTITION BY file_name) AS {name}"
            for name, header_row in (("counties", 2), ("bands", 3))
        ),
    )
    # A merged header can be in any column of its block, so match headers by order. The first one is a caption.
    county_expr = (
        f"get(sort_array(counties), int((col_no - 1) div {block_width}) + 1).cell_text"
    )
    # Filter out non-numeric cells first, so a county-year with no rates is dropped rather than zero-filled.
    rates_df = with_headers_df.filter(
        "row_no >= 4 AND col_no > 0 AND rate IS NOT NULL"
    ).selectExpr(
        f"{parse_year(strip_whitespace('year_label'), '年')} AS year",
        f"{correct_misspelled_name(county_expr, RENAMED_COUNTIES)} AS county",
        f"{strip_whitespace(f'map_from_entries(bands)[(col_no - 1) % {block_width} + 1]')} AS band",
        "rate",
    )
    band_aggs = {
        name: f"ifnull(max(IF(band = '{band}', rate, NULL)), 0)"
        for name, band in FERTILITY_BANDS.items()
    }
    return aggregate_by_keys(
        rates_df.filter(f"year >= {FIRST_FERTILITY_YEAR} AND county IS NOT NULL"),
        COUNTY_YEAR_KEYS,
        band_aggs,
    )


def _parse_mother_ages(cells: DataFrame) -> DataFrame:
    """Unpivot the two maternal age sheets, which have counties in column 37 and years in the next ten columns."""
    cell_range_df = cells.filter(
        f"file_name = '{MOTHER_AGE_FILE}' AND {is_in('sheet_no', MOTHER_AGE_SHEETS.values())}"
        " AND row_no BETWEEN 2 AND 25 AND col_no BETWEEN 37 AND 47"
    )
    label_expr = strip_whitespace("cell_text")
    ages_df = cell_range_df.repartition("sheet_no").selectExpr(
        "*",
        f"max(IF(row_no = 2, {parse_year(label_expr, '年')}, NULL)) OVER (PARTITION BY sheet_no, col_no) AS year",
        f"max(IF(col_no = 37, {label_expr}, NULL)) OVER (PARTITION BY sheet_no, row_no) AS county",
        f"{to_number('cell_text')} AS age",
    )
    sheet_aggs = {
        name: f"max(IF(sheet_no = {sheet_no}, age, NULL))"
        for name, sheet_no in MOTHER_AGE_SHEETS.items()
    }
    return aggregate_by_keys(
        ages_df.filter("row_no > 2 AND col_no > 37"), COUNTY_YEAR_KEYS, sheet_aggs
    )
