"""Parse the cells of report workbooks into tidy tables using declarative layouts.

Cells have the columns ``file_name, sheet_no, sheet_name, row_no, col_no, cell_text``. A layout specifies where
an area's name and figures are located; the row or column that contains them is the area's *line*. Any number of
layouts and workbooks are processed in one scan and one shuffle. A task holds at most one workbook's figures at
a time, so its memory use is bounded by the limits of the spreadsheet format.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthstat.functions.codes import parse_year_prefix
from hearthstat.functions.numbers import to_number, to_exact_bigint
from hearthstat.functions.syntax import (
    array_literal,
    case_when,
    literal,
    alias_expressions,
    is_in,
)
from hearthstat.functions.text import recode
from hearthstat.operators.aggregates import aggregate_by_keys

# Bitmask of a row's populated columns, so duplicate cells are counted once.
_COLUMN_BITMASK_SQL = "bit_or(shiftleft(1L, col_no))"
# Cell columns kept for the shuffle once the report and year have been derived from the file name.
_IDENTIFIED_CELL_COLUMNS = (
    "report",
    "year",
    "sheet_no",
    "sheet_name",
    "row_no",
    "col_no",
    "cell_text",
)


@dataclass(frozen=True)
class SheetCheck:
    """A validation rule that detects shifted or incomplete sheets. Conditions and values are SQL over a cell.

    A sheet passes if exactly ``times`` of its complete lines have an inspected cell that satisfies ``expected``.

    Attributes:
        sheets: Array of the sheets that must pass. If any fails, the workbook's figures for that year are dropped.
        inspected: Condition selecting the cells to check, at most one per line.
        expected: Condition that an inspected cell must satisfy.
        shown: Value to report for an inspected cell. If unset, the number of valid lines is reported.
    """

    name: str
    sheets: str
    inspected: str
    expected: str = "true"
    shown: str | None = None
    times: int = 1


NO_CHECK = SheetCheck("none", sheets="array()", inspected="false")


@dataclass(frozen=True)
class ReportLayout:
    """The cell layout of one report type. Conditions and values are SQL over a cell.

    Attributes:
        applies_to: Condition on the file or sheet name. Lines, areas and measures cannot depend on the file name.
        region: Condition selecting the cells to read.
        line: ``row_no`` if there is one row per area, ``col_no`` if there is one column per area.
        area_cell: Condition selecting the cell that contains a line's area name.
        area_name: Expression extracting the area name from that cell. Lines with a null or empty name are dropped.
        measures: Mapping of each measure name to the value of ``position`` in its cells.
        label_cell: If set, ``position`` is matched only on this cell, which determines the measure for its whole row.
        counts: Measures that must be integers.
        min_columns: How many of its first 64 columns a row must populate to be complete. Incomplete rows are dropped.
        year_source: The column whose first three characters are the year.
    """

    name: str
    applies_to: str
    region: str
    line: str
    area_cell: str
    area_name: str
    position: str
    measures: Mapping[str, int | str]
    label_cell: str | None = None
    counts: Sequence[str] = ()
    min_columns: int = 0
    year_source: str = "file_name"
    check: SheetCheck = NO_CHECK

    def __post_init__(self) -> None:
        if self.min_columns and self.check.shown:
            raise ValueError("a check either counts complete rows or shows a cell")


def read_figures(
    cells_df: DataFrame,
    layouts: Sequence[ReportLayout],
    workbook_keys: Sequence[str] = (),
    deduplicate: bool = False,
    colocated: bool = False,
) -> DataFrame:
    """Extract ``report, year, area, measure, figure`` for the cells of each area's line in valid workbooks.

    ``workbook_keys`` are the columns that distinguish workbooks with the same report and year. The area name cell is
    included and flagged by ``names_area``, so areas without figures are retained. Non-numeric cells get a null figure.
    ``deduplicate`` costs a second shuffle, but stops a workbook with many duplicate deliveries from overloading a task.
    Set ``colocated`` to skip repartitioning when each workbook is already in a single partition.
    """
    partition_keys = ", ".join([*workbook_keys, "year", "report"])
    line_window = f"OVER (PARTITION BY {partition_keys}, sheet_no, line)"
    has_label_cells = any(layout.label_cell for layout in layouts)
    row_measure_expr = (
        f"max(row_measure) OVER (PARTITION BY {partition_keys}, sheet_no, row_no)"
        if has_label_cells
        else "NULL"
    )
    in_region = " OR ".join(
        f"({layout.applies_to}) AND ({layout.region})" for layout in layouts
    )
    required_lines_expr = _case_by_report(
        layouts, lambda layout: f"{layout.check.times} * size({layout.check.sheets})"
    )
    projected_df = _identify_reports(cells_df.filter(in_region), layouts).select(
        *workbook_keys, *_IDENTIFIED_CELL_COLUMNS
    )
    prepared_df = projected_df.distinct() if deduplicate else projected_df
    partitioned_df = (
        prepared_df if colocated else prepared_df.repartition(*workbook_keys, "year")
    )
    return (
        _annotate_cells(
            partitioned_df,
            layouts,
            workbook_keys,
            "line",
            "area",
            "measure",
            "row_measure",
            "as_expected",
        )
        .selectExpr(
            "* EXCEPT (area, measure)",
            f"coalesce({row_measure_expr}, measure) AS measure",
            "area IS NOT NULL AS names_area",
            f"max(area) {line_window} AS area",
            f"{_is_complete(layouts, f'{_COLUMN_BITMASK_SQL} {line_window}')} AS complete",
        )
        .selectExpr(
            "*",
            f"count_if(as_expected AND complete) OVER (PARTITION BY {partition_keys}) AS good_lines",
        )
        .filter(
            f"good_lines = {required_lines_expr} AND complete AND area != '' AND year IS NOT NULL"
        )
    )


def build_measure_aggregate(layout: ReportLayout, measure: str) -> str:
    """Build the SQL aggregate that pivots one measure from an area's ``read_figures`` rows into a typed column."""
    return f"max(IF(measure = '{measure}', {to_exact_bigint('figure') if measure in layout.counts else 'figure'}, NULL))"


def to_long_format(
    figures_df: DataFrame, layouts: Sequence[ReportLayout], workbook_keys: Sequence[str]
) -> DataFrame:
    """Return one row per workbook, report, year, area and measure. Missing cells get a null ``figure``."""
    all_measures = _case_by_report(
        layouts, lambda layout: array_literal(layout.measures)
    )
    count_measures = array_literal(name for layout in layouts for name in layout.counts)
    exploded_df = figures_df.selectExpr(
        "* EXCEPT (measure)",
        f"explode(IF(names_area, {all_measures}, array(measure))) AS measure",
    ).filter("measure IS NOT NULL")
    figure_agg = f"max(IF(names_area OR figure % 1 != 0 AND array_contains({count_measures}, measure), NULL, figure))"
    return aggregate_by_keys(
        exploded_df,
        [*workbook_keys, "report", "year", "area", "measure"],
        {"figure": figure_agg},
    )


def validate_sheets(
    cells_df: DataFrame, layouts: Sequence[ReportLayout], workbook_keys: Sequence[str]
) -> DataFrame:
    """Return one row per required sheet with the ``check_name``, the value ``found`` and whether it ``passed``.

    A required sheet that is missing from the workbook is reported as failed.
    """
    layouts = [layout for layout in layouts if layout.check is not NO_CHECK]
    group_keys = [*workbook_keys, "report", "year"]
    identified_df = _identify_reports(prune_unused_cells(cells_df, layouts), layouts)
    annotated_df = _annotate_cells(
        identified_df, layouts, workbook_keys, "line", "as_expected", "shown"
    )
    valid_line_agg = (
        f"bool_or(as_expected) AND {_is_complete(layouts, _COLUMN_BITMASK_SQL)}"
    )
    # Use `shown` as a grouping key, since aggregating a string would force a sort of all cells.
    lines_df = aggregate_by_keys(
        annotated_df,
        [*group_keys, "sheet_no", "line", "shown"],
        {"good": valid_line_agg},
    )
    required_sheets_df = lines_df.selectExpr(
        "*",
        f"explode({_case_by_report(layouts, lambda layout: layout.check.sheets)}) AS sheet",
    )
    sheet_aggs = {
        "good_lines": "count_if(good AND sheet_no = sheet)",
        "shown": "max(IF(sheet_no = sheet, shown, NULL))",
    }
    return aggregate_by_keys(
        required_sheets_df, [*group_keys, "sheet"], sheet_aggs
    ).selectExpr(
        *group_keys,
        "sheet AS sheet_no",
        f"{_case_by_report(layouts, lambda layout: literal(layout.check.name))} AS check_name",
        f"{_case_by_report(layouts, lambda layout: 'shown' if layout.check.shown else 'string(good_lines)')} AS found",
        f"good_lines = {_case_by_report(layouts, lambda layout: layout.check.times)} AS passed",
    )


def prune_unused_cells(
    cells_df: DataFrame, layouts: Sequence[ReportLayout]
) -> DataFrame:
    """Filter to cells of known reports. Unused cells are nulled out and kept only to show that their sheet exists."""
    in_region = case_when((layout.applies_to, layout.region) for layout in layouts)
    content_cols = ("row_no", "col_no", "cell_text")
    return (
        cells_df.filter(" OR ".join(f"({layout.applies_to})" for layout in layouts))
        .selectExpr("*", f"{in_region} AS in_region")
        .selectExpr(
            *(
                (
                    f"IF(in_region, {name}, NULL) AS {name}"
                    if name in content_cols
                    else name
                )
                for name in cells_df.columns
            )
        )
    )


def _case_by_report(
    layouts: Sequence[ReportLayout], part: Callable[[ReportLayout], object]
) -> str:
    """Build a CASE expression selecting ``part(layout)`` by report. Layouts with the same value share a branch."""
    reports_by_value = defaultdict(list)
    for layout in layouts:
        reports_by_value[part(layout)].append(layout.name)
    return case_when(
        (is_in("report", names), value) for value, names in reports_by_value.items()
    )


def _is_complete(layouts: Sequence[ReportLayout], bitmask_expr: str) -> str:
    return f"bit_count({bitmask_expr}) >= {_case_by_report(layouts, lambda layout: layout.min_columns)}"


def _cell_role_expressions(layout: ReportLayout) -> dict[str, str]:
    """Return the SQL expression for each cell role in the given layout."""
    measure_expr = recode(
        layout.position, {position: name for name, position in layout.measures.items()}
    )
    check = layout.check
    return {
        "line": layout.line,
        "area": f"IF({layout.area_cell}, {layout.area_name}, NULL)",
        "measure": "string(NULL)" if layout.label_cell else measure_expr,
        "row_measure": (
            f"IF({layout.label_cell}, {measure_expr}, NULL)"
            if layout.label_cell
            else "string(NULL)"
        ),
        "as_expected": f"({check.inspected}) AND {check.expected}",
        "shown": (
            f"IF({check.inspected}, {check.shown}, NULL)"
            if check.shown
            else "string(NULL)"
        ),
    }


def _identify_reports(
    cells_df: DataFrame, layouts: Sequence[ReportLayout]
) -> DataFrame:
    """Add ``report`` and ``year`` columns to the cells of known reports."""
    report_expr = case_when(
        (layout.applies_to, literal(layout.name)) for layout in layouts
    )
    year_expr = parse_year_prefix(
        _case_by_report(layouts, lambda layout: layout.year_source)
    )
    return cells_df.selectExpr("*", f"{report_expr} AS report", f"{year_expr} AS year")


def _annotate_cells(
    cells_df: DataFrame,
    layouts: Sequence[ReportLayout],
    workbook_keys: Sequence[str],
    *roles: str,
) -> DataFrame:
    """Select each identified cell's workbook keys, position and numeric figure, plus a column for each of ``roles``."""
    column_exprs = {
        role: _case_by_report(
            layouts, lambda layout, role=role: _cell_role_expressions(layout)[role]
        )
        for role in roles
    }
    column_exprs["figure"] = to_number("cell_text")
    return cells_df.selectExpr(
        *workbook_keys,
        "report",
        "year",
        "sheet_no",
        "row_no",
        "col_no",
        *alias_expressions(column_exprs),
    )
