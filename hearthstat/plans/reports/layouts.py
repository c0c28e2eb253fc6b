"""Cell layouts for the five types of annual workbook. Sheet, row and column indices are zero-based."""

from __future__ import annotations

from collections.abc import Mapping

from hearthstat.functions.syntax import is_in
from hearthstat.functions.text import get_token, strip_whitespace
from hearthstat.operators.report_grid import SheetCheck, ReportLayout

# A county that became a city; older reports use its former name.
RENAMED_COUNTIES = {"桃園縣": "桃園市"}

REPORT_YEARS = range(102, 110)
KINDERGARTEN_FILE = "幼兒(稚)園概況表.xls"
KINDERGARTEN_SHEET = "{year}縣市"
LABOR_MARITAL_FILE = "{year}年婚姻狀況別勞動力參與率.xls"
LABOR_AGE_FILE = "{year}年年齡組別勞動力參與率.xls"

# Row label of each measure in the household budget report.
BUDGET_LABELS = {
    "households": "家庭戶數",
    "persons_per_household": "平均每戶人數",
    "adults_per_household": "平均每戶成年人數",
    "persons_employed_per_household": "平均每戶就業人數",
    "income_recipients_per_household": "平均每戶所得收入者人數",
    "total_receipts": "一、所得收入總計",
    "nonconsumption_expenditures": "二、非消費支出",
    "disposable_income_mean": "可支配所得(平均數)",
    "disposable_income_median": "可支配所得(中位數)",
    "consumption_expenditures": "消費支出",
    "saving": "儲蓄",
    "current_receipts": "所得總額",
    "numbers_of_samples": "樣本戶數",
    "disposable_income_sd": "可支配所得標準差",
}

# Column index of the male participation rate for each age band; the female rate is in the next column.
LABOR_AGE_BAND_COLUMNS = {
    "15_19": 9,
    "20_24": 13,
    "25_29": 19,
    "30_34": 22,
    "35_39": 28,
    "40_44": 31,
}


def _expand_year_template(template: str) -> list[str]:
    return [template.format(year=year) for year in REPORT_YEARS]


def _build_labor_layout(
    name: str, file_template: str, label_column: int, columns: Mapping[str, int]
) -> ReportLayout:
    """Build a labor report layout: one area per row of sheet 0, with indented bilingual labels, among notes and partial rows."""
    return ReportLayout(
        name=name,
        applies_to=is_in("file_name", _expand_year_template(file_template)),
        region=f"sheet_no = 0 AND row_no >= 12 AND {is_in('col_no', [label_column, *columns.values()])}",
        line="row_no",
        area_cell=f"col_no = {label_column}",
        area_name=get_token("cell_text"),
        position="col_no",
        measures=columns,
        min_columns=len(columns) + 1,
        check=SheetCheck(
            "row_count",
            sheets="array(0)",
            inspected=f"col_no = {label_column}",
            times=25,
        ),
    )


_STRIPPED_CELL_SQL = strip_whitespace("cell_text")

# One column per county on sheets 0 to 2; the measure rows continue on sheets 3 to 5.
BUDGET = ReportLayout(
    name="budget",
    applies_to="contains(file_name, '平均每戶家庭收支按區域別分.xls')",
    region="""col_no <= 7 AND sheet_no <= 5
        AND IF(sheet_no <= 2, row_no IN (5, 9, 10, 11, 12, 13, 14, 29), row_no IN (5, 32, 33, 34, 35, 36, 37, 38))""",
    line="col_no",
    area_cell="row_no = 5 AND col_no > 0",
    area_name=_STRIPPED_CELL_SQL,
    label_cell="row_no > 5 AND col_no = 0",
    position="cell_text",
    measures=BUDGET_LABELS,
    counts=("households", "numbers_of_samples"),
)

OWNERSHIP = ReportLayout(
    name="ownership",
    applies_to="contains(file_name, '家庭住宅及主要設備概況按區域別分.xls')",
    region="sheet_no <= 2 AND row_no IN (5, 16) AND col_no <= 7",
    line="col_no",
    area_cell="row_no = 5 AND col_no > 0",
    area_name=_STRIPPED_CELL_SQL,
    position="row_no",
    measures={"home_ownership_rate": 16},
    check=SheetCheck(
        "anchor_label",
        sheets="array(0, 1, 2)",
        inspected="row_no = 16 AND col_no = 0",
        expected="contains(cell_text, '自有(戶內經常居住成員所擁有)')",
        shown="cell_text",
    ),
)

# One sheet per year with 25 areas. Indices are normalized to the layout of years 103 to 108: in 102 the header is
# one row shorter and the enrollment counts shift one column left, and in 109 they shift two columns right.
_AREA_ROW_SQL = "row_no + IF(sheet_name = '102縣市', 1, 0)"
_PUPIL_COLUMN_SQL = (
    "col_no + CASE sheet_name WHEN '102縣市' THEN 1 WHEN '109縣市' THEN -2 ELSE 0 END"
)
_KINDERGARTEN_COLUMNS = {
    "total_school_nums": 2,
    "public_school_nums": 3,
    "total_children": 18,
    "public_children": 19,
}
KINDERGARTEN = ReportLayout(
    name="kindergarten",
    applies_to=f"file_name = '{KINDERGARTEN_FILE}' AND {is_in('sheet_name', _expand_year_template(KINDERGARTEN_SHEET))}",
    year_source="sheet_name",
    region=f"col_no IN (0, 2, 3, 17, 18, 19, 20, 21) AND {_AREA_ROW_SQL} >= 7 AND {_AREA_ROW_SQL} <= 31",
    line="row_no",
    area_cell="col_no = 0",
    area_name=_STRIPPED_CELL_SQL,
    position=f"IF(col_no <= 3, col_no, {_PUPIL_COLUMN_SQL})",
    measures=_KINDERGARTEN_COLUMNS,
    counts=tuple(_KINDERGARTEN_COLUMNS),
    check=SheetCheck(
        "last_label",
        sheets="array(sheet_no)",
        inspected=f"{_AREA_ROW_SQL} = 31 AND col_no = 0",
        expected=f"{_STRIPPED_CELL_SQL} = '連江縣'",
        shown=_STRIPPED_CELL_SQL,
    ),
)

_MARITAL_RATES = [
    f"{status}{sex}"
    for status in ("", "never_married_", "married_", "divorced_")
    for sex in ("total", "male", "female")
]
LABOR_MARITAL = _build_labor_layout(
    "labor_marital",
    LABOR_MARITAL_FILE,
    label_column=0,
    columns={rate: column for column, rate in enumerate(_MARITAL_RATES, start=1)},
)

LABOR_AGE = _build_labor_layout(
    "labor_age",
    LABOR_AGE_FILE,
    label_column=1,
    columns={
        f"age_{band}_{sex}": column + offset
        for band, column in LABOR_AGE_BAND_COLUMNS.items()
        for offset, sex in enumerate(("male", "female"))
    },
)

LABOR_LAYOUTS = (LABOR_MARITAL, LABOR_AGE)
ALL_LAYOUTS = (BUDGET, OWNERSHIP, KINDERGARTEN, *LABOR_LAYOUTS)
