"""Tests for the report loaders, using small workbooks that reproduce real data quality issues."""

import pytest

from hearthstat.operators.quality import LayoutError
from hearthstat.plans.reports import loaders, reissues, tidy
from hearthstat.plans.reports.layouts import KINDERGARTEN_FILE
from hearthstat.sources.downloads import read_downloads
from hearthstat.sources.inputs import SCHEMAS
from hearthstat.sources.sheets import scan_sheets
from hearthstat.sources.store import TableStore
from tests.support import to_sorted_tuples
from tests.workbooks import (
    OWNED_LABEL,
    make_area_names,
    labor,
    ownership,
    make_reissue_rows,
    sheet,
)

CELLS_SCHEMA = SCHEMAS["report_cells"]


def test_budget_measures_are_matched_by_label_within_cell_range(table):
    file_name = "108年平均每戶家庭收支按區域別分.xls"
    first_sheet = {
        (5, 1): "桃園　縣",
        (5, 2): "乙縣",
        (5, 3): "丙縣",
        (5, 8): "欄外",
        (5, 0): "項目",
    }
    first_sheet |= {
        (12, 0): "家庭戶數",
        (12, 1): "10.0",
        (12, 2): "10.5",
        (20, 0): "儲蓄",
        (20, 1): "999",
    }
    second_sheet = {
        (5, 4): "桃園市",
        (33, 0): "儲蓄",
        (33, 4): "-2.5",
        (34, 0): "儲蓄 ",
        (34, 4): "999",
    }
    budget = tidy.tidy_household_budget(
        table(
            CELLS_SCHEMA,
            sheet(file_name, 0, first_sheet) + sheet(file_name, 3, second_sheet),
        )
    )
    assert to_sorted_tuples(
        budget.select("year", "county", "households", "saving")
    ) == [
        (108, "丙縣", None, None),
        (108, "乙縣", None, None),
        (108, "桃園市", 10, -2.5),
    ]


def test_kindergarten_layout_depends_on_the_year(table):
    def make_year_sheet(sheet_no, year, last_row, last_label="連 江 縣"):
        values = {
            (last_row, column): str(column) for column in (2, 3, 17, 18, 19, 20, 21)
        }
        return sheet(
            KINDERGARTEN_FILE,
            sheet_no,
            {(last_row, 0): last_label} | values,
            f"{year}縣市",
        )

    cells = (
        make_year_sheet(0, 102, 30)
        + make_year_sheet(1, 103, 31)
        + make_year_sheet(2, 109, 31)
        + make_year_sheet(3, 104, 30)
        + make_year_sheet(4, 101, 31)
    )
    assert to_sorted_tuples(tidy.tidy_kindergarten(table(CELLS_SCHEMA, cells))) == [
        (102, "連江縣", 2, 3, 17, 18),
        (103, "連江縣", 2, 3, 18, 19),
        (109, "連江縣", 2, 3, 20, 21),
    ]


def test_labor_requires_both_reports_and_joins_before_renaming_areas(table):
    cells = labor(102, "marital", ["桃園縣", *make_area_names(24)]) + labor(
        102, "age", ["桃園市", *make_area_names(24)], rate="70"
    )
    cells += labor(102, "marital", make_area_names(26))[-13:-1]
    cells += (
        labor(103, "marital", make_area_names(25))
        + labor(103, "age", make_area_names(26))
        + labor(104, "marital", make_area_names(25))
    )
    rates = tidy.tidy_labor_force(table(CELLS_SCHEMA, cells)).select(
        "year", "area", "total", "age_40_44_female"
    )
    assert to_sorted_tuples(rates) == sorted(
        [
            (102, "桃園市", 50.0, None),
            *((102, area, 50.0, 70.0) for area in make_area_names(24)),
        ]
    )


def test_fertility_drops_empty_blocks_before_filling_nulls(table):
    rates = {
        (2, 0): "地區",
        (2, 3): "桃園縣",
        (2, 4): "桃園市",
        (4, 0): "99年",
        (5, 0): "100年",
        (6, 0): "101年",
    }
    rates |= {
        (3, column): f" {age}-{age + 4}歲"
        for column, age in enumerate(range(15, 50, 5), start=1)
    }
    rates |= {
        (4, 1): "1",
        (5, 1): "-",
        (5, 2): "5",
        (5, 8): "-",
        (6, 1): "-",
        (6, 8): "7",
        (6, 15): "9",
    }
    ages = {
        (2, 38): "100年",
        (3, 37): "桃 園 市",
        (3, 38): "31.5",
        (4, 37): "別縣",
        (4, 38): "30",
    }
    cells = table(
        CELLS_SCHEMA,
        sheet(tidy.FERTILITY_FILE, 0, rates) + sheet(tidy.MOTHER_AGE_FILE, 2, ages),
    )
    assert to_sorted_tuples(tidy.tidy_fertility(cells)) == [
        (100, "桃園市", 0, 5, 0, 0, 0, 0, 0, 31.5, None),
        (101, "桃園市", 7, 0, 0, 0, 0, 0, 0, None, None),
    ]


@pytest.mark.parametrize(
    ("by_calendar", "changes"),
    [(False, [None, 5.0, None, 5.0]), (True, [4.0, 4.0, 4.0, None])],
)
def test_housing_yoy_change_with_quarter_missing_for_all_cities(
    table, by_calendar, changes
):
    quarters = [
        ("099Q1", 1, 1),
        ("099Q2", 2, "---"),
        ("099Q3", "---", "---"),
        ("099Q4", 4, "n/a"),
    ]
    quarters += [("100Q1", 5, 5), ("100Q2", 6, 6)]
    price_csv = "年度季別,甲市,台市\r\n" + "".join(
        f"{period},{a},{b}\r\n" for period, a, b in reversed(quarters)
    )
    burden_csv = "台市,年度季別,甲市,丙市\r\n" + "".join(
        f"1,{period},1,1\r\n" for period, _, _ in quarters
    )
    files = zip(
        tidy.HOUSING_FILES.values(),
        [price_csv.encode("big5"), burden_csv.encode("big5")],
    )
    housing = tidy.tidy_housing_burden(
        table(SCHEMAS["housing_files"], files), by_calendar
    )
    second_year = housing.filter("year = 100").select(
        "city", "season", "year_change_pir"
    )
    assert [change for _, _, change in to_sorted_tuples(second_year)] == changes
    assert to_sorted_tuples(
        housing.filter("year = 99 AND city = '臺市'").select("season", "pir")
    ) == [(1, 1.0), (4, None)]


def test_loaders_run_on_tables_built_from_downloads(spark, tmp_path):
    sheet_dir = (
        tmp_path
        / "sheets"
        / f"file_name={KINDERGARTEN_FILE}"
        / "sheet_no=1"
        / "sheet_name=108縣市"
    )
    sheet_dir.mkdir(parents=True)
    (sheet_dir / "sheet.csv").write_text("\n" * 31 + "連江縣,,5,4\n", encoding="utf-8")
    for file_name in tidy.HOUSING_FILES.values():
        (tmp_path / file_name).write_text(
            "年度季別,台北市\n108Q4,1.5\n", encoding="big5"
        )
    input_dir = str(tmp_path / "data")
    scan_sheets(spark, str(tmp_path / "sheets"), name_pattern="").write.parquet(
        f"{input_dir}/report_cells.parquet"
    )
    read_downloads(spark, str(tmp_path), "*.csv").write.parquet(
        f"{input_dir}/housing_files.parquet"
    )
    assert to_sorted_tuples(loaders.load_kindergarten(spark, input_dir)) == [
        (108, "連江縣", 5, 4, None, None)
    ]
    assert to_sorted_tuples(loaders.load_housing_burden(spark, input_dir)) == [
        (108, 4, "臺北市", 1.5, None, 1.5, None)
    ]


def test_strict_mode_failure_leaves_stored_table_unchanged(spark, inputs, tmp_path):
    store = TableStore(spark, str(tmp_path))
    valid_dir = inputs(report_cells=ownership(107, "80"))
    stored_rows = to_sorted_tuples(
        loaders.load_home_ownership(spark, valid_dir, store.root, strict=True)
    )
    assert (107, "桃園市", 80.0) in stored_rows
    invalid_dir = inputs(
        report_cells=ownership(107, "81")
        + ownership(108, "82", labels=(OWNED_LABEL, "租用"))
    )
    with pytest.raises(LayoutError, match="108年家庭住宅"):
        loaders.load_home_ownership(spark, invalid_dir, store.root, strict=True)
    assert to_sorted_tuples(store.read("home_ownership_rate")) == stored_rows
    assert {
        row[::2]
        for row in to_sorted_tuples(
            loaders.load_home_ownership(spark, invalid_dir, store.root)
        )
    } == {(107, 81.0)}
    assert to_sorted_tuples(
        store.read("rejected/home_ownership_rate").select("sheet_no", "found")
    ) == [(1, "租用"), (2, None)]


def test_missing_labor_files_are_recorded_in_rejected_table(spark, inputs, tmp_path):
    cells = labor(102, "marital", make_area_names(25)) + labor(
        102, "age", make_area_names(3)
    )
    assert loaders.load_labor_force(
        spark, inputs(report_cells=cells), str(tmp_path)
    ).isEmpty()
    rejected = TableStore(spark, str(tmp_path)).read(
        "rejected/labor_force_participation_rate"
    )
    assert to_sorted_tuples(rejected.groupBy("check_name", "found").count()) == [
        ("absent", None, 14),
        ("row_count", "3", 1),
    ]


def test_layout_checks_ignore_duplicates_and_flag_empty_cell_ranges(spark, inputs):
    title_only_sheet = sheet("103年婚姻狀況別勞動力參與率.xls", 1, {(0, 0): "標題"})
    input_dir = inputs(
        report_reissues=make_reissue_rows(
            1, 1, labor(102, "age", make_area_names(25)) * 2
        )
        + make_reissue_rows(2, 1, title_only_sheet)
        + make_reissue_rows(
            3, 1, sheet(KINDERGARTEN_FILE, 4, {(31, 0): "金 門"}, "108縣市")
        )
    )
    assert to_sorted_tuples(
        reissues.report_layout_violations(spark, input_dir).drop("file_name")
    ) == [
        (2, 0, "row_count", "0"),
        (3, 4, "last_label", "金門"),
    ]
    with pytest.raises(LayoutError, match="103年婚姻"):
        reissues.report_layout_violations(spark, input_dir, strict=True)


def test_merge_keeps_latest_reissue_regardless_of_arrival_order(
    spark, inputs, tmp_path
):
    originals = ownership(107, "70") + ownership(108, "80")
    latest_batch = make_reissue_rows(2, 9, ownership(108, "82")) + make_reissue_rows(
        3, 9, ownership(108, "…")
    )
    stale_or_invalid_batch = make_reissue_rows(
        4, 1, ownership(108, "84")
    ) + make_reissue_rows(5, 20, ownership(107, "85", labels=("租用",)))
    for batch in (latest_batch, stale_or_invalid_batch, stale_or_invalid_batch):
        input_dir = inputs(report_cells=originals, report_reissues=batch)
        merged = reissues.merge_report_reissues(spark, input_dir, str(tmp_path)).filter(
            "area = '桃園市'"
        )
        assert to_sorted_tuples(
            merged.select("year", "figure", "workbook_id", "original_figure")
        ) == [
            (107, 70.0, None, 70.0),
            (108, None, 3, 80.0),
        ]
