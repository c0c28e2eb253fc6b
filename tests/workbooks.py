"""Build small synthetic workbooks that match the real report layouts, with one row per cell."""

from __future__ import annotations

from datetime import date

OWNED_LABEL = " 自有(戶內經常居住成員所擁有)"
AGE_COLUMNS = (9, 10, 13, 14, 19, 20, 22, 23, 28, 29, 31, 32)


def sheet(
    file_name: str,
    sheet_no: int,
    cells: dict[tuple[int, int], str],
    sheet_name: str = "sheet",
) -> list[tuple]:
    return [
        (file_name, sheet_no, sheet_name, row, column, text)
        for (row, column), text in cells.items()
    ]


def ownership(year: int, rate: str, labels: tuple = (OWNED_LABEL,) * 3) -> list[tuple]:
    """Build a home ownership report with one county per sheet, all with the same rate."""
    file_name = f"{year}年家庭住宅及主要設備概況按區域別分.xls"
    return [
        cell
        for sheet_no, (county, label) in enumerate(
            zip(["桃 園 縣", "乙縣", "丙縣"], labels)
        )
        for cell in sheet(
            file_name, sheet_no, {(5, 1): county, (16, 0): label, (16, 1): rate}
        )
    ]


def labor(
    year: int, report_type: str, areas: list[str], rate: str = "50"
) -> list[tuple]:
    """Build a ``marital`` or ``age`` labor force participation report with one complete row per area."""
    title, label_column, value_columns = (
        ("婚姻狀況", 0, range(1, 13))
        if report_type == "marital"
        else ("年齡組", 1, AGE_COLUMNS)
    )
    cells = {}
    for row, area in enumerate(areas, start=12):
        cells |= {(row, label_column): f"　{area} Area"} | {
            (row, column): rate for column in value_columns
        }
    return sheet(f"{year}年{title}別勞動力參與率.xls", 0, cells)


def make_area_names(count: int) -> list[str]:
    return [f"區{index}" for index in range(count)]


def make_reissue_rows(workbook_id: int, day: int, cells: list[tuple]) -> list[tuple]:
    return [(workbook_id, date(2021, 1, day), *cell) for cell in cells]
