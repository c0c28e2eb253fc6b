"""Read workbook sheets exported as CSV into cells indexed by row and column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.codes import parse_year_prefix
from hearthstat.functions.syntax import literal
from hearthstat.sources.csv_files import csv_fields_sql, csv_records_sql

YEARLY_WORKBOOK_PATTERN = r"\A[0-9]{3}年"


def scan_sheets(
    spark: SparkSession, folder: str, name_pattern: str = YEARLY_WORKBOOK_PATTERN
) -> DataFrame:
    """Read the non-empty cells of all sheets whose workbook name matches ``name_pattern``.

    Each sheet is a headerless UTF-8 CSV file under ``file_name=<workbook>/sheet_no=<n>/``; partition pruning
    skips other workbooks. Additional partition levels, such as ``sheet_name=<name>/``, also become columns.
    Row and column indexes are zero-based, and ``year`` is parsed from the workbook name's prefix.

    Spark's CSV reader skips blank rows and provides no row numbers, so each sheet is read as whole text instead.
    """
    sheets_df = spark.read.text(folder, wholetext=True)
    if "file_name" not in sheets_df.columns and sheets_df.isEmpty():
        sheets_df = sheets_df.selectExpr(
            "value", "string(NULL) AS file_name", "int(NULL) AS sheet_no"
        )
    partition_cols = [
        name for name in sheets_df.columns if name not in ("value", "file_name")
    ]
    return (
        sheets_df.filter(f"file_name RLIKE {literal(name_pattern)}")
        .selectExpr(
            "file_name",
            f"{parse_year_prefix('file_name')} AS year",
            *partition_cols,
            f"posexplode({csv_records_sql('value')}) AS (row_no, record)",
        )
        .selectExpr(
            "* EXCEPT (record)",
            f"posexplode({csv_fields_sql('record')}) AS (col_no, cell_text)",
        )
        .filter("cell_text != ''")
    )
