"""Read small downloaded files into a DataFrame with one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.sources.csv_files import BYTE_ORDER_MARK


def read_downloads(spark: SparkSession, folder: str, name_glob: str) -> DataFrame:
    """Return ``(file_name, content, body)`` for each file under ``folder`` that matches ``name_glob``.

    ``content`` holds the raw bytes and ``body`` the same data decoded as UTF-8. The housing and postal jobs
    expect their CSV and JSON downloads in this format.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=name_glob, recursiveFileLookup=True)
        .load(folder)
    )
    body_expr = f"trim(LEADING '{BYTE_ORDER_MARK}' FROM try_validate_utf8(content))"
    return files_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "content", f"{body_expr} AS body"
    )
