"""Data quality reports. Checks return the offending rows; only ``raise_on_violations`` raises."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthstat.functions.syntax import all_not_null

MAX_REPORTED_FILES = 50


class LayoutError(ValueError):
    """Raised when input files do not match the layout their loader expects. ``violations`` lists every failure."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


def filter_rows_with_nulls(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows with a null in any of ``columns`` (all columns by default)."""
    return df.filter(f"NOT ({all_not_null(columns or df.columns)})")


def list_null_columns(
    df: DataFrame, keep_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each row with nulls in ``columns``, return the ``missing_count`` and sorted column names in ``missing``."""
    null_name_exprs = ", ".join(
        f"IF(`{name}` IS NULL, '{name}', NULL)" for name in sorted(columns)
    )
    return (
        filter_rows_with_nulls(df, columns)
        .selectExpr(*keep_cols, f"array_compact(array({null_name_exprs})) AS names")
        .selectExpr(
            *keep_cols,
            "size(names) AS missing_count",
            "array_join(names, ',') AS missing",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``(column_name, data_type, row_count, non_null)`` for every column, computed in a single pass."""
    profile_exprs = ", ".join(
        f"('{name}', '{data_type}', count(*), count(`{name}`))"
        for name, data_type in df.dtypes
    )
    return df.selectExpr(f"array({profile_exprs}) AS counts").selectExpr(
        "inline(counts) AS (column_name, data_type, row_count, non_null)"
    )


def raise_on_violations(violations_df: DataFrame) -> None:
    """Raise a ``LayoutError`` listing the offending files if ``violations_df`` is not empty."""
    files_df = violations_df.select("file_name").distinct()
    if file_names := [
        row.file_name for row in files_df.orderBy("file_name").take(MAX_REPORTED_FILES)
    ]:
        omitted_count = files_df.count() - len(file_names)
        suffix = f" and {omitted_count} more" if omitted_count else ""
        raise LayoutError(
            f"layout check failed for {', '.join(file_names)}{suffix}", violations_df
        )
