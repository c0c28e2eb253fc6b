"""Helpers for derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def derive_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, each defined by a SQL expression over the existing columns."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )
