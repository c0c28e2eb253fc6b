"""Window operations on panel data. Each window partition is one area, so its size is bounded by the period count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthstat.functions.numbers import flag_above
from hearthstat.operators.columns import derive_columns


def compare_with_previous(
    df: DataFrame,
    area_keys: Sequence[str],
    period_col: str,
    value_col: str,
    previous_col: str,
    increase_col: str,
) -> DataFrame:
    """Add the area's previous value, regardless of period gaps, and a flag for whether the current value is higher."""
    with_lag_df = df.selectExpr(
        "*",
        f"lag({value_col}) OVER ({_panel_window_spec(area_keys, period_col)}) AS {previous_col}",
    )
    return with_lag_df.selectExpr(
        "*", f"{flag_above(value_col, previous_col)} AS {increase_col}"
    )


def compare_with_next(
    df: DataFrame,
    area_keys: Sequence[str],
    period_col: str,
    value_col: str,
    next_col: str,
    increase_col: str,
) -> DataFrame:
    """Add the area's next value, regardless of period gaps, and a flag for whether it exceeds the current value."""
    with_lead_df = df.selectExpr(
        "*",
        f"lead({value_col}) OVER ({_panel_window_spec(area_keys, period_col)}) AS {next_col}",
    )
    return with_lead_df.selectExpr(
        "*", f"{flag_above(next_col, value_col)} AS {increase_col}"
    )


def forward_fill(
    df: DataFrame, area_keys: Sequence[str], period_col: str, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in each column with the area's most recent non-null value."""
    running_window = (
        f"{_panel_window_spec(area_keys, period_col)} ROWS UNBOUNDED PRECEDING"
    )
    return derive_columns(
        df,
        **{
            name: f"last({name}) IGNORE NULLS OVER ({running_window})"
            for name in columns
        },
    )


def add_period_change(
    df: DataFrame,
    series_keys: Sequence[str],
    period_index_expr: str,
    value_col: str,
    steps: int,
    digits: int,
) -> DataFrame:
    """Add the ``change`` from the same series' value ``steps`` periods earlier, using exact decimal arithmetic.

    The change is null if that period is missing, whereas a plain lag would compare against the wrong period.
    """
    decimal_expr = f"try_cast({value_col} AS decimal(36, 16))"
    lookback_window = f"{_panel_window_spec(series_keys, '_period')} RANGE BETWEEN {steps} PRECEDING AND {steps} PRECEDING"
    return df.selectExpr(
        "*", f"{period_index_expr} AS _period", f"{decimal_expr} AS _exact"
    ).selectExpr(
        "* EXCEPT (_period, _exact)",
        f"double(round(_exact - max(_exact) OVER ({lookback_window}), {digits})) AS change",
    )


def _panel_window_spec(area_keys: Sequence[str], period_col: str) -> str:
    return f"PARTITION BY {', '.join(area_keys)} ORDER BY {period_col}"
