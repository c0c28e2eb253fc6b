"""Skew-resistant aggregations, medians and quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.operators.joins import LookupTable

MAX_SORTABLE_GROUP_ROWS = 100_000
QUANTILE_SKETCH_ACCURACY = 10_000


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute ``measures``, a mapping of output column name to SQL aggregate expression."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{expression} AS `{name}`") for name, expression in measures.items())
    )


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_sortable_rows: int = MAX_SORTABLE_GROUP_ROWS,
    accuracy: int = QUANTILE_SKETCH_ACCURACY,
) -> DataFrame:
    """Compute each group's exact ``lower_median`` and ``upper_median``, and its non-null ``value_count``.

    Rows are pre-aggregated into value counts before the shuffle, and the medians are found from the cumulative counts.
    Groups larger than ``max_sortable_rows`` are first clipped to a range of at most 6 / ``accuracy`` of their values.
    """
    values_df = df.selectExpr(*keys, f"{value_col} AS value")
    clipped_df = _clip_large_groups(values_df, keys, max_sortable_rows, accuracy)
    group_window = Window.partitionBy(*keys)
    cumulative_df = aggregate_by_keys(
        clipped_df, [*keys, "value"], {"repeats": "count(value)"}
    ).withColumns(
        {
            "reached": F.sum("repeats").over(group_window.orderBy("value")),
            "total": F.sum("repeats").over(group_window),
        }
    )
    median_aggs = {
        "value_count": "sum(repeats)",
        "lower_median": "min(value) FILTER (WHERE 2 * reached >= total)",
        "upper_median": "min(value) FILTER (WHERE 2 * reached > total)",
    }
    return aggregate_by_keys(cumulative_df, keys, median_aggs)


def approx_deciles(df: DataFrame, columns: Sequence[str], accuracy: int) -> DataFrame:
    """Return ``(feature, decile, row_count, estimate)`` for deciles 1 to 9, within a rank error of 1 / ``accuracy``."""
    probabilities = ", ".join(str(decile / 10) for decile in range(1, 10))
    sketch_exprs = ", ".join(
        f"'{name}', percentile_approx(double({name}), array({probabilities}), {accuracy})"
        for name in columns
    )
    return (
        aggregate_by_keys(
            df, [], {"row_count": "count(*)", "deciles": f"map({sketch_exprs})"}
        )
        .selectExpr("row_count", "explode(deciles) AS (feature, estimates)")
        .selectExpr(
            "feature", "row_count", "posexplode(estimates) AS (position, estimate)"
        )
        .selectExpr("feature", "position + 1 AS decile", "row_count", "estimate")
    )


def _clip_large_groups(
    values_df: DataFrame, keys: Sequence[str], max_sortable_rows: int, accuracy: int
) -> DataFrame:
    """Bound each large group's median with a quantile sketch and clip the group's values to those bounds.

    Clipping never moves a value across the median, so the median is preserved exactly.
    """
    group_sizes_df = aggregate_by_keys(values_df, keys, {"group_rows": "count(value)"})
    # Requiring more than `accuracy` rows ensures the margin exceeds the sketch error by at least one rank.
    large_groups = LookupTable(
        group_sizes_df.filter(f"group_rows > {max(max_sortable_rows, accuracy)}"), keys
    )
    if not large_groups.size:
        return values_df
    margin = 2 / accuracy
    sketch_expr = (
        f"percentile_approx(value, array({0.5 - margin}, {0.5 + margin}), {accuracy})"
    )
    median_bounds = LookupTable(
        aggregate_by_keys(
            large_groups.attach(values_df, "inner"), keys, {"bracket": sketch_expr}
        ),
        keys,
    )
    clip_expr = "CASE WHEN value < bracket[0] THEN bracket[0] WHEN value > bracket[1] THEN bracket[1] ELSE value END"
    return median_bounds.attach(values_df).selectExpr(*keys, f"{clip_expr} AS value")
