"""County indicators from all sources, joined on ``(year, county)``.

Joins use the exact county name. Total rows and nonstandard spellings are not removed from the sources;
they remain unmatched.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.codes import to_minguo_year
from hearthstat.functions.numbers import rounded_ratio
from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.operators.joins import full_outer_join_all
from hearthstat.plans.reports.loaders import TIDY_TABLES, get_tidy_table
from hearthstat.plans.reports.tidy import (
    COUNTY_YEAR_KEYS,
    WORKBOOK_TABLES,
    extract_workbook_measures,
)
from hearthstat.plans.towns.panel import COUNTS, add_village_keys
from hearthstat.runtime import checkpoint, run_concurrently
from hearthstat.workspace import Workspace

PUBLIC_CHILDREN_RATIO = rounded_ratio("public_children", "total_children", digits=4)
CHILD_CARE_COVER_RATIO = rounded_ratio("enrolled", "age_0_2_population", digits=4)


def build_county_facts(
    space: Workspace,
    columns_by_source: Mapping[str, Sequence[str]],
    year: int | None = None,
) -> DataFrame:
    """Combine columns from several sources into one wide table, so a large table can add them with one join.

    Each key of ``columns_by_source`` is a tidy table, ``unemployment_rate``, ``childcare_centers``, or
    ``demographic`` for sums over villages. ``in_<source>`` is true if the source contains the row, and null
    otherwise. Workbook tables that have not been stored share a single scan of the report cells.
    """
    unstored_tables = [
        name
        for name in columns_by_source
        if name in TIDY_TABLES and not space.has_stored(name)
    ]
    workbook_measures = {
        name: columns_by_source[name]
        for name in unstored_tables
        if name in WORKBOOK_TABLES
    }
    builders = {
        name: partial(_read_county_source, space, name, columns_by_source[name], year)
        for name in columns_by_source
        if name not in workbook_measures
    }
    if workbook_measures:
        builders["report_cells"] = lambda: extract_workbook_measures(
            space.input("report_cells"), workbook_measures
        )
    expensive_sources = {"report_cells", "demographic", *unstored_tables} & set(
        builders
    )

    def build_source(name: str) -> DataFrame:
        source_df = builders[name]().filter(
            "true" if year is None else f"year = {year}"
        )
        # Checkpoint expensive sources concurrently. A single large plan would be re-optimized after each stage.
        return (
            checkpoint(source_df)
            if name in expensive_sources and len(expensive_sources) > 1
            else source_df
        )

    return full_outer_join_all(
        COUNTY_YEAR_KEYS,
        run_concurrently(
            space.spark, [partial(build_source, name) for name in builders]
        ),
    )


def childcare_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the ratio of childcare enrollment to the population aged 0 to 2, per county and year."""
    columns_by_source = {
        "childcare_centers": ["enrolled"],
        "demographic": ["age_0_2_population"],
    }
    facts_df = build_county_facts(
        Workspace(spark, data_dir, output_dir), columns_by_source
    ).filter("in_childcare_centers")
    return facts_df.selectExpr(
        *COUNTY_YEAR_KEYS,
        "enrolled",
        "age_0_2_population",
        f"{CHILD_CARE_COVER_RATIO} AS child_care_cover_ratio",
    )


def _read_county_source(
    space: Workspace, source: str, columns: Sequence[str], year: int | None
) -> DataFrame:
    """Read one source, returning at most one row per year and county."""
    if source == "demographic":
        sum_aggs = {name: COUNTS[name] for name in columns}
        source_df = aggregate_by_keys(
            add_village_keys(space.input(source), year), COUNTY_YEAR_KEYS, sum_aggs
        )
    elif source == "unemployment_rate":
        source_df = space.input(source).toDF("year", "county", "unemployment_rate")
    elif source == "childcare_centers":
        # This is the only source that uses Gregorian years.
        source_df = space.input(source).selectExpr(
            "* EXCEPT (year)",
            f"{to_minguo_year('year')} AS year",
            "city AS county",
            "total AS enrolled",
        )
    else:
        source_df = get_tidy_table(space, source).withColumnRenamed(
            TIDY_TABLES[source].county, "county"
        )
    if source == "house_burden_data":
        # Use the fourth quarter as the annual value.
        source_df = source_df.filter("season = 4")
    return source_df.selectExpr(*COUNTY_YEAR_KEYS, *columns, f"true AS in_{source}")
