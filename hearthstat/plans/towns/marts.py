"""The dashboard's two data marts. Each is stored, exported as CSV, and checked for nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.operators.ordering import number_rows
from hearthstat.operators.quality import filter_rows_with_nulls
from hearthstat.plans.directory.postal import get_postal_codes
from hearthstat.plans.reports.layouts import KINDERGARTEN, LABOR_AGE_BAND_COLUMNS
from hearthstat.plans.reports.tidy import (
    COUNTY_YEAR_KEYS,
    LABOR_TABLE,
    MOTHER_AGE_SHEETS,
)
from hearthstat.plans.towns.counties import build_county_facts
from hearthstat.plans.towns.panel import (
    COUNTS,
    STUDY_YEAR,
    TOWN_YEAR_KEYS,
    add_village_keys,
    aggregate_town_measures,
    up_to_year_filter,
)
from hearthstat.runtime import checkpoint, run_concurrently
from hearthstat.sources.store import TableStore
from hearthstat.workspace import Workspace

TOWN_MART_COUNTS = [name for name in COUNTS if name != "divorce_pairs"]

CHILDCARE_COUNTS = ("private_childcare_center", "public_to_private_childcare_center")
COUNTY_MART_SOURCES = {
    "family_income_exp": ["disposable_income_median"],
    "unemployment_rate": ["unemployment_rate"],
    "house_burden_data": ["mbr", "pir"],
    LABOR_TABLE: [f"age_{band}_female" for band in LABOR_AGE_BAND_COLUMNS],
    "fertility_rate": list(MOTHER_AGE_SHEETS),
    "home_ownership_rate": ["home_ownership_rate"],
    "kindergarten_data": list(KINDERGARTEN.measures),
    "childcare_centers": CHILDCARE_COUNTS,
}
COUNTY_MART_COLUMNS = (
    "disposable_income_median",
    "unemployment_rate",
    "mbr AS mortgage_burden_ratio",
    "pir AS price_income_ratio",
    *(
        f"age_{band}_female AS female_labor_ratio_{band}"
        for band in LABOR_AGE_BAND_COLUMNS
    ),
    *(f"round({name}, 1) AS {name}" for name in MOTHER_AGE_SHEETS),
    "round(home_ownership_rate, 2) AS home_ownership_rate",
    *KINDERGARTEN.measures,
    *CHILDCARE_COUNTS,
)


def town_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    last_year: int = STUDY_YEAR,
) -> DataFrame:
    """Aggregate village data into eleven totals per town and year, with rows numbered in postal code order."""
    space = Workspace(spark, data_dir, output_dir)
    towns_df = (
        aggregate_town_measures(
            space.input("demographic").filter(up_to_year_filter(last_year)),
            TOWN_MART_COUNTS,
        )
        .join(get_postal_codes(space), ["county", "town"], "left")
        .selectExpr(*TOWN_YEAR_KEYS, *TOWN_MART_COUNTS, "zipcode")
    )
    mart_df = number_rows(
        towns_df, [F.asc_nulls_last("zipcode"), "year", "town_id"], "position"
    )
    return _publish_mart(space.store, "town_mart", mart_df)


def county_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    last_year: int = STUDY_YEAR,
) -> DataFrame:
    """Left join eight indicator tables onto every county-year in the demographic data; missing values stay null."""
    space = Workspace(spark, data_dir, output_dir)
    county_years_df = (
        add_village_keys(
            space.input("demographic").filter(up_to_year_filter(last_year))
        )
        .select(*COUNTY_YEAR_KEYS)
        .distinct()
    )
    mart_df = county_years_df.join(
        build_county_facts(space, COUNTY_MART_SOURCES), list(COUNTY_YEAR_KEYS), "left"
    )
    return _publish_mart(
        space.store,
        "county_mart",
        checkpoint(mart_df.selectExpr(*COUNTY_YEAR_KEYS, *COUNTY_MART_COLUMNS)),
    )


def _publish_mart(store: TableStore, table_name: str, mart_df: DataFrame) -> DataFrame:
    write_tasks = [
        lambda: store.replace(table_name, mart_df),
        lambda: store.export_csv(f"exports/{table_name}", mart_df, bom=False),
        lambda: store.replace(f"review/{table_name}", filter_rows_with_nulls(mart_df)),
    ]
    return run_concurrently(store.spark, write_tasks)[0]
