"""The town-year feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.numbers import rounded_ratio
from hearthstat.functions.syntax import alias_expressions
from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.operators.joins import LookupTable, full_outer_join_all
from hearthstat.operators.quality import list_null_columns, profile_columns
from hearthstat.plans.reports.layouts import KINDERGARTEN
from hearthstat.plans.reports.tidy import (
    COUNTY_YEAR_KEYS,
    LABOR_TABLE,
    MOTHER_AGE_SHEETS,
)
from hearthstat.plans.towns.counties import (
    CHILD_CARE_COVER_RATIO,
    PUBLIC_CHILDREN_RATIO,
    build_county_facts,
)
from hearthstat.plans.towns.panel import (
    ID_COLUMNS,
    MAINLAND_FILTER,
    STUDY_YEAR,
    build_indicator_panel,
    add_birth_rate_direction,
)
from hearthstat.plans.towns.sales import TOWN_NAME_KEY, compute_price_to_income
from hearthstat.runtime import checkpoint, run_concurrently
from hearthstat.workspace import Workspace

FEATURE_TABLE = "town_features"
CHILDBEARING_BANDS = ("20_24", "25_29", "30_34", "35_39")

TOWN_LEVEL_FEATURES = (
    "death_rate",
    "immigration_rate",
    "migration_rate",
    "married_rate",
    "divorce_rate",
    "child_dependency_ratio",
    "old_age_dependency_ratio",
    "density",
)

COUNTY_SOURCES = {
    "family_income_exp": ["disposable_income_median"],
    "unemployment_rate": ["unemployment_rate"],
    "house_burden_data": ["mbr", "year_change_mbr", "pir", "year_change_pir"],
    LABOR_TABLE: [f"age_{band}_female" for band in CHILDBEARING_BANDS],
    "home_ownership_rate": ["home_ownership_rate"],
    "kindergarten_data": list(KINDERGARTEN.measures),
    "childcare_centers": [
        "enrolled",
        "public_to_private_childcare_center",
        "totla_childcare_center",
    ],
}
COUNTY_FEATURES = {
    "disposable_income_median": "disposable_income_median",
    "unemployment_rate": "unemployment_rate",
    "house_burden_ratio": "mbr",
    "house_burden_yoy": "round(year_change_mbr, 2)",
    "house_price_income_ratio": "pir",
    "house_price_income_yoy": "round(year_change_pir, 2)",
    **{
        f"female_labor_ratio_{band}": f"age_{band}_female"
        for band in CHILDBEARING_BANDS
    },
    "home_ownership_rate": "home_ownership_rate",
    "public_kindergarten_ratio": rounded_ratio(
        "public_school_nums", "total_school_nums", digits=4
    ),
    "public_children_ratio": PUBLIC_CHILDREN_RATIO,
    "public_child_care_center_ratio": rounded_ratio(
        "public_to_private_childcare_center", "totla_childcare_center", digits=4
    ),
    "child_care_cover_ratio": CHILD_CARE_COVER_RATIO,
}

# The 23 features in model order. Birth counts and rates derived from them are excluded to avoid target leakage.
TOWN_FEATURES = (*TOWN_LEVEL_FEATURES, *COUNTY_FEATURES)

POPULATION_SHARES = (
    "toddler_population",
    "worker_population",
    "elderly_population",
    "aboriginal_population_ratio",
)
FERTILITY_FEATURES = (
    *(f"age{band}_childbearing" for band in CHILDBEARING_BANDS),
    *MOTHER_AGE_SHEETS,
)
EXTENDED_COLUMNS = (
    *POPULATION_SHARES,
    "location_house_price_to_income",
    *FERTILITY_FEATURES,
)
# The three age shares sum to 100, so models drop one to avoid perfect collinearity.
OPTIONAL_FEATURES = tuple(
    name for name in EXTENDED_COLUMNS if name != "elderly_population"
)


def build_town_features(space: Workspace) -> DataFrame:
    """Build one row per mainland town and year with its birth rate, features, and whether the rate rose."""

    def build_county_indicators() -> DataFrame:
        return checkpoint(build_county_facts(space, COUNTY_SOURCES))

    def build_town_indicators() -> DataFrame:
        panel_df = build_indicator_panel(
            space.input("demographic"),
            ["birth_rate", *TOWN_LEVEL_FEATURES, "age_0_2_population"],
        )
        return checkpoint(add_birth_rate_direction(panel_df).filter(MAINLAND_FILTER))

    counties_df, towns_df = run_concurrently(
        space.spark, [build_county_indicators, build_town_indicators]
    )
    # Aggregate the infant population from the town rows to avoid a second scan of the village data.
    infants_df = aggregate_by_keys(
        towns_df, COUNTY_YEAR_KEYS, {"age_0_2_population": "sum(age_0_2_population)"}
    )
    facts_df = full_outer_join_all(
        COUNTY_YEAR_KEYS, [counties_df, infants_df]
    ).selectExpr(*COUNTY_YEAR_KEYS, *alias_expressions(COUNTY_FEATURES))
    enriched_df = LookupTable(facts_df, COUNTY_YEAR_KEYS).attach(
        towns_df, checkpointed=True
    )
    return enriched_df.selectExpr(
        *ID_COLUMNS, "birth_rate", *TOWN_FEATURES, "lag_birth_rate", "rose"
    )


def get_town_features(space: Workspace) -> DataFrame:
    """Return the stored feature table, or build it from its sources if it has not been stored."""
    return space.stored_or(FEATURE_TABLE, lambda: build_town_features(space))


def find_incomplete_rows(features_df: DataFrame) -> DataFrame:
    """Return the town-years with null features, excluding the year whose statistics are not yet complete."""
    return list_null_columns(
        features_df.filter(f"year != {STUDY_YEAR + 1}"), ID_COLUMNS, TOWN_FEATURES
    )


def town_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the feature table as ``town_features``, with a CSV export, a column profile and a null report."""
    space = Workspace(spark, data_dir, output_dir)
    store = space.store
    stored_df = store.replace(FEATURE_TABLE, build_town_features(space))
    write_tasks = [
        lambda: store.export_csv(f"exports/{FEATURE_TABLE}", stored_df, bom=True),
        lambda: store.replace(f"profiles/{FEATURE_TABLE}", profile_columns(stored_df)),
        lambda: store.replace(
            f"review/{FEATURE_TABLE}", find_incomplete_rows(stored_df)
        ),
    ]
    run_concurrently(spark, write_tasks)
    return stored_df


def incomplete_town_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the town-years that training would drop because of null features, with the names of those features."""
    return find_incomplete_rows(
        get_town_features(Workspace(spark, data_dir, output_dir))
    )


def town_features_extended(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the optional town features: population shares, local price-to-income and county fertility."""
    space = Workspace(spark, data_dir, output_dir)
    towns_df = build_indicator_panel(
        space.input("demographic"), POPULATION_SHARES
    ).filter(MAINLAND_FILTER)
    price_to_income_df, fertility_lookup = run_concurrently(
        spark,
        [
            lambda: compute_price_to_income(space),
            lambda: LookupTable(
                build_county_facts(space, {"fertility_rate": FERTILITY_FEATURES}),
                COUNTY_YEAR_KEYS,
            ),
        ],
    )
    return fertility_lookup.attach(
        towns_df.join(price_to_income_df, list(TOWN_NAME_KEY), "left")
    ).selectExpr(*ID_COLUMNS, *EXTENDED_COLUMNS)
