"""Build the person feature table: a cohort of married women enriched with village and county features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.codes import (
    calendar_age,
    pad_resident_village_code,
    normalize_village_code,
)
from hearthstat.functions.numbers import select_band_value, flag_above, to_number
from hearthstat.functions.syntax import (
    all_not_null,
    case_when,
    literal,
    alias_expressions,
)
from hearthstat.functions.text import recode
from hearthstat.operators.joins import LookupTable
from hearthstat.operators.quality import profile_columns, filter_rows_with_nulls
from hearthstat.plans.reports.layouts import LABOR_AGE_BAND_COLUMNS
from hearthstat.plans.reports.tidy import LABOR_TABLE
from hearthstat.plans.towns.counties import (
    CHILD_CARE_COVER_RATIO,
    PUBLIC_CHILDREN_RATIO,
    build_county_facts,
)
from hearthstat.plans.towns.panel import STUDY_YEAR, add_village_keys
from hearthstat.runtime import checkpoint, run_concurrently, spread
from hearthstat.workspace import Workspace

FEATURE_TABLE = "person_features"

INDIVIDUAL_FEATURES = (
    "age",
    "education_cd",
    "living_type_cd",
    "new_disability_category",
    "low_type_cd",
    "having_house_type_cd",
)
VILLAGE_FEATURES = {
    "population_density": "column7",
    "aging_index": "column11",
    "social_increase_rate": "column73",
}
COUNTY_FEATURES = {
    "house_price_income_ratio": "pir",
    "unemployment_rate": "unemployment_rate",
    "public_children_ratio": PUBLIC_CHILDREN_RATIO,
    "child_care_cover_ratio": CHILD_CARE_COVER_RATIO,
}
AREA_FEATURES = (*VILLAGE_FEATURES, *COUNTY_FEATURES)
PERSON_FEATURES = (*INDIVIDUAL_FEATURES, *AREA_FEATURES, "female_labor_ratio")
LOCATION_COLUMNS = ("county", "town", "village")
FEATURE_TABLE_COLUMNS = (
    "person_sn",
    "have_child",
    "addr_village_cd",
    *LOCATION_COLUMNS,
    *PERSON_FEATURES,
)

# Feature display names for charts and the web app.
PERSON_FEATURE_LABELS = {
    "age": "年紀",
    "education_cd": "教育程度",
    "living_type_cd": "原住民身分",
    "new_disability_category": "身心障礙",
    "low_type_cd": "中低收入戶",
    "having_house_type_cd": "是否有殼",
    "population_density": "人口密度",
    "aging_index": "老化指數",
    "social_increase_rate": "社會增加率",
    "house_price_income_ratio": "房價所得比",
    "unemployment_rate": "失業率",
    "public_children_ratio": "公幼生佔比",
    "child_care_cover_ratio": "托嬰比率",
    "female_labor_ratio": "女性勞動參與率",
}

# Registry codes: gender 2 is female and marriage 2 is married; education 6 and housing 99 mean unknown.
MARRIED_WOMAN_FILTER = "gender_cd = 2 AND marriage_cd = 2"
KNOWN_ANSWERS_FILTER = (
    "child_cnt IS NOT NULL AND education_cd != 6 AND having_house_type_cd != '99'"
)
LOW_INCOME_FLAG_BY_CODE = {"L": 1, "M": 1, "N": 0}
HOMEOWNER_FLAG_BY_CODE = {
    "A": 1,
    "B": 0,
    "C1": 1,
    "C2": 1,
    "D1": 1,
    "D2": 1,
    "E": 1,
    "F": 1,
}

LABOR_AGES = range(15, 45)
FEMALE_AGE_BAND_COLUMNS = [f"age_{band}_female" for band in LABOR_AGE_BAND_COLUMNS]
FEMALE_LABOR_RATIO_SQL = f"{select_band_value('age', FEMALE_AGE_BAND_COLUMNS, first=LABOR_AGES.start, width=5)} AS female_labor_ratio"

COUNTY_SOURCES = {
    "house_burden_data": ["pir"],
    "unemployment_rate": ["unemployment_rate"],
    "kindergarten_data": ["public_children", "total_children"],
    "childcare_centers": ["enrolled"],
    "demographic": ["age_0_2_population"],
    LABOR_TABLE: FEMALE_AGE_BAND_COLUMNS,
}

# Match flag for each required join. It distinguishes an unmatched row from a matched row with null values.
MATCH_FLAG_COLUMNS = {
    "village": "in_villages",
    "housing": "in_house_burden_data",
    "unemployment": "in_unemployment_rate",
    "kindergarten": "in_kindergarten_data",
    "childcare": "in_childcare_centers",
    "labor": f"in_{LABOR_TABLE}",
}


def prepare_cohort_records(
    records_df: DataFrame, year: int | None = STUDY_YEAR
) -> DataFrame:
    """Filter to married women aged 18 to 40 with known answers, then clean and recode their attributes.

    If ``year`` is None, all years are included and the ``year`` column is retained.
    """
    age_sql = calendar_age("year", "birthday_date")
    column_exprs = {
        "have_child": flag_above("child_cnt", 0),
        "addr_village_cd": pad_resident_village_code("addr_village_cd"),
        "age": age_sql,
        "education_cd": "education_cd",
        "living_type_cd": "living_type_cd",
        "new_disability_category": "new_disability_category",
        "low_type_cd": recode("low_type_cd", LOW_INCOME_FLAG_BY_CODE),
        "having_house_type_cd": recode("having_house_type_cd", HOMEOWNER_FLAG_BY_CODE),
    }
    if year is not None:
        records_df = records_df.filter(f"year = {year}")
    cohort_df = records_df.filter(
        f"{MARRIED_WOMAN_FILTER} AND {KNOWN_ANSWERS_FILTER} AND {age_sql} BETWEEN 18 AND 40"
    )
    return cohort_df.selectExpr(
        "person_sn", *alias_expressions(column_exprs), *_year_key_columns(year)
    )


def select_cohort(records_df: DataFrame, year: int | None = STUDY_YEAR) -> DataFrame:
    """Return the deduplicated cohort records."""
    return prepare_cohort_records(records_df, year).distinct()


class AreaFeatures:
    """Village and county feature lookups for one year, or for all years if ``year`` is None."""

    def __init__(self, space: Workspace, year: int | None = STUDY_YEAR):
        year_keys = _year_key_columns(year)

        def build_village_lookup() -> LookupTable:
            feature_exprs = {
                name: to_number(column) for name, column in VILLAGE_FEATURES.items()
            }
            column_exprs = {
                "addr_village_cd": normalize_village_code("v_id"),
                **feature_exprs,
                "in_villages": "true",
            }
            villages_df = add_village_keys(space.input("demographic"), year).selectExpr(
                *year_keys, *LOCATION_COLUMNS, *alias_expressions(column_exprs)
            )
            return LookupTable(villages_df, [*year_keys, "addr_village_cd"])

        def build_county_lookup() -> LookupTable:
            select_exprs = [
                "county",
                *alias_expressions(COUNTY_FEATURES),
                *FEMALE_AGE_BAND_COLUMNS,
                *(f"in_{name}" for name in COUNTY_SOURCES),
            ]
            counties_df = build_county_facts(space, COUNTY_SOURCES, year).selectExpr(
                *year_keys, *select_exprs
            )
            return LookupTable(counties_df, [*year_keys, "county"])

        self.counties, self.villages = run_concurrently(
            space.spark, [build_county_lookup, build_village_lookup]
        )

    def attach(self, cohort_df: DataFrame) -> DataFrame:
        """Left join the area features and ``MATCH_FLAG_COLUMNS`` onto a checkpointed cohort."""
        with_village_df = self.villages.attach(
            spread(cohort_df, "person_sn"), checkpointed=True
        )
        return self.counties.attach(with_village_df).selectExpr(
            "*", FEMALE_LABOR_RATIO_SQL
        )


def build_enriched_cohort(space: Workspace, year: int | None = STUDY_YEAR) -> DataFrame:
    """Build the full cohort with its area features for one year, or for all years if ``year`` is None."""
    area_features, cohort_df = run_concurrently(
        space.spark,
        [
            lambda: AreaFeatures(space, year),
            lambda: checkpoint(select_cohort(space.input("simulation"), year)),
        ],
    )
    return area_features.attach(cohort_df)


def filter_complete_persons(
    enriched_df: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Select the feature table columns plus ``also``, dropping rows with a null in any feature table column."""
    return enriched_df.selectExpr(*also, *FEATURE_TABLE_COLUMNS).filter(
        all_not_null(FEATURE_TABLE_COLUMNS)
    )


def build_person_features(space: Workspace, year: int = STUDY_YEAR) -> DataFrame:
    """Build the feature table from its sources."""
    return filter_complete_persons(build_enriched_cohort(space, year))


def person_feature_table(space: Workspace) -> DataFrame:
    """Read the stored feature table, falling back to building it from its sources."""
    return space.stored_or(FEATURE_TABLE, lambda: build_person_features(space))


def reusable_person_features(space: Workspace) -> DataFrame:
    """Read the stored feature table, or build and checkpoint it, for jobs that scan it several times."""
    return space.stored_or(
        FEATURE_TABLE, lambda: checkpoint(build_person_features(space))
    )


def get_distinct_villages(persons_df: DataFrame) -> DataFrame:
    """Return the distinct villages in the feature table with their area features."""
    return persons_df.selectExpr(*LOCATION_COLUMNS, *AREA_FEATURES).distinct()


def build_labor_rates_by_age(space: Workspace, year: int = STUDY_YEAR) -> DataFrame:
    """Return female labor participation by county and age. If the year has no report, only ``age`` is non-null."""
    rates_df = (
        build_county_facts(space, {LABOR_TABLE: FEMALE_AGE_BAND_COLUMNS}, year)
        .filter(MATCH_FLAG_COLUMNS["labor"])
        .selectExpr("*", f"explode(sequence({LABOR_AGES[0]}, {LABOR_AGES[-1]})) AS age")
    )
    ages_df = space.spark.range(LABOR_AGES.start, LABOR_AGES.stop).selectExpr(
        "int(id) AS age"
    )
    return ages_df.join(rates_df, "age", "left").selectExpr(
        "county", "age", FEMALE_LABOR_RATIO_SQL
    )


def person_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Select the married women aged 18 to 40 with known answers from the person records."""
    return select_cohort(
        Workspace(spark, data_dir, output_dir).input("simulation"), year
    )


def person_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Write the person feature table to ``person_features``, along with a CSV export and a column profile.

    Rows that match every source but are dropped for a null value are written under ``review/``. Any other
    ``year`` is written to ``person_features_<year>``, because downstream jobs expect the study year.
    """
    table_name = FEATURE_TABLE if year == STUDY_YEAR else f"{FEATURE_TABLE}_{year}"
    space = Workspace(spark, data_dir, output_dir)
    store = space.store
    enriched_df = build_enriched_cohort(space, year)
    matched_df = checkpoint(
        enriched_df.filter(all_not_null(MATCH_FLAG_COLUMNS.values())).selectExpr(
            *FEATURE_TABLE_COLUMNS
        )
    )
    persons_df = filter_complete_persons(matched_df)
    write_tasks = [
        lambda: store.replace(table_name, persons_df),
        lambda: store.export_csv(f"exports/{table_name}", persons_df, bom=True),
        lambda: store.replace(f"profiles/{table_name}", profile_columns(persons_df)),
        lambda: store.replace(
            f"review/{table_name}", filter_rows_with_nulls(matched_df)
        ),
    ]
    return run_concurrently(spark, write_tasks)[0]


def person_join_attrition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Count cohort members by outcome: dropped at their first unmatched join, dropped for a null value, or kept."""
    space = Workspace(spark, data_dir, output_dir)
    outcome_conditions = {
        f"no_{name}": f"{flag} IS NULL" for name, flag in MATCH_FLAG_COLUMNS.items()
    }
    outcome_conditions |= {
        "null_value": f"NOT ({all_not_null(FEATURE_TABLE_COLUMNS)})",
        "kept": "true",
    }
    outcome_sql = case_when(
        (condition, literal(name)) for name, condition in outcome_conditions.items()
    )
    counts_sql = ", ".join(
        f"('{name}', count_if(outcome = '{name}'), count_if(outcome = '{name}' AND have_child = 1))"
        for name in outcome_conditions
    )
    return (
        build_enriched_cohort(space, year)
        .selectExpr("have_child", f"{outcome_sql} AS outcome")
        .selectExpr(f"array({counts_sql}) AS counts")
        .selectExpr("inline(counts) AS (outcome, persons, with_child)")
    )


def labor_age_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Expand the five-year bands of female labor participation to one rate per county and year of age."""
    return build_labor_rates_by_age(Workspace(spark, data_dir, output_dir), year)


def village_feature_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the villages in the feature table with their seven area features, to prefill what-if forms."""
    return get_distinct_villages(
        person_feature_table(Workspace(spark, data_dir, output_dir))
    )


def _year_key_columns(year: int | None) -> list[str]:
    return ["year"] if year is None else []
