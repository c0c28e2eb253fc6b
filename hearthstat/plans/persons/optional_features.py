"""Experimental village rates and county ratios that the person model does not use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.codes import normalize_village_code
from hearthstat.functions.numbers import safe_divide
from hearthstat.functions.syntax import all_not_null, alias_expressions
from hearthstat.operators.joins import LookupTable
from hearthstat.operators.quality import list_null_columns
from hearthstat.plans.persons.features import (
    FEATURE_TABLE_COLUMNS,
    reusable_person_features,
)
from hearthstat.plans.towns import features as towns
from hearthstat.plans.towns.counties import build_county_facts
from hearthstat.plans.towns.panel import STUDY_YEAR, year_filter
from hearthstat.runtime import checkpoint, run_concurrently
from hearthstat.workspace import Workspace

EXTENDED_TABLE = "person_features_extended"

VILLAGE_RATES = {
    "married_rate": safe_divide("1000D * column60", "column2"),
    "divorce_rate": safe_divide("1000D * column62", "column2"),
    "death_rate": safe_divide("1000D * column59", "column2"),
    "child_dependency_ratio": safe_divide("100D * column33", "column34"),
    "old_age_dependency_ratio": safe_divide("100D * column35", "column34"),
}
COUNTY_RATIOS = {
    name: towns.COUNTY_FEATURES[name]
    for name in (
        "house_burden_ratio",
        "public_kindergarten_ratio",
        "public_child_care_center_ratio",
    )
}
COUNTY_SOURCES = {
    "house_burden_data": ["mbr"],
    "kindergarten_data": ["public_school_nums", "total_school_nums"],
    "childcare_centers": [
        "public_to_private_childcare_center",
        "totla_childcare_center",
    ],
}


def person_features_extended(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the person feature table with five village rates and three county ratios added.

    Rows with a null in any added column are dropped and written under ``review/`` with the null columns' names.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    added_columns = [*VILLAGE_RATES, *COUNTY_RATIOS]

    def build_village_lookup() -> LookupTable:
        select_exprs = alias_expressions(
            {"addr_village_cd": normalize_village_code("v_id"), **VILLAGE_RATES}
        )
        return LookupTable(
            workspace.input("demographic")
            .filter(year_filter(STUDY_YEAR))
            .selectExpr(*select_exprs),
            ["addr_village_cd"],
        )

    def build_county_lookup() -> LookupTable:
        facts_df = build_county_facts(workspace, COUNTY_SOURCES, STUDY_YEAR)
        return LookupTable(
            facts_df.selectExpr("county", *alias_expressions(COUNTY_RATIOS)), ["county"]
        )

    persons_df, village_lookup, county_lookup = run_concurrently(
        spark,
        [
            lambda: reusable_person_features(workspace),
            build_village_lookup,
            build_county_lookup,
        ],
    )
    with_village_df = village_lookup.attach(persons_df, checkpointed=True)
    extended_df = checkpoint(
        county_lookup.attach(with_village_df).select(
            *FEATURE_TABLE_COLUMNS, *added_columns
        )
    )
    complete_df = extended_df.filter(all_not_null(added_columns))
    write_tasks = [
        lambda: workspace.store.export_csv(
            f"exports/{EXTENDED_TABLE}", complete_df, bom=True
        ),
        lambda: workspace.store.replace(
            f"review/{EXTENDED_TABLE}",
            list_null_columns(extended_df, FEATURE_TABLE_COLUMNS, added_columns),
        ),
    ]
    run_concurrently(spark, write_tasks)
    return complete_df
