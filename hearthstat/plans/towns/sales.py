"""Home prices from the property sales register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.codes import parse_year_prefix
from hearthstat.functions.numbers import safe_divide
from hearthstat.functions.syntax import all_not_null, alias_expressions, is_in
from hearthstat.functions.text import correct_misspelled_name
from hearthstat.operators.aggregates import compute_exact_medians, aggregate_by_keys
from hearthstat.operators.joins import LookupTable, union_all
from hearthstat.operators.panel import forward_fill
from hearthstat.operators.quality import filter_rows_with_nulls
from hearthstat.plans.directory.postal import get_postal_codes
from hearthstat.plans.reports.tidy import COUNTY_YEAR_KEYS
from hearthstat.plans.towns.counties import build_county_facts
from hearthstat.plans.towns.panel import MAINLAND_FILTER, add_village_keys
from hearthstat.runtime import run_concurrently
from hearthstat.workspace import Workspace

# Transaction types that count as home sales: land with a building, without or with a parking space.
HOME_SALE_TYPES = ("房地(土地+建物)", "房地(土地+建物)+車位")

# Maps garbled and variant town names in the register to their canonical spelling.
TOWN_NAME_CORRECTIONS = {
    "台東市": "臺東市",
    "屏東巿": "屏東市",
    "fa72埔鄉": "鹽埔鄉",
    "霧台鄉": "霧臺鄉",
    "頭份巿": "頭份市",
    "台西鄉": "臺西鄉",
}

# Sales in these cities have the city name in the town column.
IS_CITY_WITHOUT_DISTRICTS = is_in("county", ["嘉義市", "新竹市"])

# Prices or incomes are not published for these years, so their nulls are not flagged for review.
UNPUBLISHED_YEARS = (104, 109)

TOWN_NAME_KEY = ("year", "county", "town")


def filter_home_sales(transactions_df: DataFrame) -> DataFrame:
    """Return home sales with a non-null year, county and town. Identical rows are separate sales, not duplicates."""
    key_exprs = {
        "year": parse_year_prefix("transaction_day"),
        "county": "city",
        "town": correct_misspelled_name("township", TOWN_NAME_CORRECTIONS),
    }
    home_sales_df = transactions_df.filter(is_in("transaction_sign", HOME_SALE_TYPES))
    return home_sales_df.selectExpr(
        *alias_expressions(key_exprs), "total_price"
    ).filter(all_not_null(key_exprs))


def compute_sale_medians(transactions_df: DataFrame) -> DataFrame:
    """Compute the exact median price and the number of sales with a non-null price per year and town."""
    return compute_exact_medians(
        filter_home_sales(transactions_df), TOWN_NAME_KEY, "total_price"
    ).selectExpr(
        *TOWN_NAME_KEY,
        "lower_median / 2 + upper_median / 2 AS house_median_price",
        "value_count AS sale_count",
    )


def compute_price_to_income(workspace: Workspace) -> DataFrame:
    """Compute the ratio of median price to median income per town and year, forward-filling missing values."""
    towns_df = (
        add_village_keys(workspace.input("demographic"))
        .select(*TOWN_NAME_KEY)
        .distinct()
    )
    markets_df = towns_df.selectExpr(
        "*", f"IF({IS_CITY_WITHOUT_DISTRICTS}, county, town) AS market"
    )

    def build_price_lookup() -> LookupTable:
        medians_df = compute_sale_medians(workspace.input("real_price_immovables"))
        return LookupTable(
            medians_df.withColumnRenamed("town", "market"),
            [*COUNTY_YEAR_KEYS, "market"],
        )

    def build_income_lookup() -> LookupTable:
        return LookupTable(
            build_county_facts(
                workspace, {"family_income_exp": ["disposable_income_median"]}
            ),
            COUNTY_YEAR_KEYS,
        )

    price_lookup, income_lookup = run_concurrently(
        workspace.spark, [build_price_lookup, build_income_lookup]
    )
    joined_df = income_lookup.attach(price_lookup.attach(markets_df))
    price_col = "house_median_price"
    income_col = "disposable_income_median"
    return forward_fill(
        joined_df, ["county", "town"], "year", [price_col, income_col]
    ).selectExpr(
        *TOWN_NAME_KEY,
        price_col,
        "sale_count",
        income_col,
        f"{safe_divide(price_col, income_col)} AS location_house_price_to_income",
    )


def town_sale_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the exact median home price and the sale count per town and year."""
    return compute_sale_medians(
        Workspace(spark, data_dir, output_dir).input("real_price_immovables")
    )


def approx_sale_medians(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate the median home price per town and year in one pass, within a rank error of 1 / ``accuracy``."""
    sales_df = filter_home_sales(
        Workspace(spark, data_dir, output_dir).input("real_price_immovables")
    )
    median_expr = f"double(percentile_approx(total_price, 0.5, {accuracy}))"
    return aggregate_by_keys(
        sales_df,
        TOWN_NAME_KEY,
        {"sale_count": "count(total_price)", "approx_median": median_expr},
    )


def town_price_to_income(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the home price-to-income ratio per town and year, and write rows with missing inputs for review."""
    workspace = Workspace(spark, data_dir, output_dir)
    ratios_df = workspace.store.replace(
        "town_price_to_income", compute_price_to_income(workspace)
    )
    in_scope_df = ratios_df.filter(
        f"year NOT IN {UNPUBLISHED_YEARS} AND {MAINLAND_FILTER}"
    )
    incomplete_df = filter_rows_with_nulls(
        in_scope_df, ["house_median_price", "disposable_income_median"]
    )
    workspace.store.replace("review/town_price_to_income", incomplete_df)
    return ratios_df


def unmatched_town_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find town names in the sales register and the postal table that match no known town and are dropped by joins."""
    workspace = Workspace(spark, data_dir, output_dir)
    sales_df = filter_home_sales(workspace.input("real_price_immovables"))
    source_dfs = [
        sales_df.filter(
            f"NOT ({IS_CITY_WITHOUT_DISTRICTS} AND town = county)"
        ).selectExpr(
            "'sales' AS source", "county", "town", "total_price IS NOT NULL AS counted"
        ),
        get_postal_codes(workspace)
        .dropna(subset=["county", "town"])
        .selectExpr("'postal' AS source", "county", "town", "true AS counted"),
    ]
    name_counts_df = aggregate_by_keys(
        union_all(source_dfs),
        ["source", "county", "town"],
        {"records": "count_if(counted)"},
    )
    towns_df = workspace.input("demographic").select("county", "town").distinct()
    return name_counts_df.join(towns_df, ["county", "town"], "left_anti").select(
        *name_counts_df.columns
    )
