"""Extract kindergarten records from stored directory pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.codes import extract_bracketed_code
from hearthstat.functions.numbers import safe_divide, digits_to_bigint
from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.operators.columns import derive_columns
from hearthstat.operators.joins import LookupTable
from hearthstat.plans.directory.postal import get_postal_codes
from hearthstat.plans.towns.panel import STUDY_YEAR, build_indicator_panel
from hearthstat.runtime import checkpoint, run_concurrently, spread
from hearthstat.sources.html_pages import extract_records
from hearthstat.workspace import Workspace

DIRECTORY_TABLE = "kindergarten_info"
PUBLIC_TYPE = "公立"

# Substring of the HTML element id that identifies each field on a result page.
FIELD_MARKERS = {
    "name": "GridView1_lblSchName_",
    "county": "GridView1_lblCity_",
    "types": "GridView1_lblPub_",
    "address": "GridView1_hlAddr_",
    "tel": "GridView1_lblTel_",
    "web_url": "GridView1_hlUrl_",
    "quota": "GridView1_lblGenStd_",
    "free_5": "GridView1_lblCoopCom_",
    "quasi_public": "GridView1_lblStdPub_",
    "after_school": "GridView1_lblChildSvc_",
}


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse pages into one row per facility. A page that yields none produces one row with a null ``position``."""
    return extract_records(
        spread(pages_df, "page_id").selectExpr("*", "html IS NOT NULL AS has_html"),
        FIELD_MARKERS,
    )


def extract_facilities(
    parsed_df: DataFrame, passthrough_columns: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Select the facility records from parsed pages and extract the postal code from each address."""
    records_df = parsed_df.filter("position IS NOT NULL").selectExpr(
        *passthrough_columns, "position", *FIELD_MARKERS
    )
    return derive_columns(
        records_df,
        quota=digits_to_bigint("quota"),
        postal_code=extract_bracketed_code("address"),
    )


def find_unusable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed pages that yield no facilities, with a rejection reason."""
    reason_sql = "CASE WHEN NOT has_html THEN 'no_html' WHEN max_count = 0 THEN 'no_records' ELSE 'uneven' END"
    rejected_df = parsed_df.filter("position IS NULL")
    return rejected_df.selectExpr(
        "page_id", "url", f"{reason_sql} AS reason", "min_count", "max_count"
    )


def build_town_lookup(postal_df: DataFrame) -> DataFrame:
    """Project the postal code table to ``(postal_code, town)``."""
    return postal_df.selectExpr("zipcode AS postal_code", "town")


def attach_towns(facilities_df: DataFrame, postal_df: DataFrame) -> DataFrame:
    """Add ``town`` by joining on postal code. A code shared by several towns produces one row per town."""
    return (
        LookupTable(build_town_lookup(postal_df), ["postal_code"])
        .attach(facilities_df)
        .selectExpr(*facilities_df.columns, "town")
    )


def load_facility_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the kindergartens from all pages, with their towns, to ``kindergarten_info``.

    Unusable pages are quarantined under ``rejected/``, and a CSV copy is written to ``exports/`` for review.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    store = workspace.store
    parsed_df = checkpoint(parse_pages(workspace.input("directory_pages")))
    directory_df = attach_towns(
        extract_facilities(parsed_df), get_postal_codes(workspace)
    )
    write_tasks = [
        lambda: store.replace(DIRECTORY_TABLE, directory_df),
        lambda: store.export_csv(f"exports/{DIRECTORY_TABLE}", directory_df, bom=True),
        lambda: store.replace(
            f"rejected/{DIRECTORY_TABLE}", find_unusable_pages(parsed_df)
        ),
    ]
    return run_concurrently(spark, write_tasks)[0]


def directory_page_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the stored pages that yield no facilities, so that they can be fetched again."""
    return find_unusable_pages(
        parse_pages(Workspace(spark, data_dir, output_dir).input("directory_pages"))
    )


def facility_supply_by_town(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Compare each town's kindergarten capacity in the directory with its population aged 3 to 6.

    Facilities are deduplicated. A facility with a shared postal code is counted in every town that uses that code.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    directory_df = workspace.stored_or(
        DIRECTORY_TABLE,
        lambda: extract_facilities(parse_pages(workspace.input("directory_pages"))),
    )
    facilities_df = directory_df.select(
        "county", "postal_code", "name", "address", "types", "quota"
    ).distinct()
    supply_aggs = {
        "facilities": "count(*)",
        "public_facilities": f"count_if(types = '{PUBLIC_TYPE}')",
        "places": "sum(quota)",
    }
    # Pre-aggregate by postal code so that shared codes do not fan out facility rows in the join.
    postal_totals_df = aggregate_by_keys(
        facilities_df, ["county", "postal_code"], supply_aggs
    )
    with_town_df = postal_totals_df.join(
        build_town_lookup(get_postal_codes(workspace)).distinct(), "postal_code"
    )
    town_totals_df = aggregate_by_keys(
        with_town_df, ["county", "town"], {name: f"sum({name})" for name in supply_aggs}
    )
    return (
        build_indicator_panel(
            workspace.input("demographic"), ["age_3_6_population"], year
        )
        .join(town_totals_df, ["county", "town"], "left")
        .select("town_id", "county", "town", "age_3_6_population", *supply_aggs)
        .fillna(0)
        .selectExpr(
            "*", f"{safe_divide('places', 'age_3_6_population')} AS places_per_child"
        )
    )
