"""Village-level counts aggregated by town and year."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.codes import parse_year, pad_town_code
from hearthstat.functions.numbers import safe_divide, rounded_ratio, to_number
from hearthstat.operators.aggregates import aggregate_by_keys
from hearthstat.operators.columns import derive_columns
from hearthstat.operators.joins import union_all
from hearthstat.operators.ordering import first_rows
from hearthstat.operators.panel import compare_with_next, compare_with_previous
from hearthstat.operators.quality import filter_rows_with_nulls
from hearthstat.runtime import checkpoint, run_concurrently
from hearthstat.sources.store import TableStore
from hearthstat.workspace import Workspace

# The latest year with complete statistics.
STUDY_YEAR = 108
# The household and labour reports do not cover these two island counties.
MAINLAND_FILTER = "county NOT IN ('金門縣', '連江縣')"

PANEL_TABLE = "town_birth_panel"
TOWN_YEAR_KEYS = ("year", "county_id", "county", "town_id", "town")
ID_COLUMNS = ("year", "town_id", "county", "town")


def _rate_sql(
    numerator: str, multiplier: int, denominator: str = "sum(column2)", digits: int = 4
) -> str:
    return rounded_ratio(numerator, denominator, digits, multiplier)


# Sums of the source's numbered columns. A multi-column sum skips villages where any of its columns is null.
COUNTS = {
    "population": "sum(column2)",
    "births_nums": "sum(column52)",
    "deaths_nums": "sum(column59)",
    "immigration_nums": "sum(column66)",
    "migration_nums": "sum(column67)",
    "toddler_nums": "sum(column33)",
    "worker_nums": "sum(column34)",
    "elderly_nums": "sum(column35)",
    "married_pairs": "sum(column60)",
    "divorce_pairs": "sum(column62)",
    "age_0_2_population": "sum(column108 + column109 + column110)",
    "age_3_6_population": "sum(column111 + column112 + column113 + column114)",
}

# Rates are ratios of sums, not averages of village rates. Columns 68 and 69 count moves within the town.
RATES = {
    "birth_rate": _rate_sql("sum(column52)", 1000),
    "death_rate": _rate_sql("sum(column59)", 1000),
    "immigration_rate": _rate_sql("sum(column66) - sum(column68)", 1000),
    "migration_rate": _rate_sql("sum(column67) - sum(column69)", 1000),
    "nature_increase_rate": _rate_sql("sum(column52 - column59)", 1000),
    "social_increase_rate": _rate_sql("sum(column66 - column67)", 1000),
    "married_rate": _rate_sql("sum(column60)", 1000, digits=2),
    "divorce_rate": _rate_sql("sum(column62)", 1000, digits=2),
    "toddler_population": _rate_sql("sum(column33)", 100),
    "worker_population": _rate_sql("sum(column34)", 100),
    "elderly_population": _rate_sql("sum(column35)", 100),
    "aboriginal_population_ratio": _rate_sql("sum(column82)", 100),
    "child_dependency_ratio": _rate_sql("sum(column33)", 100, "sum(column34)"),
    "old_age_dependency_ratio": _rate_sql("sum(column35)", 100, "sum(column34)"),
}

# The source has no area column, so each village's area is derived from its population and density.
_LAND_AREA_SQL = f"sum({safe_divide('column2', to_number('column7'))})"
DENSITY = {
    "land_area": _LAND_AREA_SQL,
    "density": safe_divide("sum(column2)", _LAND_AREA_SQL),
}

MEASURES = COUNTS | RATES | DENSITY
INDICATORS = [
    name
    for name in COUNTS | RATES
    if name not in ("toddler_nums", "worker_nums", "elderly_nums")
]


def year_filter(year: int) -> str:
    """Return a predicate for one year's village rows that can be pushed down to the scan."""
    return f"info_time = '{year}Y'"


def up_to_year_filter(year: int) -> str:
    """Return a predicate for village rows up to ``year``. Three-digit years sort as strings, which allows pushdown."""
    return f"info_time <= '{min(year, 999):03d}Y'"


def add_village_keys(villages_df: DataFrame, year: int | None = None) -> DataFrame:
    """Add an integer ``year`` and a padded ``town_id`` to village rows, optionally filtering to one year."""
    if year is not None:
        villages_df = villages_df.filter(year_filter(year))
    return derive_columns(
        villages_df, year=parse_year("info_time", "Y"), town_id=pad_town_code("town_id")
    )


def aggregate_town_measures(villages_df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Aggregate the named ``MEASURES`` by town and year, leaving missing values null."""
    return aggregate_by_keys(
        add_village_keys(villages_df),
        TOWN_YEAR_KEYS,
        {name: MEASURES[name] for name in names},
    )


def build_indicator_panel(
    villages_df: DataFrame, names: Iterable[str], year: int | None = None
) -> DataFrame:
    """Aggregate like ``aggregate_town_measures``, but fill null counts and rates with 0. Null densities stay null."""
    agg_exprs = {
        name: DENSITY.get(name) or f"coalesce({MEASURES[name]}, 0)" for name in names
    }
    return aggregate_by_keys(
        add_village_keys(villages_df, year), TOWN_YEAR_KEYS, agg_exprs
    )


def add_birth_rate_direction(panel_df: DataFrame) -> DataFrame:
    """Add each town's lagged birth rate and a ``rose`` flag for whether the rate increased."""
    return compare_with_previous(
        panel_df, ["town_id"], "year", "birth_rate", "lag_birth_rate", "rose"
    )


def compute_birth_rates(villages_df: DataFrame) -> DataFrame:
    """Compute births per 1,000 residents for each town and year."""
    return build_indicator_panel(villages_df, ["birth_rate"]).selectExpr(
        *ID_COLUMNS, "birth_rate"
    )


def upsert_birth_rate_panel(store: TableStore, villages_df: DataFrame) -> DataFrame:
    """Upsert a batch of village rows into the stored birth-rate panel and return the panel.

    The batch overwrites the years it covers, and the lag columns are recomputed. Earlier batches are not
    needed, batches may arrive in any order, and the upsert is idempotent and safe to interrupt.
    """
    rates_df = compute_birth_rates(villages_df)
    if store.has(PANEL_TABLE):
        batch_years = [
            row.year
            for row in add_village_keys(villages_df).select("year").distinct().collect()
        ]
        existing_df = store.read(PANEL_TABLE)
        rates_df = rates_df.unionByName(
            existing_df.filter(~existing_df.year.isin(batch_years)).select(
                *rates_df.columns
            )
        )
    return store.replace(PANEL_TABLE, add_birth_rate_direction(rates_df))


def town_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_year: int = STUDY_YEAR,
) -> DataFrame:
    """Compute nine counts and fourteen rates for every town and year.

    Nulls are filled with 0, and the affected rows are written under ``review/``. ``export_year`` is exported as CSV.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    store = workspace.store
    indicators_df = checkpoint(
        aggregate_town_measures(workspace.input("demographic"), INDICATORS)
    )
    filled_df = indicators_df.fillna(0)
    run_concurrently(
        spark,
        [
            lambda: store.replace(
                "review/town_indicators", filter_rows_with_nulls(indicators_df)
            ),
            lambda: store.export_csv(
                "exports/town_indicators",
                filled_df.filter(f"year = {export_year}"),
                bom=True,
            ),
        ],
    )
    return filled_df


def town_density(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each town's land area and population density per year."""
    villages_df = Workspace(spark, data_dir, output_dir).input("demographic")
    return aggregate_town_measures(villages_df, DENSITY).selectExpr(
        *ID_COLUMNS, *DENSITY
    )


def birth_rate_direction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each town's birth rate per year and whether it rose since the town's previous record."""
    return add_birth_rate_direction(
        compute_birth_rates(Workspace(spark, data_dir, output_dir).input("demographic"))
    )


def build_forecast_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build forecasting targets: each mainland town's next birth rate and whether it will rise."""
    rates_df = compute_birth_rates(
        Workspace(spark, data_dir, output_dir).input("demographic")
    )
    targets_df = compare_with_next(
        rates_df, ["town_id"], "year", "birth_rate", "next_birth_rate", "will_rise"
    )
    return targets_df.filter(MAINLAND_FILTER).drop("county", "town")


def town_panel_ends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, rows: int = 10
) -> DataFrame:
    """Return the head and tail of the town panel, sorted by county, town and year."""
    villages_df = Workspace(spark, data_dir, output_dir).input("demographic")
    panel_df = build_indicator_panel(villages_df, ["population", "birth_rate"]).drop(
        "county"
    )
    sort_keys = ["county_id", "town_id", "year"]
    return union_all(
        first_rows(
            panel_df, sort_keys, rows, "position", descending=side == "tail"
        ).selectExpr(f"'{side}' AS side", "*")
        for side in ("head", "tail")
    )


def upsert_town_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the village rows in ``data_dir`` into the stored table ``town_birth_panel``, overwriting by year."""
    workspace = Workspace(spark, data_dir, output_dir)
    return upsert_birth_rate_panel(workspace.store, workspace.input("demographic"))
