"""Check table jobs against hand-calculated results on a synthetic dataset of four towns and a dozen persons."""

import math
from datetime import date

import pytest
from pyspark.sql.types import StructType

from hearthstat.cli import find_jobs
from hearthstat.plans.persons.features import FEMALE_AGE_BAND_COLUMNS
from hearthstat.plans.towns.features import FERTILITY_FEATURES, TOWN_FEATURES
from hearthstat.runtime import run_concurrently, create_small_df
from hearthstat.sources.inputs import SCHEMAS
from hearthstat.workspace import Workspace
from tests.support import to_sorted_tuples

JOBS = find_jobs()
A = "甲縣"
CITY = "新竹市"
ISLAND = "金門縣"
TOWNS = {
    "01001010": (A, "東鄉"),
    "10018010": (CITY, "東區"),
    "10018020": (CITY, "北區"),
    "09020010": (ISLAND, "金城"),
}
DEFAULT_COUNTS = {
    2: 1000,
    33: 100,
    34: 800,
    35: 100,
    52: 10,
    59: 8,
    60: 6,
    62: 2,
    66: 50,
    67: 40,
    68: 10,
    69: 10,
    82: 30,
}


def village(year, town_id, village_no, **overrides):
    counts = {
        f"column{n}": value
        for n, value in (DEFAULT_COUNTS | dict.fromkeys(range(108, 115), 10)).items()
    }
    location_fields = dict(
        zip(("county", "town"), TOWNS[town_id]),
        county_id=town_id[:5],
        town_id=town_id.lstrip("0"),
    )
    string_fields = {
        "village": f"村{village_no}",
        "column7": "500",
        "column11": "90",
        "column73": "-1",
    }
    return (
        {"v_id": f"{town_id}-00{village_no}", "info_time": f"{year}Y"}
        | location_fields
        | string_fields
        | counts
        | overrides
    )


def make_woman_row(person_sn, age, code="01001010001", year=108, **overrides):
    demographic_codes = {
        "gender_cd": 2,
        "marriage_cd": 2,
        "education_cd": 2,
        "living_type_cd": 0,
        "new_disability_category": 0,
    }
    household_fields = {
        "low_type_cd": "N",
        "having_house_type_cd": "B",
        "child_cnt": 0,
        "addr_village_cd": code,
    }
    identity_fields = {
        "person_sn": person_sn,
        "year": year,
        "birthday_date": date(1911 + year - age, 12, 31),
    }
    return identity_fields | demographic_codes | household_fields | overrides


def make_sale_row(year, county, town, price, kind="房地(土地+建物)"):
    return county, town, f"{year}0315", kind, price


RAW_TABLES = {
    "demographic": [
        village(106, "01001010", 1, column7="-"),
        village(107, "01001010", 1),
        village(108, "01001010", 1),
        village(
            108,
            "01001010",
            2,
            column2=2000,
            column7="2000",
            column34=0,
            column52=30,
            column109=None,
        ),
        *(village(108, town_id, 1) for town_id in list(TOWNS)[1:]),
    ],
    "simulation": [
        *[make_woman_row(1, 18, code="1001010001", low_type_cd="M")] * 2,
        make_woman_row(2, 40, child_cnt=2, having_house_type_cd="C1"),
        make_woman_row(3, 30, code="01001010002", child_cnt=1),
        make_woman_row(4, 30, having_house_type_cd="B "),
        make_woman_row(5, 30, code="123", child_cnt=1),
        make_woman_row(6, 30, code="10018010001"),
        make_woman_row(2, 39, year=107),
        *(
            make_woman_row(7, 17),
            make_woman_row(8, 41),
            make_woman_row(9, 30, education_cd=6),
            make_woman_row(10, 30, marriage_cd=None),
        ),
    ],
    "real_price_immovables": [
        make_sale_row(105, A, "東鄉", 1),
        *(
            make_sale_row(107, A, "東鄉", price)
            for price in (100, 200, 500, 9000, None)
        ),
        make_sale_row(108, A, "東鄉", 7, kind="土地"),
        make_sale_row(108, CITY, CITY, 900),
        *[make_sale_row(108, A, "東鄉 ", 5)] * 2,
    ],
    "unemployment_rate": [(107, A, 4.0), (108, A, 3.5)],
    "childcare_centers": [
        (2018, A, 3, 3, 2, 1),
        (2019, A, 20, 3, 1, 2),
        (2019, "總計", 99, 9, 8, 1),
    ],
    # Tree 0: -1 if age < 30, else 1 (mean 0.5). Tree 1: -0.25 for non-homeowners, else 0.75 (mean 0).
    "model_nodes": [
        *[
            (0, 0, 1, 2, "age", 30.0, 0.0, 4, 8.0),
            (1, 0, 1, 2, "having_house_type_cd", 0.5, 0.0, 4, 9.0),
        ],
        *[(0, 1, -1, -1, "", 0.0, -1.0, 1, 0.0), (0, 2, -1, -1, "", 0.0, 1.0, 3, 0.0)],
        *[
            (1, 1, -1, -1, "", 0.0, -0.25, 3, 0.0),
            (1, 2, -1, -1, "", 0.0, 0.75, 1, 0.0),
        ],
    ],
}


def numbers(*names, kind="double"):
    return "".join(f", {name} {kind}" for name in names)


KEY_SCHEMA = "year int, county string"
CLEANED_TABLES = {
    "family_income_exp": (
        KEY_SCHEMA + numbers("disposable_income_median"),
        [(106, A, 70), (108, A, 100), (108, CITY, 0)],
    ),
    "fertility_rate": (
        KEY_SCHEMA + numbers(*FERTILITY_FEATURES),
        [(108, A, 20, 60, 80, 40, 32.26, 30.94)],
    ),
    "home_ownership_rate": (
        KEY_SCHEMA + numbers("home_ownership_rate"),
        [(108, A, 85.126)],
    ),
    "house_burden_data": (
        "year int, season int, city string"
        + numbers("pir", "year_change_pir", "mbr", "year_change_mbr"),
        [
            (107, 4, A, 7.5, 0, 31, 0),
            (108, 3, A, 99, 99, 99, 99),
            (108, 4, A, 8, 0.5, 30, -1),
        ],
    ),
    "kindergarten_data": (
        KEY_SCHEMA
        + numbers(
            "total_school_nums",
            "public_school_nums",
            "total_children",
            "public_children",
            kind="bigint",
        ),
        [(107, A, 8, 2, 300, 150), (108, A, 8, 2, 300, 100), (108, "台北", 1, 1, 1, 1)],
    ),
    "labor_force_participation_rate": (
        "year int, area string" + numbers(*FEMALE_AGE_BAND_COLUMNS),
        [(year, A, 15, 20, 25, 30, 35, 40) for year in (107, 108)],
    ),
    "postal_code": (
        "county string, town string, zipcode bigint",
        [(A, "東鄉", 100), (CITY, "東區", 300), (CITY, "北區", 300), (A, "西鄉", 101)],
    ),
    "kindergarten_info": (
        "name string, address string, types string, quota bigint, county string, postal_code bigint",
        [
            *[("x", "1 Road", "公立", 30, CITY, 300)] * 2,
            ("y", None, "私立", None, CITY, 300),
        ],
    ),
}


def nearly(value):
    return pytest.approx(value, rel=1e-12) if type(value) in (int, float) else value


def sigmoid(log_odds):
    return 1 / (1 + math.exp(-log_odds))


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return an input directory of raw tables and an output directory seeded with the report loaders' tables."""
    data_dir, output_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("registers", "reports")
    )

    def write_raw_table(name):
        columns = StructType.fromDDL(SCHEMAS[name]).names
        rows = [
            list(map(row.get, columns)) if isinstance(row, dict) else row
            for row in RAW_TABLES[name]
        ]
        create_small_df(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )

    run_concurrently(
        spark, [lambda name=name: write_raw_table(name) for name in RAW_TABLES]
    )
    cleaned_dfs = {
        name: create_small_df(spark, rows, schema).coalesce(1)
        for name, (schema, rows) in CLEANED_TABLES.items()
    }
    Workspace(spark, data_dir, output_dir).store_all(cleaned_dfs)
    return data_dir, output_dir


def test_computes_ranges_and_correlations_from_stored_features(spark, tmp_path):
    # One death rate of 17 and 16 zeros give mean 1 and standard deviation 4. All other features are constant.
    observations = [(107, 17, 2), (107, 0, 1), *[(107, 0, 0)] * 15, (108, 21, 9)]
    rows = [
        (year, str(n), A, "東鄉", 0, birth_rate, death_rate, *[5] * 22)
        for n, (year, death_rate, birth_rate) in enumerate(observations)
    ]
    schema = "year int, town_id string, county string, town string, rose int" + numbers(
        "birth_rate", *TOWN_FEATURES
    )
    workspace_dirs = "no inputs are needed", str(tmp_path)
    Workspace(spark, *workspace_dirs).store.replace(
        "town_features", create_small_df(spark, rows, schema)
    )
    expected_ranges = [
        ("test", "clipped", 0, 5, 23),
        ("test", "scaled", 0, 5.25 / 3.25, 23),
        ("test", "z_score", 0, 5, 23),
        ("train", "clipped", -0.25, 3, 391),
        ("train", "scaled", 0, 1, 391),
        ("train", "z_score", -0.25, 4, 391),
    ]
    assert to_sorted_tuples(JOBS["scaled_matrix_range"](spark, *workspace_dirs)) == [
        tuple(map(nearly, row)) for row in expected_ranges
    ]
    for job, condition in (
        ("target_correlation", "true"),
        ("town_correlation_matrix", "column_a < column_b"),
    ):
        (correlation_row,) = (
            JOBS[job](spark, *workspace_dirs)
            .filter(f"correlation IS NOT NULL AND {condition}")
            .collect()
        )
        assert correlation_row[-2:] == ("death_rate", nearly(31 / math.sqrt(16 * 76)))
