"""Schemas and readers for the raw input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CELL_SCHEMA = "file_name string, sheet_no int, sheet_name string, row_no int, col_no int, cell_text string"

SCHEMAS = {
    "simulation": """
        person_sn bigint, year int, household_sn bigint, addr_village_cd string, gender_cd int,
        birthday_date date, education_cd int, marriage_cd int, living_type_cd int,
        new_disability_category int, low_type_cd string, having_house_type_cd string, child_cnt int""",
    "demographic": """
        v_id string, info_time string, county_id string, county string, town_id string, town string,
        village string, column2 bigint, column7 string, column11 string, column33 bigint,
        column34 bigint, column35 bigint, column52 bigint, column59 bigint, column60 bigint,
        column62 bigint, column66 bigint, column67 bigint, column68 bigint, column69 bigint,
        column73 string, column82 bigint, column108 bigint, column109 bigint, column110 bigint,
        column111 bigint, column112 bigint, column113 bigint, column114 bigint""",
    "real_price_immovables": """
        city string, township string, transaction_day string, transaction_sign string,
        total_price bigint""",
    "report_cells": _CELL_SCHEMA,
    "report_reissues": f"workbook_id bigint, issued_on date, {_CELL_SCHEMA}",
    "housing_files": "file_name string, content binary",
    "unemployment_rate": "year int, area string, total double",
    "childcare_centers": """
        year int, city string, total bigint, totla_childcare_center bigint,
        private_childcare_center bigint, public_to_private_childcare_center bigint""",
    "postal_files": "file_name string, body string",
    "directory_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "model_nodes": """
        tree_no int, node_no int, left_no int, right_no int, feature string, threshold double,
        leaf_value double, cover bigint, gain double""",
}

DEFAULT_BATCH_BYTES = 64 * 2**30


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream, with about ``batch_bytes`` per micro-batch."""
    # The file source requires a plain path to be a directory, but a glob can also match a single file.
    path_glob = f"{data_dir.rstrip('/')}/{{{table}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path_glob)
    )
