"""Build the lookup table of counties, towns and postal codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions.numbers import digits_to_bigint
from hearthstat.sources.json_documents import is_json_array, explode_json_objects
from hearthstat.workspace import Workspace

POSTAL_TABLE = "postal_code"
POSTAL_SCHEMA = "COUNTYNAME string, TOWNNAME string, ZIPCODE variant"


def parse_postal_codes(documents_df: DataFrame) -> DataFrame:
    """Parse valid documents into one row per JSON object. A postal code may be an integer or a digit string."""
    zipcode_sql = f"""CASE schema_of_variant(ZIPCODE)
        WHEN 'BIGINT' THEN bigint(ZIPCODE) WHEN 'STRING' THEN {digits_to_bigint("string(ZIPCODE)")} END"""
    records_df = explode_json_objects(documents_df, "body", POSTAL_SCHEMA)
    return records_df.selectExpr(
        "COUNTYNAME AS county", "TOWNNAME AS town", f"{zipcode_sql} AS zipcode"
    )


def find_malformed_documents(documents_df: DataFrame) -> DataFrame:
    """Return the documents that are empty, truncated or otherwise not a single JSON array."""
    return documents_df.filter(f"NOT {is_json_array('body')}").selectExpr(
        "file_name", "IF(body IS NULL, 'no_body', 'not_a_json_array') AS reason"
    )


def get_postal_codes(workspace: Workspace) -> DataFrame:
    """Read the stored postal code table, falling back to parsing the raw documents."""
    return workspace.stored_or(
        POSTAL_TABLE, lambda: parse_postal_codes(workspace.input("postal_files"))
    )


def load_postal_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the postal JSON documents into ``postal_code`` and list the malformed ones under ``rejected/``."""
    workspace = Workspace(spark, data_dir, output_dir)
    documents_df = workspace.input("postal_files")
    tables = {
        POSTAL_TABLE: parse_postal_codes(documents_df),
        f"rejected/{POSTAL_TABLE}": find_malformed_documents(documents_df),
    }
    return workspace.store_all(tables)[POSTAL_TABLE]
