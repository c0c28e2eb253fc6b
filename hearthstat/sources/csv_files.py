"""Read and write CSV files with a header row, and parse CSV documents stored in a column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthstat.functions.syntax import literal

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Possessive quantifiers prevent backtracking and stack overflows on long records.
_RECORD_PATTERN = r'(?!\z)((?:[^"\r\n]++|"[^"]*+"?)*+)(?:\r\n|\r|\n|\z)'
_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'


def _allow_encoding(spark: SparkSession, encoding: str) -> None:
    """Enable all JVM charsets for non-UTF-8 input, since Spark 4 otherwise rejects encodings such as Big5."""
    if encoding.upper() != "UTF-8":
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def write_csv(df: DataFrame, folder: str, bom: bool = False) -> None:
    """Write UTF-8 CSV with a header, one file per partition. Set ``bom`` so that spreadsheets detect the encoding."""
    if bom:
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    df.write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read CSV with a header and an optional byte order mark, failing on malformed records.

    The schema is required because inference would drop the leading zeros of area codes. An empty field
    is read as null and a quoted empty field as an empty string.
    """
    _allow_encoding(spark, encoding)
    options = {
        "encoding": encoding,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": "\0",
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(path)


def csv_records_sql(document_expr: str) -> str:
    """Return SQL that splits a CSV document into records, preserving blank records and quoted line breaks."""
    return f"regexp_extract_all(trim(LEADING '{BYTE_ORDER_MARK}' FROM {document_expr}), {literal(_RECORD_PATTERN)}, 1)"


def csv_fields_sql(record_expr: str) -> str:
    """Return SQL that splits a CSV record into a variable-length array of unquoted fields."""
    unquote_expr = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"transform(regexp_extract_all(concat({record_expr}, ','), {literal(_FIELD_PATTERN)}, 1), field -> {unquote_expr})"


def melt_csv_documents(files_df: DataFrame, id_header: str, encoding: str) -> DataFrame:
    """Unpivot wide CSV documents ``(file_name, content)`` into ``(file_name, id, header, cell_text)``.

    Each document is parsed with its own header, so columns and column order may differ between documents.
    ``id`` is the record's value in the ``id_header`` column. Fields missing from a short record are null.
    """
    _allow_encoding(files_df.sparkSession, encoding)
    records_expr = csv_records_sql(f"decode(content, {literal(encoding)})")
    return (
        files_df.selectExpr(
            "file_name",
            f"transform({records_expr}, record -> {csv_fields_sql('record')}) AS records",
        )
        .selectExpr(
            "file_name",
            "records[0] AS headers",
            "explode(slice(records, 2, size(records))) AS fields",
        )
        .selectExpr(
            "file_name",
            f"get(fields, int(array_position(headers, {literal(id_header)})) - 1) AS id",
            "inline(arrays_zip(headers, fields)) AS (header, cell_text)",
        )
        .filter(f"header != {literal(id_header)}")
    )
