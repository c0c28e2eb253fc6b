"""Validate and parse JSON documents stored in a string column."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthstat.functions.syntax import literal

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def is_json_array(json_col: str) -> str:
    """Build a SQL predicate that checks whether a document is exactly one complete JSON array.

    ``from_json`` alone accepts a single object and ignores trailing content. The document is therefore wrapped
    in an array with its MD5 hash as a sentinel, which is the second element only if the document is one valid value.
    """
    wrapped_expr = f"""from_json(concat('[', {json_col}, ',"', md5({json_col}), '"]'), 'array<string>', {_STRICT_JSON_OPTIONS})"""
    return rf"coalesce({json_col} RLIKE r'\A\s*\[' AND get({wrapped_expr}, 1) = md5({json_col}), false)"


def explode_json_objects(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Explode each valid JSON array into one row per object, with the fields declared in ``schema``."""
    # Parsed as text, an object is indistinguishable from a string containing one. Masking all strings tells them apart.
    masked_json = (
        f"""regexp_replace({json_col}, {literal(_JSON_STRING_PATTERN)}, '""')"""
    )
    elements, masked_elements = (
        f"from_json({json_expr}, 'array<string>', {_STRICT_JSON_OPTIONS})"
        for json_expr in (json_col, masked_json)
    )
    return (
        df.filter(is_json_array(json_col))
        .selectExpr(
            f"inline(arrays_zip({elements}, {masked_elements})) AS (element, outline)"
        )
        .filter("startswith(outline, '{')")
        .selectExpr(
            f"inline(array(from_json(element, {literal(schema)}, {_STRICT_JSON_OPTIONS})))"
        )
    )
