"""Extract records from stored HTML pages whose fields are ``span`` or ``a`` elements identified by id."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping, Sequence
from html import entities, unescape

from pyspark.sql import DataFrame

from hearthstat.functions.syntax import literal, alias_expressions

_QUOTED_VALUE = r""""[^"]*+"|'[^']*+'"""
_REST_OF_TAG = rf"""(?:[^>"']++|{_QUOTED_VALUE})*+>"""
_COMMENT_OR_SCRIPT = r"!--.*?(?:-->|\z)|(?i:script\b.*?(?:</script\s*>|\z))"
_ANY_TAG = rf"[A-Za-z](?:[^>=]++|=\s*+(?:{_QUOTED_VALUE})?+)*+>"
_FIELD_END = r"/(?i:span|a)\s*>"
_ELEMENT_CONTENT = (
    rf"(?:[^<]++|<(?:{_COMMENT_OR_SCRIPT}|{_ANY_TAG}|(?!{_FIELD_END})))*+"
)
_STRIP_TAGS_PATTERN = rf"\A{_REST_OF_TAG}|<(?s:{_COMMENT_OR_SCRIPT}|/?{_ANY_TAG})"

# Matches a leading character reference. Groups: entity name, decimal digits, hexadecimal digits.
_CHAR_REFERENCE_PATTERN = (
    r"\A&(?:([A-Za-z0-9]+;)|#0*([0-9]+);?|#[xX]0*([0-9A-Fa-f]+);?)"
)
# Spark map lookups are linear scans, so the most common entities come first.
_ENTITY_NAMES = [
    "amp;",
    "nbsp;",
    "lt;",
    "gt;",
    "quot;",
    *(name for name in entities.html5 if name.endswith(";")),
]
_NAMED_ENTITIES_JSON = json.dumps(
    {name: entities.html5[name] for name in _ENTITY_NAMES}, separators=(",", ":")
)
# HTML interprets references in the C1 control range as Windows-1252.
_WINDOWS_1252_CHARS = "".join(unescape(f"&#{code};") for code in range(0x80, 0xA0))


def extract_records(pages_df: DataFrame, id_markers: Mapping[str, str]) -> DataFrame:
    """Explode ``html`` into one row per record, zipping the n-th element of each field into ``position`` n.

    ``id_markers`` maps each field to a substring of its elements' ids. Each value is the element's text with
    tags stripped, entities decoded and whitespace preserved, or null if empty.

    ``min_count`` and ``max_count`` are the minimum and maximum element counts across a page's fields. If they
    differ, zipping would misalign the records. Such pages, and pages with no records, produce a single row
    with a null ``position``.
    """
    matches_expr = f"regexp_extract_all(coalesce(html, ''), {literal(_build_element_pattern(list(id_markers.values())))}, 1)"
    element_struct = (
        "(substring_index(markup, left(markup, 1), 2) AS id, markup AS markup)"
    )
    elements_expr = (
        f"transform(array_remove({matches_expr}, ''), markup -> {element_struct})"
    )
    field_exprs = {
        field: f"filter(elements, element -> contains(element.id, {literal(marker)})).markup"
        for field, marker in id_markers.items()
    }
    count_exprs = ", ".join(f"size({field})" for field in id_markers)
    stripped_exprs = ", ".join(
        f"regexp_replace(col.{field}, {literal(_STRIP_TAGS_PATTERN)}, '')"
        for field in id_markers
    )
    page_cols = [
        *(name for name in pages_df.columns if name != "html"),
        "min_count",
        "max_count",
    ]
    # Exploding single-element arrays stops the optimizer from inlining the regex search into every downstream filter.
    return (
        pages_df.selectExpr("*", f"explode(array({elements_expr})) AS elements")
        .selectExpr(
            "*", f"inline(array(struct({', '.join(alias_expressions(field_exprs))})))"
        )
        .selectExpr(
            "*",
            f"least({count_exprs}, NULL) AS min_count",
            f"greatest({count_exprs}, NULL) AS max_count",
        )
        .selectExpr(
            *page_cols,
            f"posexplode_outer(IF(min_count = max_count, arrays_zip({', '.join(id_markers)}), NULL))",
        )
        .selectExpr(
            *page_cols,
            "pos",
            f"transform(array({stripped_exprs}), text -> {_decode_html_entities('text')}) AS texts",
        )
        .selectExpr(
            *page_cols,
            "pos AS position",
            *alias_expressions(
                {name: f"texts[{i}]" for i, name in enumerate(id_markers)}
            ),
        )
    )


def _build_element_pattern(id_markers: Sequence[str]) -> str:
    """Build a regex that matches elements whose id contains one of ``id_markers``.

    Group 1 spans from the id's opening quote to the end of the element's content. Comments, scripts and all
    other tags are consumed whole, so ids that appear inside them are ignored.
    """
    common_prefix = os.path.commonprefix(id_markers)
    any_marker = f"{re.escape(common_prefix)}(?:{'|'.join(re.escape(marker.removeprefix(common_prefix)) for marker in id_markers)})"
    tag_prefix = rf"""(?i:span|a)(?=\s)(?:[^>"'\s]++|{_QUOTED_VALUE}|\s(?!(?i:id)\s*=))*+\s(?i:id)\s*=\s*"""
    element_pattern = rf"""{tag_prefix}(?=["'][^"']*?{any_marker})({_REST_OF_TAG}{_ELEMENT_CONTENT})<{_FIELD_END}"""
    return rf"(?s)<(?:{element_pattern}|{_COMMENT_OR_SCRIPT}|{_ANY_TAG})"


def _decode_html_entities(text_expr: str) -> str:
    """Build a SQL expression that decodes each character reference independently and maps empty text to null.

    Unknown entity names are left unchanged, and invalid code points become U+FFFD.
    """
    entity_name, dec_digits, hex_digits = (
        f"regexp_extract(part, {literal(_CHAR_REFERENCE_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    code_point = f"try_cast(coalesce(conv(nullif(left({hex_digits}, 8), ''), 16, 10), left({dec_digits}, 8)) AS bigint)"
    numeric_char = f"""transform(array({code_point}), code -> CASE
        WHEN code = 0 OR code BETWEEN {0xD800} AND {0xDFFF} OR code > {0x10FFFF} THEN '\\uFFFD'
        WHEN code BETWEEN {0x80} AND {0x9F} THEN substr({literal(_WINDOWS_1252_CHARS)}, int(code) - {0x7F}, 1)
        ELSE decode(unhex('0000FEFF' || lpad(hex(code), 8, '0')), 'UTF-32') END)[0]"""
    named_char = f"try_element_at(from_json({literal(_NAMED_ENTITIES_JSON)}, 'map<string, string>'), nullif({entity_name}, ''))"
    decoded_part = f"coalesce(coalesce({numeric_char}, {named_char}) || regexp_replace(part, {literal(_CHAR_REFERENCE_PATTERN)}, ''), part)"
    decoded_text = f"array_join(transform(split({text_expr}, '(?=&)'), part -> {decoded_part}), '')"
    return f"CASE WHEN contains({text_expr}, '&') THEN {decoded_text} WHEN {text_expr} != '' THEN {text_expr} END"
