"""Round-trip and edge-case tests for readers and writers."""

import csv
import json
from html import unescape

import pytest

from hearthstat.plans.directory.facilities import (
    attach_towns,
    extract_facilities,
    parse_pages,
    find_unusable_pages,
)
from hearthstat.plans.directory.postal import (
    parse_postal_codes,
    find_malformed_documents,
)
from hearthstat.sources.csv_files import read_csv, write_csv
from hearthstat.sources.downloads import read_downloads
from hearthstat.sources.inputs import SCHEMAS
from hearthstat.sources.sheets import scan_sheets
from tests.pages import make_facility_html, make_page_row
from tests.support import to_sorted_tuples

EDGE_CASE_TEXTS = [
    "0901",
    " padded ",
    'say "a,b"',
    '"',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash",
    "𥕢里",
    "#note",
]


@pytest.mark.parametrize("bom", [True, False])
def test_csv_round_trip(spark, table, tmp_path, bom):
    texts = [*EDGE_CASE_TEXTS, "", None]
    df = table(
        "code string, rate double",
        [(text, 0.1 + 0.2) for text in texts] + [(None, None)],
    )
    write_csv(df, str(tmp_path / "out"), bom)
    assert {
        file.read_bytes().startswith(b"\xef\xbb\xbfcode,rate")
        for file in tmp_path.glob("out/*.csv")
    } == {bom}
    assert to_sorted_tuples(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == to_sorted_tuples(df)


def test_reads_big5_files(spark, tmp_path):
    content = "縣市,比率\r\n臺北市,1.5\r\n".encode("big5")
    (tmp_path / "房價 比.csv").write_bytes(content)
    (tmp_path / "codes.json").write_text("[]", encoding="utf-8-sig")
    assert to_sorted_tuples(
        read_csv(spark, str(tmp_path / "*.csv"), "city string, rate double", "Big5")
    ) == [("臺北市", 1.5)]
    assert to_sorted_tuples(read_downloads(spark, str(tmp_path), "*.csv")) == [
        ("房價 比.csv", content, None)
    ]
    assert read_downloads(spark, str(tmp_path), "*.json").first().body == "[]"


def test_scan_sheets_preserves_cell_positions_and_text(spark, tmp_path):
    records = [[], ["", *EDGE_CASE_TEXTS], [], [], ["a\r\nb", "", 'x,"y"' * 30_000]]
    for workbook in ("108年 報表.xls", "報表.xls"):
        partition_dir = tmp_path / f"file_name={workbook}" / "sheet_no=2"
        partition_dir.mkdir(parents=True)
        with open(
            partition_dir / "sheet.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            csv.writer(file).writerows(records)
    cells = [
        (row, column, text)
        for row, record in enumerate(records)
        for column, text in enumerate(record)
        if text
    ]
    assert to_sorted_tuples(scan_sheets(spark, str(tmp_path))) == [
        ("108年 報表.xls", 108, 2, *cell) for cell in cells
    ]


def test_parses_postal_codes_and_reports_malformed_documents(table):
    codes = [100, "0200", -3, "-4", 5.0, "6 ", True, None, [7]]
    entries = [
        {"TOWNNAME": f"區{index} ", "COUNTYNAME": "縣", "ZIPCODE": code}
        for index, code in enumerate(codes)
    ]
    # The malformed documents are synthetic.
    malformed = {
        "cut": '[{"ZIPCODE": 1}, {"ZIP',
        "object": '{"ZIPCODE": 1}',
        "tail": '[{"ZIPCODE": 1}] x',
        "none": None,
    }
    malformed |= {
        "field": '[{"ZIPCODE":1}],"x":1',
        "two": "[{}],[{}]",
        "closed": "[{}]]",
        "text": '"[{}]"',
        "blank": "",
    }
    valid = {
        "good": json.dumps(
            [*entries, {}, {}, 5, None, '{"ZIPCODE": 1}', [{}]], indent=2
        ),
        "empty": "[]",
    }
    documents_df = table(SCHEMAS["postal_files"], (malformed | valid).items())
    expected_towns = [
        ("縣", f"區{index} ", code)
        for index, code in enumerate([100, 200, -3, *[None] * 6])
    ]
    assert (
        to_sorted_tuples(parse_postal_codes(documents_df))
        == [(None, None, None)] * 2 + expected_towns
    )
    assert {
        row.file_name for row in find_malformed_documents(documents_df).collect()
    } == set(malformed)


def test_facility_text_is_cleaned(table):
    html = make_facility_html(
        0,
        name=" <b>A&amp;B</b><!-- x -->&lt;i&gt;&#x25562;&apos;&amp;lt;\n",
        tel="",
        quota="3 0",
    )
    (record,) = extract_facilities(
        parse_pages(table(SCHEMAS["directory_pages"], [make_page_row(1, html)]))
    ).collect()
    assert (record.name, record.tel, record.quota, record.postal_code) == (
        " A&B<i>𥕢'&lt;\n",
        None,
        None,
        None,
    )


def test_character_references_are_decoded_independently(table):
    texts = [
        "&lbrack;300&rbrack;&NotEqualTilde;",
        "A&amp;B&#x110000;",
        "&#0065&#x96;&#0;&#xD800;&#xFEFF;",
    ]
    texts += ["&#99999999999;", "&zzz; & &; &#; &#x;", "&#38;amp;"]
    html = "".join(
        make_facility_html(index, address=text) for index, text in enumerate(texts)
    )
    records = extract_facilities(
        parse_pages(table(SCHEMAS["directory_pages"], [make_page_row(1, html)]))
    ).collect()
    assert [record.address for record in records] == list(
        map(unescape, texts)
    ) and records[0].postal_code == 300


def test_markup_inside_attribute_values_is_ignored(table):
    pages = [
        make_page_row(
            1,
            f"""<input value='<span id="GridView1_lblTel_9">x</span>'>{make_facility_html(0)}""",
        ),
        make_page_row(
            2,
            f"""<div title="<span id='GridView1_lblSchName_9'>">{make_facility_html(0)}</div>""",
        ),
        make_page_row(
            3,
            f"""<p class=it's title="<!--">{make_facility_html(0, name='na<b title="</span>">me</b>')}""",
        ),
    ]
    facilities_df = extract_facilities(
        parse_pages(table(SCHEMAS["directory_pages"], pages))
    )
    assert to_sorted_tuples(facilities_df.select("page_id", "name", "tel")) == [
        (page_id, "name", "tel") for page_id in (1, 2, 3)
    ]


def test_fields_are_matched_only_by_element_id(table):
    false_matches = """<script>s = '<span id="GridView1_lblTel_9">x</span>'</script><!-- <a id="GridView1_hlUrl_9">x</a> -->
        <span data-id="GridView1_lblTel_9" title=" id='GridView1_lblTel_9'">x</span><label for="GridView1_lblTel_0">
        <span id="gridview1_lblTel_9">x</span><span id="GridView1_lblCityZone_0">x</span>"""
    large_input_tag = f'<input value="{"x" * 200_000}">'
    nested_fields = f"""<span id="row"><A title="a>b" ID = 'Main_GridView1_lblTel_0'>123</A >{make_facility_html(0, tel=None)}</span>"""
    facilities_df = extract_facilities(
        parse_pages(
            table(
                SCHEMAS["directory_pages"],
                [make_page_row(1, false_matches + large_input_tag + nested_fields)],
            )
        )
    )
    assert to_sorted_tuples(
        facilities_df.select("position", "name", "county", "tel")
    ) == [(0, "name", "county", "123")]


def test_unusable_pages_are_reported_and_yield_no_records(table):
    pages = [
        make_page_row(1, make_facility_html(0) + make_facility_html(1, address=None)),
        make_page_row(2, None),
        make_page_row(3, "<p>busy"),
        make_page_row(4, make_facility_html(0)),
    ]
    parsed_df = parse_pages(table(SCHEMAS["directory_pages"], pages))
    assert to_sorted_tuples(extract_facilities(parsed_df).select("page_id")) == [(4,)]
    expected = [(1, "uneven", 1, 2), (2, "no_html", 0, 0), (3, "no_records", 0, 0)]
    assert to_sorted_tuples(find_unusable_pages(parsed_df).drop("url")) == expected


def test_postal_code_join_fans_out_on_duplicate_keys_and_never_matches_null(table):
    postal_df = table(
        "town string, zipcode bigint", [("東", 300), ("北", 300), ("無", None)]
    )
    joined_df = attach_towns(
        table("name string, postal_code bigint", [("a", 300), ("b", None)]), postal_df
    )
    assert to_sorted_tuples(joined_df) == [
        ("a", 300, "北"),
        ("a", 300, "東"),
        ("b", None, None),
    ]
