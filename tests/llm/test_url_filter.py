"""Test URL filtering against hand-written cases and brute-force rule matching. All URLs are synthetic."""

import random
from collections import Counter

import duckdb
import pytest
from pyspark.errors import PySparkException

from hearthstat.llm.definitions import URL_VERDICTS_SQL
from hearthstat.llm.queries import URL_RULES, url_verdicts
from hearthstat.llm.url_filter import filter_urls
from tests.llm.corpus import to_multiset, collect_checking_passthrough
from tests.support import assert_same_rows, get_physical_plan

RULES_SCHEMA = "host string, path string, verdict string"
RESULT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def test_url_parsing_and_rule_precedence(with_clashes, table):
    long_path = "/es/" + "x/" * 50_000
    expected = [
        (
            "https://WWW.Example.ORG/es/a?q=/x#y",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        (
            "a://com/de/://example.org/es/",
            "com",
            "/de/://example.org/es/",
            "com/de/",
            "block",
        ),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.org/es/")],
    ]
    pages_df = with_clashes(
        "url string, verdict string", [(row[0], "old") for row in expected]
    )
    assert to_multiset(
        collect_checking_passthrough(
            filter_urls(pages_df, table(RULES_SCHEMA, URL_RULES))
        ),
        *RESULT_COLUMNS,
    ) == Counter(expected)


def test_hash_prefix_collisions_are_resolved_by_full_digest(table, either_join):
    rng = random.Random(3)

    def make_url_parts():
        return ".".join(rng.choices("abc", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=4)
        )

    rule_urls = [make_url_parts() for _ in range(120)]
    page_urls = [make_url_parts() for _ in range(300)]
    rules = [
        (host, path[: rng.randint(2, 5)], rng.choice(["allow", "block"]))
        for host, path in rule_urls
    ]
    expected = Counter()
    for host, path in page_urls + page_urls[:1] * 100:
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}")]
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in host_rules
            if path.startswith(p)
        ]
        expected[
            f"x://{host}{path}",
            host,
            path,
            *max(matching_rules, default=(0, 0, None, "block"))[2:],
        ] += 1
    pages_df = table(
        "url string", [row[:1] for row in expected.elements()]
    ).repartition(4)
    assert (
        to_multiset(
            filter_urls(
                pages_df, table(RULES_SCHEMA, rules), default="block", prefix_bytes=1
            ).collect(),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_edge_case_rules_and_empty_tables(table):
    pages_df = table("url string", [("http://a.b",)])
    assert (
        filter_urls(
            pages_df, table(RULES_SCHEMA, [("B", None, "block"), (None, "", "allow")])
        )
        .first()
        .rule
        == "b"
    )
    assert filter_urls(pages_df, table(RULES_SCHEMA, [])).first().verdict == "allow"
    assert (
        filter_urls(pages_df.limit(0), table(RULES_SCHEMA, URL_RULES)).collect() == []
    )
    with pytest.raises(PySparkException, match="allow or block"):
        filter_urls(pages_df, table(RULES_SCHEMA, [("b", "", "maybe")]))


def test_sample_pages(spark, data_dir):
    result_df = url_verdicts(spark, data_dir)
    pages = duckdb.read_parquet(f"{data_dir}/pages.parquet")
    assert_same_rows(result_df, pages.query("pages", URL_VERDICTS_SQL).to_arrow_table())
    assert "Python" not in get_physical_plan(
        result_df
    ) and "html" not in get_physical_plan(result_df)
