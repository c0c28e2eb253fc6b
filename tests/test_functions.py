"""Test the SQL expression builders on hand-picked values."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from hearthstat.functions import codes, numbers, text
from hearthstat.functions.syntax import case_when, literal

TEXT_CASES = {
    "white space": (
        text.strip_whitespace("x"),
        {"台　北  市\n": "台北市", "": "", None: None},
    ),
    "second token": (
        text.get_token("x"),
        {" 新北市 New": "新北市", "本島  Main land": "Main", "新北市": None},
    ),
    "whole name": (
        text.correct_misspelled_name("x", {"桃園縣": "桃園市"}),
        {"桃園縣": "桃園市", "桃園縣北": "桃園縣北", None: None},
    ),
    "characters": (
        text.normalize_variant_characters("x", {"台": "臺"}),
        {"台北台": "臺北臺"},
    ),
    "recode": (
        text.recode("x", {"L": 1, "N": 0}),
        {"L": 1, "N": 0, "n": None, "L ": None, None: None},
    ),
    "number": (
        numbers.to_number("x"),
        {"-1.50": -1.5, "007": 7.0}
        | dict.fromkeys(["-", "…", "", "1e3", "NaN", " 1", "1\n", "1.", "１", "1,000"]),
    ),
    "digits": (
        numbers.digits_to_bigint("x"),
        {"030": 30, "-3": None, "3.0": None, "9" * 30: None},
    ),
    "whole": (
        numbers.to_exact_bigint("double(x)"),
        {"12.0": 12, "12.5": None, "-3": -3, "1e30": None},
    ),
    "year": (codes.parse_year("x", "Y"), {"108Y": 108, "108": 108}),
    "report year": (codes.parse_year("x", "年"), {"99年": 99, "說明": None}),
    "leading year": (
        codes.parse_year_prefix("x"),
        {"1080315": 108, "990512": 990, "10": None, "不詳": None, "-10": None},
    ),
    "season": (codes.split_period("x")["season"], {"099Q4": 4, "099": None}),
    "town": (
        codes.pad_town_code("x"),
        {"9007010": "09007010", "63000010": "63000010", "123456": "123456"},
    ),
    "resident": (
        codes.pad_resident_village_code("x"),
        {
            "9007010001": "09007010001",
            "63000010001": "63000010001",
            "12": "012",
            None: None,
        },
    ),
    "village": (codes.normalize_village_code("x"), {"09007010-001": "09007010001"}),
    "postal": (
        codes.extract_bracketed_code("x"),
        {"[a][ 1][0300]路[4]": 300, "300路": None, None: None},
    ),
    "cases": (
        case_when([("x = 'a'", "1"), ("x = 'b'", "2")]),
        {"a": 1, "b": 2, "c": 2},
    ),
}

NUMBER_CASES = {
    "flag": (numbers.flag_above("x", 0.5), {0.5: 0, 0.51: 1, None: 0}),
    "sigmoid": (numbers.sigmoid("x"), {0.0: 0.5, 1000.0: 1.0, -1000.0: 0.0}),
    "bins": (
        numbers.equal_width_bin("x", "0", "20", 10),
        {0.0: 0, 2.0: 1, 20.0: 9, -0.1: None, 20.1: None},
    ),
    "no width": (numbers.equal_width_bin("x", "3", "3", 10), {3.0: 0}),
    "bands": (
        numbers.select_band_value("x", ["1", "2"], first=15, width=5),
        {14.0: None, 19.0: 1, 20.0: 2, 25.0: None},
    ),
}


@pytest.mark.parametrize("case", [*TEXT_CASES, *NUMBER_CASES])
def test_expression_returns_expected_values(table, case):
    expression, expected = (TEXT_CASES | NUMBER_CASES)[case]
    df = table(
        "x string" if case in TEXT_CASES else "x double",
        [(value,) for value in expected],
    )
    assert dict(df.selectExpr("x", expression).collect()) == expected


def test_literals_round_trip_exactly(spark):
    values = ["it's \\ 臺\n", 0.1 + 0.2, -5e-324, 2**40]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_age_ignores_month_and_day(spark):
    age_exprs = [
        codes.calendar_age("108", f"DATE '{day}'")
        for day in ("2001-12-31", "1979-01-01", "1978-12-31")
    ]
    assert tuple(spark.range(1).selectExpr(*age_exprs).first()) == (18, 40, 41)


def test_ratio_rounds_exact_ties_away_from_zero(table):
    rng = np.random.default_rng(1)
    pairs = [
        (int(n), int(d))
        for n, d in rng.integers([-(10**6), 1], [10**6, 10**8], (500, 2))
    ]
    pairs += [(n, 20_000_000) for n in range(-999, 1000, 2)]
    df = table("n bigint, d bigint", [*pairs, (1, 0), (None, 1)])
    expected = [
        float((Decimal(1000 * n) / d).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for n, d in pairs
    ]
    rates_df = df.selectExpr(numbers.rounded_ratio("n", "d", 4, per=1000))
    assert [row[0] for row in rates_df.collect()] == [*expected, None, None]


def test_missing_display_label_raises_error(table):
    with pytest.raises(Exception, match="no display label for feature height"):
        table("x string", [("age",), ("height",)]).selectExpr(
            text.display_label("x", {"age": "年紀"})
        ).collect()
