"""Test column expressions against plain Python reference implementations."""

import math
import random
import re
import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from stayhouse.collection.offers import room_class
from stayhouse.functions import dates, numbers, text
from stayhouse.schema import MONEY
from tests.support.tables import make_df, collect_sorted_tuples


def _evaluate_expression(spark, expression, values, data_type="string"):
    df = make_df(spark, {"value": data_type}, [(value,) for value in values])
    return dict(df.select("value", expression("value")).collect())


def _round_half_away_from_zero(value, places):
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(units if value > 0 else -units).scaleb(-places)


@pytest.mark.parametrize("places", [0, 2])
def test_ratios_are_rounded_exactly(spark, places):
    rng = random.Random(places)
    pairs = [
        (rng.randrange(-(10**6), 10**6), rng.choice([-1, 0, 1, 200, 800, 7]))
        for _ in range(300)
    ]
    precision_edge_cases = [
        (10**12, 2 * 10**14 + 1),
        (-(10**14), 2 * 10**14 + 1),
        (10**15 - 1, 1),
    ]
    amounts = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in pairs + precision_edge_cases
    ]
    df = make_df(spark, {"top": MONEY, "bottom": MONEY}, amounts)
    for numerator, denominator, actual in df.select(
        "*", numbers.rounded_ratio("top", "bottom", places)
    ).collect():
        assert actual == (
            _round_half_away_from_zero(
                Fraction(numerator) / Fraction(denominator), places
            )
            if denominator > 0
            else None
        )


def test_means_round_half_away_from_zero(spark):
    amounts = [
        (1, "1"),
        (1, "2"),
        (2, "-1"),
        (2, "-2"),
        (3, "0.49"),
        (3, "0.50"),
        (3, None),
        (4, None),
    ]
    df = make_df(
        spark,
        {"id": "int", "price": MONEY},
        [(key, price and Decimal(price)) for key, price in amounts],
    )
    means_df = df.groupBy("id").agg(F.expr(numbers.rounded_mean_sql("price", 0)))
    assert collect_sorted_tuples(means_df) == [(1, 2), (2, -2), (3, 0), (4, None)]


@pytest.mark.parametrize(
    "expression, cases",
    [
        (
            text.name_key,
            {
                "\xa0 Sóng  LỤA\N{IDEOGRAPHIC SPACE}\n": "sóng  lụa",
                "\t": "",
                None: None,
            },
        ),
        (text.collapse_spaces, {" a\n\xa0b ": "a b", " \n": None}),
        (
            text.parse_flag,
            {
                " TRUE ": True,
                "1": True,
                "False": False,
                "0": False,
                "yes": None,
                "1\n": None,
            },
        ),
        (
            text.digits_only,
            {"VND 2.500.000": "2500000", "990 900": "990900", "٣ đ": None},
        ),
        (
            text.parse_rating,
            {"Score 8,5 of 10": "8.5", "10": None, "9 and 12.25": "12.25"},
        ),
        (
            room_class,
            {
                "Family Suite": "RT08",
                "ENSUITE": "RT08",
                "Loft": "RT01",
                " ": "RT01",
                "": None,
                None: None,
            },
        ),
        (
            lambda href: text.normalize_url(href, "https://a.example"),
            {"/b?c": "https://a.example/b", "b": "b", "?": None},
        ),
    ],
)
def test_text_cleaning(spark, expression, cases):
    assert _evaluate_expression(spark, expression, cases) == cases


def test_fold_name_matches_unicode_decomposition_for_every_character(spark):
    all_chars = "".join(
        chr(code)
        for code in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code))[0] != "C"
    )
    expected = re.sub(
        "[^a-z0-9]",
        "",
        unicodedata.normalize("NFD", all_chars.lower()).replace("đ", "d"),
    )
    assert (
        _evaluate_expression(spark, text.fold_name, [all_chars])[all_chars] == expected
    )


def test_row_digest_distinguishes_null_from_empty_and_includes_microseconds(spark):
    timestamps = [
        datetime(2026, 1, 1, microsecond=microsecond) for microsecond in (0, 1)
    ]
    values = [
        (left, right, timestamp)
        for left in (None, "", "a")
        for right in (None, "", "a")
        for timestamp in timestamps
    ]
    df = make_df(
        spark,
        {"one": "string", "other": "string", "moment": "timestamp_ntz"},
        values * 2,
    )
    assert df.select(text.row_digest(df.columns)).distinct().count() == len(values)


def test_period_start_ignores_dst_transition_in_session_time_zone(spark):
    cases = {
        datetime(2026, 9, 6, hour, 19, 59): datetime(2026, 9, 6, hour, 10)
        for hour in (0, 1, 23)
    }
    assert (
        _evaluate_expression(
            spark,
            lambda timestamp: dates.period_start(timestamp, 10),
            cases,
            "timestamp_ntz",
        )
        == cases
    )


def test_date_spine_includes_only_requested_months(spark):
    days = [
        day
        for (day,) in collect_sorted_tuples(
            dates.date_spine_for_months(spark, [(2028, 2), (2027, 11)], "day")
        )
    ]
    assert (len(days), days[0], days[30], days[-1]) == (
        59,
        date(2027, 11, 1),
        date(2028, 2, 1),
        date(2028, 2, 29),
    )
