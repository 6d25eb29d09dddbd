"""Tests for column expressions against pure Python reference results."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from salesmart.functions.dates import calendar_attributes, iso_day, slash_date
from salesmart.functions.money import round_to_cents, growth_pct, percent, ratio
from salesmart.functions.text import parse_number, zero_pad
from salesmart.schema import INT, SOURCE_AMOUNT
from salesmart.session import settings
from tests.support import table, texts


def evaluate_expression(spark, column_fn, values):
    df = table(spark, "value string", [(value,) for value in values])
    return dict(
        zip(
            values,
            (result for (result,) in texts(df.select(column_fn(F.col("value"))))),
        )
    )


def rounded(value, places):
    unscaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(unscaled if value > 0 else -unscaled, 10**places)


def test_ratio_matches_rounded_exact_fraction(spark):
    rng = random.Random(1)

    def generate_amount():
        digits = rng.randrange(1, 22)
        return Decimal(rng.choice([-1, 1]) * rng.randrange(1, 10**digits)) / 10000

    pairs = [(generate_amount(), generate_amount()) for _ in range(2000)]
    pairs += [(Decimal(numerator), Decimal(200)) for numerator in range(-9, 10)]
    df = table(spark, "a decimal(38,4), b decimal(38,4)", pairs)
    results = df.select("*", ratio(df.a, df.b), percent(df.a, df.b, places=1)).collect()
    for a, b, quotient, percentage in results:
        assert quotient == rounded(Fraction(a) / Fraction(b), 2)
        assert percentage == rounded(100 * Fraction(a) / Fraction(b), 1)


def test_ratio_rounds_only_once(spark):
    df = table(spark, "revenue decimal(38,2), lines long", [("100.00", 20_001)])
    assert texts(df.select(ratio(df.revenue, df.lines))) == [("0.00",)]


def test_growth_pct_is_null_for_zero_or_null_base(spark):
    df = table(spark, "now int, base int", [(5, 0), (5, None), (5, -10), (3, 2)])
    growth_df = df.select(growth_pct(df.now, df.base))
    assert texts(growth_df) == [(None,), (None,), ("-150.00",), ("50.00",)]


def test_half_cents_round_away_from_zero(spark):
    expected = {"1.005": "1.01", "-1.005": "-1.01", "1.0049": "1.00"}
    assert (
        evaluate_expression(
            spark, lambda col: round_to_cents(col.cast(SOURCE_AMOUNT)), expected
        )
        == expected
    )


def test_zero_pad_does_not_truncate(spark):
    expected = {"1970": "01970", "123456": "123456", "😀": "0000😀", None: None}
    assert (
        evaluate_expression(spark, lambda col: zero_pad(col, 5), expected) == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_accept_only_expected_formats(spark, ansi):
    slash_date_cases = {
        "1/3/2014": "2014-01-03",
        "02/29/2016": "2016-02-29",
    } | dict.fromkeys(
        ["2/29/2015", "1/3/14", "1/3/2014\n", " 1/3/2014", "2014-01-03", "1/1/0000", ""]
    )
    iso_date_cases = {
        "2014-01-03": "2014-01-03",
        "2014-01-03T23:59:59": "2014-01-03",
    } | dict.fromkeys(
        ["2014-01-03 24:00:00", "2014-1-3", "2014-02-30", "2014-01-03 10:00", "2014"]
    )
    amount_cases = {"-0.00005": "-0.0001", "007": "7.0000"} | dict.fromkeys(
        ["1e3", "+1", ".5", "1,200", "NaN", " 1", "99999999999999.99995"]
    )
    integer_cases = {"-007": -7, "2147483648": None, "1.0": None}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate_expression(spark, slash_date, slash_date_cases) == slash_date_cases
        )
        assert evaluate_expression(spark, iso_day, iso_date_cases) == iso_date_cases
        assert (
            evaluate_expression(
                spark, lambda col: parse_number(col, SOURCE_AMOUNT), amount_cases
            )
            == amount_cases
        )
        assert (
            evaluate_expression(
                spark, lambda col: parse_number(col, INT), integer_cases
            )
            == integer_cases
        )


def test_calendar_attributes_handle_date_skipped_by_time_zone(spark):
    days_df = table(
        spark, "day date", [(date(2011, 1, 1) + timedelta(n),) for n in range(400)]
    )
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        rows = days_df.select(
            "day", *calendar_attributes(days_df.day).values()
        ).collect()
    for day, *attributes in rows:
        quarter = (day.month + 2) // 3
        is_weekend = day.weekday() >= 5
        expected = [
            day.year,
            quarter,
            day.month,
            f"{day:%B}",
            day.day,
            f"{day:%A}",
            is_weekend,
        ]
        assert attributes == expected
