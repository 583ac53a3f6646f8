"""Validate column expressions against Python's exact arithmetic and date functions."""

from datetime import date, timedelta
from decimal import Decimal
from math import inf, nan
from random import Random

import pytest
from pyspark.sql.functions import col, struct

from billfold.functions import dates, display, money, text
from tests.builders import parse_utc
from tests.comparison import round_to_cents, stored_amount


@pytest.fixture
def evaluate(spark):
    def evaluate(expression, schema: str, rows) -> list:
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        result_df = spark.createDataFrame(rows, schema).select(expression)
        return [value for (value,) in result_df.collect()]

    return evaluate


def test_to_money_rounds_decimal_representation_half_away_from_zero(evaluate):
    rng = Random(1)
    amounts = [1.005, -2.675, 0.125, 0.004, -0.0, 1e13, 9.99e15, 1e16, nan, inf, None]
    amounts += [
        round(rng.uniform(-1, 1) * 10**exponent, decimals)
        for exponent in range(18)
        for decimals in (0, 2, 3, 9)
        for _ in range(20)
    ]
    converted = evaluate(money.to_money("amount"), "amount double", amounts)
    assert converted == list(map(stored_amount, amounts))
    assert converted[:2] == [Decimal("1.01"), Decimal("-2.68")]


def test_price_and_rate_multiplication_is_exact(evaluate):
    price_cases = [
        (3, 0.335),
        (-3, 0.335),
        (7, 1e-7),
        (2**31 - 1, 123456789012.345),
        (0, 5.0),
    ]
    price_cases += [
        (3, 0.0016666666666666666),
        (-3, 0.0016666666666666668),
        (1, 1e20),
        (9, -1.25e23),
    ]
    price_cases += [
        (2_000_000_000, 2.5e-12),
        (2_000_000_000, 2.4999999999999995e-12),
        (5, 1e-300),
    ]
    product = money.extended_price(col("quantity"), col("price"))
    assert evaluate(product, "quantity int, price double", price_cases) == [
        round_to_cents(quantity * Decimal(repr(price)))
        for quantity, price in price_cases
    ]

    tax_cases = [
        (Decimal("50.00"), 0.0825),
        (Decimal("-0.50"), 0.07),
        (Decimal(10**20), 0.575),
    ]
    tax_cases += [
        (Decimal("3.00"), 0.0016666666666666666),
        (Decimal(10**20 + 1), 0.0049999),
    ]
    tax_cases += [(Decimal(7), 12.5)]
    tax = money.apply_rate(col("amount"), col("rate"))
    assert evaluate(tax, "amount decimal(36,2), rate double", tax_cases) == [
        round_to_cents(amount * Decimal(repr(rate))) for amount, rate in tax_cases
    ]


def test_floor_division_is_exact_across_int64_boundary(evaluate):
    magnitudes = [0, 1, 6, 7, 2**63 - 1, 2**63, 2**63 + 1, 10**30 + 1]
    pairs = [
        (sign * a, b) for a in magnitudes for sign in (1, -1) for b in magnitudes if b
    ]
    quotient = money.floor_divide(col("a"), col("b"))
    rows = [(Decimal(a), Decimal(b)) for a, b in pairs]
    quotients = evaluate(quotient, "a decimal(38,0), b decimal(31,0)", rows)
    assert quotients == [a // b for a, b in pairs]


def test_parse_date_accepts_only_year_first_formats(evaluate):
    expected = {
        "2025-03-04": date(2025, 3, 4),
        " 2025-3-4 ": date(2025, 3, 4),
        "2025-03-04T23:59": date(2025, 3, 4),
        "2025-03-04 noon": date(2025, 3, 4),
        "2025-3": date(2025, 3, 1),
        "2025": date(2025, 1, 1),
    }
    expected |= dict.fromkeys(
        ["2025-02-30", "04-03-2025", "20250304", "12025-01-01", "soon", ""]
    )
    assert evaluate(dates.parse_date("text"), "text string", expected) == list(
        expected.values()
    )


def test_calendar_attributes_follow_the_iso_calendar(evaluate):
    days = [date(2023, 12, 25) + timedelta(offset) for offset in range(750)]
    attributes = struct(*map(dates.calendar_attribute, dates.CALENDAR_ATTRIBUTES))
    for day, row in zip(days, evaluate(attributes, "date_key date", days)):
        assert (row.year, row.month_number, row.day_of_month) == (
            day.year,
            day.month,
            day.day,
        )
        assert row.week_of_year == day.isocalendar().week
        assert (row.month_name, row.day_name) == (f"{day:%B}", f"{day:%A}")
        assert row.quarter_label == f"Q{(day.month + 2) // 3} {day.year}"
        assert row.month_label == f"{day:%b %Y}"


def test_timestamp_to_date_conversion_uses_utc(evaluate):
    timestamps = [
        parse_utc("2024-12-31 23:59:59.999999"),
        parse_utc("2025-01-01"),
        parse_utc("1969-12-31 12:00"),
    ]
    utc_dates = evaluate(dates.utc_date("instant"), "instant timestamp", timestamps)
    assert utc_dates == [timestamp.date() for timestamp in timestamps]


def test_numeric_parsers_accept_only_plain_numeric_strings(evaluate):
    doubles = {"5.": 5.0, ".5": 0.5, "+1.5e2": 150.0, "-0": 0.0}
    doubles |= dict.fromkeys(
        ["9.00d", "NaN", "Infinity", "1_000", "0x10", " 5", "5\n", ".", ""]
    )
    assert evaluate(text.parse_double(col("t")), "t string", doubles) == list(
        doubles.values()
    )

    integers = {"+7": 7, "-007": -7, "7.0": None, "2147483648": None, "": None}
    assert evaluate(text.parse_int(col("t")), "t string", integers) == list(
        integers.values()
    )


def test_display_formats(evaluate):
    dollar_cases = {
        "1234.5": "$1,234.50",
        "0": "$0.00",
        "-12.295": "-$12.30",
        "-0.004": "$0.00",
    }
    formatted = evaluate(
        display.DOLLARS(col("v")),
        "v decimal(28,3)",
        [*map(Decimal, dollar_cases), None],
    )
    assert formatted == [*dollar_cases.values(), None]

    totals_and_counts = [(Decimal("2.85"), 4), (Decimal(1), 1), (Decimal(50), 3)]
    percent = display.PERCENT(col("total"), col("count"))
    formatted = evaluate(
        percent, "total decimal(20,2), count bigint", totals_and_counts
    )
    assert formatted == ["71.3%", "100.0%", "1666.7%"]
