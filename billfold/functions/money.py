"""Exact money arithmetic.

Input amounts are doubles. Each is converted using its shortest decimal representation (``1.005``,
not the binary fraction just below it) and rounded half away from zero. Sums use decimals, so they
never depend on how rows are partitioned.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    pmod,
    rint,
    rtrim,
    split,
    try_multiply,
    try_subtract,
    when,
)

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
WIDE_MONEY = "decimal(36,2)"

# Below this limit, an amount in cents has at most 15 digits, which a double represents exactly.
_EXACT_CENTS_LIMIT = 1e13


@cache
def to_money(column: str) -> Column:
    """Convert a double column to ``MONEY``, returning null for NaN or on overflow.

    Spark casts a double to a decimal via a string. Nearly every amount is already a whole
    number of cents, and converting those arithmetically takes about half the time.
    """
    amount = col(column)
    cents = rint(amount * 100)
    is_whole_cents = (cents / 100 == amount) & (F.abs(amount) < _EXACT_CENTS_LIMIT)
    fast_result = from_cents(cents.try_cast("long").try_cast("decimal(15,0)"))
    return when(is_whole_cents, fast_result).otherwise(amount.try_cast(MONEY))


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to whole cents."""
    return (amount * 100).cast("decimal(30,0)")


def from_cents(cents: Column) -> Column:
    """Convert a decimal column of whole cents to an amount."""
    return cents * expr("0.01")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_SUM)


def percent_of(amount: Column, percent: Column) -> Column:
    """Compute an integer percentage of a decimal amount, rounded to cents."""
    return F.round(amount * percent / 100, 2).try_cast(MONEY_SUM)


def extended_price(quantity: Column, unit_price: Column) -> Column:
    """Multiply an integer quantity by a double price, rounding once to cents; null on overflow."""
    fast_result = F.round(quantity * _to_scale_18_decimal(unit_price, 27), 2)
    return coalesce(fast_result.cast(WIDE_MONEY), _exact_product(quantity, unit_price))


def apply_rate(amount: Column, rate: Column) -> Column:
    """Multiply a decimal amount by a double rate such as 0.0825, rounding once to cents.

    The result is null if the operands have more than 38 significant digits combined.
    """
    fast_result = F.round(amount.try_cast(MONEY) * _to_scale_18_decimal(rate, 19), 2)
    return coalesce(fast_result.cast(WIDE_MONEY), _exact_product(amount, rate))


def _to_scale_18_decimal(value: Column, precision: int) -> Column:
    """Cast a double to a decimal, returning null if its 17 significant digits might not fit."""
    fits_scale = (value == 0) | (F.abs(value) >= 0.01)
    return when(fits_scale, value.try_cast(f"decimal({precision},18)"))


def _exact_product(left: Column, right: Column) -> Column:
    """Multiply two numbers of any magnitude using their decimal significands and exponents."""

    def decompose(number: Column) -> tuple[Column, Column]:
        parts = split(number.cast("string"), "[.E]")
        fraction = rtrim(coalesce(get(parts, 1), lit("")), lit("0"))
        exponent = coalesce(get(parts, 2).cast("int"), lit(0)) - length(fraction)
        return concat(parts[0], fraction).try_cast("decimal(38,0)"), exponent

    significands, exponents = zip(*map(decompose, (left, right)), strict=True)
    product_str = concat(
        try_multiply(*significands), lit("E"), exponents[0] + exponents[1]
    )
    return product_str.try_cast(WIDE_MONEY)


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Floor-divide an integer by a positive integer exactly, even beyond the 64-bit range.

    Decimal division is slow, so it is only a fallback for values that overflow 64-bit integers.
    """
    bigint_dividend = dividend.try_cast("bigint")
    bigint_divisor = divisor.try_cast("bigint")
    multiple = try_subtract(bigint_dividend, pmod(bigint_dividend, bigint_divisor))
    bigint_quotient = call_function("div", multiple, bigint_divisor)

    decimal_dividend = dividend.cast("decimal(38,0)")
    decimal_quotient = (decimal_dividend - pmod(decimal_dividend, divisor)) / divisor
    return coalesce(
        bigint_quotient.cast("decimal(32,0)"), decimal_quotient.cast("decimal(32,0)")
    )
