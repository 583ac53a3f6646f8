"""Display formats for measures and columns.

Numbers are formatted from an exact decimal total and a divisor, never from a rounded mean, so
exact ties always round away from zero.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, floor, format_number, lit, replace, when

from billfold.functions.money import floor_divide


@dataclass(frozen=True)
class NumberFormat:
    """Number formatter that preserves nulls and omits the sign of values that round to zero."""

    decimals: int
    prefix: str = ""
    suffix: str = ""
    multiplier: int = 1
    group_thousands: bool = False

    def __call__(self, total: Column, count: Column | None = None) -> Column:
        """Format the decimal ``total``, or ``total / count`` for a positive integer ``count``."""
        count = lit(1) if count is None else count
        doubled_scale = lit(2 * self.multiplier * 10**self.decimals).cast(
            "decimal(5,0)"
        )
        rounded_units = floor_divide(
            floor(F.abs(total) * doubled_scale) + count, count * 2
        )
        digits = format_number(rounded_units / 10**self.decimals, self.decimals)
        if not self.group_thousands:
            digits = replace(digits, lit(","))
        sign = when((total < 0) & (rounded_units > 0), "-").otherwise("")
        return concat(sign, lit(self.prefix), digits, lit(self.suffix))


DOLLARS = NumberFormat(decimals=2, prefix="$", group_thousands=True)
PERCENT = NumberFormat(decimals=1, suffix="%", multiplier=100)
PRECISE_PERCENT = NumberFormat(decimals=2, suffix="%", multiplier=100)

# Decimal type for ratios and confidence sums, with headroom for scaling during formatting.
EXACT_RATIO = "decimal(32,18)"


def iso_date(day: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return day.cast("string")


def in_millions(amount: Column) -> Column:
    """Convert an amount to millions, the display unit of the vendor chart."""
    return amount.cast("double") / 1_000_000
