"""Date parsing and calendar attributes, independent of time zone and locale."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    dayofmonth,
    elt,
    floor,
    lit,
    month,
    monthname,
    quarter,
    trunc,
    unix_seconds,
    weekday,
    weekofyear,
    when,
    year,
)

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_SECONDS_PER_DAY = 86_400
_STARTS_WITH_YEAR = r"^[\x00-\x20]*(?!0000)[0-9]{4}(?![0-9])"


@cache
def parse_date(column: str) -> Column:
    """Parse ``yyyy-M-d``, ``yyyy-M`` or ``yyyy``, ignoring any time after the day; null if invalid.

    Only years 0001 to 9999 are accepted. This caps the calendar at 3.7 million days, a bound that
    jobs rely on when they hold one row per day in a window or an array.
    """
    text = col(column)
    return when(text.rlike(_STARTS_WITH_YEAR), text.try_cast("date"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def _name_at(names: Sequence[str], position: Column) -> Column:
    return elt(position, *map(lit, names))


_CALENDAR_EXPRESSIONS: dict[str, Callable[[str], Column]] = {
    "year": year,
    "quarter": quarter,
    "month_number": month,
    "month_name": lambda day: _name_at(MONTH_NAMES, month(day)),
    "week_of_year": weekofyear,
    "day_of_month": dayofmonth,
    "day_name": lambda day: _name_at(DAY_NAMES, weekday(day) + 1),
    "quarter_label": lambda day: concat(lit("Q"), quarter(day), lit(" "), year(day)),
    "month_label": lambda day: concat(monthname(day), lit(" "), year(day)),
}
CALENDAR_ATTRIBUTES = tuple(_CALENDAR_EXPRESSIONS)


@cache
def calendar_attribute(attribute: str, day: str = "date_key") -> Column:
    """Derive one of ``CALENDAR_ATTRIBUTES`` from a date column.

    The week is the ISO week while the year is the calendar year, so 2025-12-30 maps to week 1 of
    year 2025.
    """
    return _CALENDAR_EXPRESSIONS[attribute](day).alias(attribute)
