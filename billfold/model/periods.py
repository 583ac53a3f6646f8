"""Month-to-date and prior-month comparisons for any set of calendar days.

Invoices are first aggregated to daily spend. A period's comparison days depend only on the
calendar, so they are computed separately and equi-joined on the date, avoiding a range join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, dayofmonth, last_day

from billfold.model.measures import SPEND_MOM_CHANGE, TOTAL_SPEND
from billfold.operators.joins import lookup_join


def daily_spend(invoices: DataFrame, keys: Sequence[Column | str] = ()) -> DataFrame:
    """Aggregate ``day_spend`` by ``keys`` and ``date_key``, dropping null dates and null totals."""
    daily_df = invoices.groupBy(*keys, "date_key").agg(
        TOTAL_SPEND.named("day_spend").over_rows()
    )
    return daily_df.dropna(subset=["date_key", "day_spend"])


def get_comparison_days(
    period_days: DataFrame, period_keys: Sequence[str]
) -> DataFrame:
    """Return each period's current and previous comparison days, flagged by ``is_current``.

    ``period_days`` has one row per period and ``date_key``. The current days run from the first of
    the month to the period's last day. The previous days are the period shifted back one month: a
    full month maps to the full prior month, and any other day maps to the same day of the prior
    month, clamped to that month's last day.
    """
    current_df = (
        period_days.groupBy(*period_keys)
        .agg(F.max("date_key").alias("last_day"))
        .selectExpr(
            *period_keys,
            "true AS is_current",
            "trunc(last_day, 'month') AS month",
            "sequence(1, day(last_day)) AS days",
        )
    )
    previous_df = (
        period_days.groupBy(*period_keys, last_day("date_key").alias("month_end"))
        .agg(collect_set(dayofmonth("date_key")).alias("held"))
        .selectExpr("*", "trunc(month_end, 'month') - 1 AS previous_end")
        .selectExpr(
            *period_keys,
            "false AS is_current",
            "trunc(previous_end, 'month') AS month",
            """IF(
                size(held) = day(month_end),
                sequence(1, day(previous_end)),
                array_distinct(transform(held, number -> least(number, day(previous_end))))
            ) AS days""",
        )
    )
    days_df = current_df.unionByName(previous_df).selectExpr(
        "*", "explode(days) AS day_number"
    )
    return days_df.selectExpr(
        *period_keys, "is_current", "month + (day_number - 1) AS date_key"
    )


def compare_periods(
    period_days: DataFrame,
    period_keys: Sequence[str],
    daily_df: DataFrame,
    keep_empty: bool = False,
) -> DataFrame:
    """Aggregate current and previous spend by period and by the grouping keys of ``daily_spend``.

    With ``keep_empty``, a period with neither current nor previous spend gets a row of nulls. This
    option is intended for daily spend without grouping keys.
    """
    keys = [name for name in daily_df.columns if name not in ("date_key", "day_spend")]
    days_df = get_comparison_days(period_days, period_keys)
    joined_df = lookup_join(
        days_df, daily_df, "date_key", "left" if keep_empty else "inner"
    )
    return joined_df.groupBy(*period_keys, *keys).agg(
        *(agg.over_rows() for agg in SPEND_MOM_CHANGE.tallies)
    )
