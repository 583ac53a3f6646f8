"""Spend over time: monthly, weekly, month-to-date and month-over-month reports."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_diff,
    date_sub,
    expr,
    last_day,
    lead,
    least,
    row_number,
)

from billfold.functions.dates import month_start
from billfold.functions.money import MONEY_SUM
from billfold.model import periods
from billfold.model.measures import (
    AVG_INVOICE_AMOUNT,
    CURRENT_SPEND,
    INVOICE_COUNT,
    PREVIOUS_SPEND,
    SPEND_MOM_CHANGE,
    TOTAL_SPEND,
    TOTAL_TAX,
    Measure,
    get_required_aggregates,
)
from billfold.operators.joins import lookup_join
from billfold.plans.star import StarSchema

_VOLUME_MEASURES = (INVOICE_COUNT, TOTAL_SPEND)
_DATE_LEVELS = ("year", "quarter", "month_number")


def spend_cube(star: StarSchema) -> DataFrame:
    """Compute subtotals at every calendar level, with and without vendor and currency.

    The sixteen grouping sets are rolled up from the finest-grain aggregate, not from invoice rows.
    """
    measures = (INVOICE_COUNT, TOTAL_SPEND, TOTAL_TAX, AVG_INVOICE_AMOUNT)
    group_columns = ["vendor_name", "currency", *_DATE_LEVELS]
    grouping_sets = [
        [*vendor, *currency, *_DATE_LEVELS[:depth]]
        for vendor, currency in product(([], ["vendor_name"]), ([], ["currency"]))
        for depth in range(len(_DATE_LEVELS) + 1)
    ]
    base_aggregates = _aggregate_invoices(star, group_columns, measures)
    cube = base_aggregates.groupingSets(grouping_sets, *group_columns).agg(
        expr("grouping(vendor_name) = 0 AS by_vendor"),
        expr("grouping(currency) = 0 AS by_currency"),
        expr("""
            CASE WHEN grouping(month_number) = 0 THEN 'month'
                 WHEN grouping(quarter) = 0 THEN 'quarter'
                 WHEN grouping(year) = 0 THEN 'year'
                 ELSE 'all' END AS date_level
        """),
        *(measure.rolled_up() for measure in measures),
    )
    measure_columns = [measure.column for measure in measures]
    return cube.select(
        "by_vendor", "by_currency", "date_level", *group_columns, *measure_columns
    )


def spend_by_sorted_months(star: StarSchema) -> DataFrame:
    """Return invoice count and spend per month name and label, numbered in the model's sort order.

    Both columns sort by month number, so all Januaries come before any February. Each window
    partition holds at most one row per calendar month.
    """
    months = _aggregate_invoices(
        star, ["month_name", "month_label", "month_number", "year"], _VOLUME_MEASURES
    )
    labels = months.selectExpr(
        "*",
        "stack(2, 'month_name', month_name, 'month_label', month_label) AS (label_column, label)",
    )
    totals = labels.groupBy("label_column", "label", "month_number").agg(
        F.min("year").alias("year"),
        *(measure.rolled_up() for measure in _VOLUME_MEASURES),
    )
    sort_window = Window.partitionBy("label_column").orderBy("month_number", "year")
    position = row_number().over(sort_window).alias("sort_position")
    return totals.select(
        "label_column", "label", position, "invoice_count", "total_spend"
    )


def spend_by_week(star: StarSchema) -> DataFrame:
    """Return invoice count and spend per calendar year and ISO week, including empty weeks."""
    days = lookup_join(
        star.calendar,
        _aggregate_invoices(star, ["date_key"], _VOLUME_MEASURES),
        "date_key",
    )
    return days.groupBy("year", "week_of_year").agg(
        count("*").cast("int").alias("calendar_days"),
        count(INVOICE_COUNT.from_tallies()).cast("int").alias("active_days"),
        *(measure.rolled_up() for measure in _VOLUME_MEASURES),
    )


def month_to_date(star: StarSchema) -> DataFrame:
    """Return daily and month-to-date spend per currency.

    The running total is forward-filled from each day with spend until the next such day or the end
    of the month or calendar. This avoids a cross join between currencies and the calendar.
    """
    month_window = Window.partitionBy("currency", month_start("date_key")).orderBy(
        "date_key"
    )
    fill_end_date = least(
        date_sub(lead("date_key").over(month_window), 1),
        last_day("date_key"),
        star.calendar.agg(F.max("date_key")).scalar(),
    )
    active_days = periods.daily_spend(star.invoices(), ["currency"]).withColumns(
        {
            "mtd_spend": F.sum("day_spend").over(month_window).cast(MONEY_SUM),
            "quiet_days": date_diff(fill_end_date, "date_key"),
        }
    )
    return active_days.selectExpr(
        "*", "explode(sequence(0, quiet_days)) AS later"
    ).selectExpr(
        "currency",
        "date_key + later AS date_key",
        "IF(later = 0, day_spend, NULL) AS day_spend",
        "mtd_spend",
    )


def change_by_month(star: StarSchema) -> DataFrame:
    """Compute month-over-month spend change, comparing partial months on matching days only."""
    return _compute_spend_change(star, star.calendar, ["month_label"])


def change_by_day(star: StarSchema) -> DataFrame:
    """Compare each day's month-to-date spend with the single-day spend one month earlier."""
    days = star.calendar.selectExpr("date_key", "date_key AS period")
    return _compute_spend_change(star, days, ["period"]).withColumnRenamed(
        "period", "date_key"
    )


def change_by_period(star: StarSchema) -> DataFrame:
    """Compute month-over-month spend change by quarter, year, weekday and overall."""
    days = star.calendar.selectExpr(
        "date_key",
        """stack(
            4, 'quarter', quarter_label, 'year', string(year), 'weekday', day_name, 'all', 'all'
        ) AS (grain, period_label)""",
    )
    return _compute_spend_change(star, days, ["grain", "period_label"])


def change_by_vendor(star: StarSchema) -> DataFrame:
    """Compute month-over-month change per vendor, including the month after its spend stops."""
    months = star.calendar.withColumn("month_start", month_start("date_key"))
    return _compute_spend_change(star, months, ["month_start"], ["vendor_name"])


def _compute_spend_change(
    star: StarSchema,
    period_days: DataFrame,
    period_keys: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    daily_spend = periods.daily_spend(star.invoices(*keys), keys)
    comparison = periods.compare_periods(
        period_days, period_keys, daily_spend, keep_empty=not keys
    )
    measures = (CURRENT_SPEND, PREVIOUS_SPEND, SPEND_MOM_CHANGE.named("mom_change"))
    return comparison.select(
        *keys, *period_keys, *(measure.from_tallies() for measure in measures)
    )


def _aggregate_invoices(
    star: StarSchema, group_columns: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    grouped = star.invoices(*group_columns).groupBy(*group_columns)
    return grouped.agg(
        *(aggregate.over_rows() for aggregate in get_required_aggregates(measures))
    )
