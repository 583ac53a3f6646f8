"""Forecast daily spend as the product of a recent level, a weekday factor and a month-end factor.

Invoices are first aggregated to one row per calendar day, and the model is a few aggregates over
that series. Seasonal factors are mean daily shares of weekly spend and the level is a median across
weeks, which makes the forecast robust to a misread total or an empty holiday week.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, date_diff, expr, lit

from billfold.model.periods import daily_spend
from billfold.operators.joins import with_scalar_columns, lookup_join
from billfold.plans.star import StarSchema
from billfold.sources.scratch import checkpoint

_LEVEL_WEEKS = 8
_MONTH_END_DAYS = 2


def backtest(star: StarSchema, horizon: int = 28) -> DataFrame:
    """Hold out the calendar's last ``horizon`` days and forecast them from the earlier ones.

    Each holdout day has its actual spend, its forecast and a baseline: the mean spend over the
    ``horizon`` days before the holdout. The result is empty if the calendar is shorter than twice
    the horizon.
    """
    days = lookup_join(
        star.calendar.select("date_key"), daily_spend(star.invoices()), "date_key"
    )
    days = checkpoint(days.selectExpr("date_key", "coalesce(day_spend, 0) AS spend"))
    last_day, day_count = days.agg(F.max("date_key"), count("*")).first()

    age = date_diff(lit(last_day).cast("date"), "date_key") - horizon
    days = days.filter(lit(day_count >= 2 * horizon)).withColumn("age", age)
    history = days.filter("age >= 0")
    holdout = days.filter("age < 0")
    baseline = history.filter(f"age < {horizon}").selectExpr(
        f"double(sum(spend)) / {horizon} AS baseline_spend"
    )
    return with_scalar_columns(forecast(history, holdout), baseline).selectExpr(
        "date_key", "spend AS actual_spend", "baseline_spend", "forecast_spend"
    )


def forecast(history: DataFrame, target_days: DataFrame) -> DataFrame:
    """Add ``forecast_spend`` for each ``date_key`` in ``target_days``.

    ``history`` has one row per past ``date_key``, with its ``spend`` and its ``age`` in days, which
    is 0 for the latest.
    """
    week_window = Window.partitionBy("week")
    daily_shares = (
        _with_calendar_features(history)
        .selectExpr("*", "age div 7 AS week", "greatest(spend, 0) AS billed")
        .withColumns(
            {
                "week_days": count("*").over(week_window),
                "week_sum": F.sum("billed").over(week_window),
            }
        )
        .filter("week_days = 7 AND week_sum > 0")
        .selectExpr("*", "CAST(double(billed) / week_sum AS decimal(13,12)) AS share")
    )
    weekday_factors = (
        daily_shares.filter("NOT is_month_end")
        .groupBy("weekday")
        .agg(avg("share").alias("usual"))
    )
    daily_shares = daily_shares.join(weekday_factors, "weekday")
    # Add an average day's share to the numerator and denominator to shrink the factor towards 1
    # when there are few observations.
    month_end_factor = daily_shares.filter("is_month_end").selectExpr(
        "coalesce((sum(share) + 1 / 7) / (sum(usual) + 1 / 7), 1) AS peak"
    )
    expected_share = "CAST(usual * IF(is_month_end, peak, 1) AS decimal(20,12))"
    level = (
        with_scalar_columns(
            daily_shares.filter(f"week < {_LEVEL_WEEKS}"), month_end_factor
        )
        .groupBy("week")
        .agg(
            expr(
                f"try_divide(double(sum(billed)), sum({expected_share})) AS week_level"
            )
        )
        .selectExpr("median(week_level) AS level")
    )
    with_weekday = _with_calendar_features(target_days).join(
        weekday_factors, "weekday", "left"
    )
    return with_scalar_columns(
        with_scalar_columns(with_weekday, month_end_factor), level
    ).selectExpr(
        *target_days.columns, f"coalesce(level * {expected_share}, 0) AS forecast_spend"
    )


def _with_calendar_features(days: DataFrame) -> DataFrame:
    return days.selectExpr(
        "*",
        "weekday(date_key) AS weekday",
        f"date_diff(last_day(date_key), date_key) < {_MONTH_END_DAYS} AS is_month_end",
    )
