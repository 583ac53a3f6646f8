"""Report queries, computed directly from the extracted tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from billfold import statuses
from billfold.model import Excluding
from billfold.plans.star import LiveStarSchema
from billfold.reports import calendar, estimates, goods, summary, vendors
from billfold.sources.tables import read_headers, read_lines


def refresh_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the values of all seven summary page visuals from one consistent snapshot."""
    return summary.summary_page(LiveStarSchema(spark, data_dir))


def spend_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per vendor name, also in millions, for the summary bar chart."""
    return summary.vendor_chart(LiveStarSchema(spark, data_dir))


def invoices_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice count and share per customer name, for the summary donut chart."""
    return summary.customer_chart(LiveStarSchema(spark, data_dir))


def extraction_quality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice count, spend and mean confidence per extraction status, with a total row."""
    return summary.quality_table(LiveStarSchema(spark, data_dir))


def cross_filter_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the four cards per vendor, customer and status to cross-filter without rescans."""
    return summary.cards_for_every_pick(LiveStarSchema(spark, data_dir))


def cross_filter_by_vendor(
    spark: SparkSession, data_dir: str, vendor: str | None = None
) -> DataFrame:
    """Cross-filter the other visuals by a vendor, by default the one with the most invoices."""
    return summary.vendor_portion(LiveStarSchema(spark, data_dir), vendor)


def formatted_vendor_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each vendor's spend, tax, issue rate and confidence for display in a scorecard."""
    return vendors.scorecard(LiveStarSchema(spark, data_dir))


def top_vendors_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top three vendors and their shares, to show vendor dependency."""
    return vendors.top_vendors_per_customer(LiveStarSchema(spark, data_dir))


def vendor_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by spend and compute their cumulative share."""
    return vendors.spend_concentration(LiveStarSchema(spark, data_dir))


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute subtotals by calendar level, vendor and currency to drill down without rescans."""
    return calendar.spend_cube(LiveStarSchema(spark, data_dir))


def spend_by_sorted_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by month name and label, numbered in month order rather than alphabetically."""
    return calendar.spend_by_sorted_months(LiveStarSchema(spark, data_dir))


def spend_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice count and spend for every calendar week."""
    return calendar.spend_by_week(LiveStarSchema(spark, data_dir))


def spend_mtd_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-to-date spend per currency and day."""
    return calendar.month_to_date(LiveStarSchema(spark, data_dir))


def spend_mom_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month spend change, comparing partial months on matching days only."""
    return calendar.change_by_month(LiveStarSchema(spark, data_dir))


def spend_mom_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's month-to-date spend with the single-day spend one month earlier."""
    return calendar.change_by_day(LiveStarSchema(spark, data_dir))


def spend_mom_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month spend change by quarter, year, weekday and overall."""
    return calendar.change_by_period(LiveStarSchema(spark, data_dir))


def spend_mom_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month change per vendor, including the month after its spend stops."""
    return calendar.change_by_vendor(LiveStarSchema(spark, data_dir))


def line_measures_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line and mismatch counts, spend and mean price per description, plus total spend."""
    return goods.measures_by_description(LiveStarSchema(spark, data_dir))


def filtered_line_spend(
    spark: SparkSession, data_dir: str, quarter: str = "Q2 2025", currency: str = "USD"
) -> DataFrame:
    """Return line spend by description for one quarter and currency.

    Only clean invoices with a non-null vendor are included.
    """
    filters = {
        "Date.quarter_label": quarter,
        "Vendors.vendor_name": Excluding(None),
        "Invoices.currency": currency,
        "Invoices.data_quality_status": statuses.CLEAN,
    }
    return goods.spend_by_description(LiveStarSchema(spark, data_dir), filters)


def allocate_tax_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each invoice's tax to its latest lines, so tax can be reported by item."""
    return goods.allocate_tax(
        read_headers(spark, data_dir), read_lines(spark, data_dir)
    )


def descriptions_billed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return description pairs that co-occur on at least three invoices."""
    return goods.billed_together(read_lines(spark, data_dir))


def approx_active_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vendors, customers and vendor-customer pairs per month, year and overall."""
    return estimates.approx_active_party_counts(read_headers(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of invoice totals per currency and year."""
    return estimates.amount_quantiles(LiveStarSchema(spark, data_dir))


def approx_frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent descriptions with their estimated line counts."""
    return estimates.frequent_descriptions(read_lines(spark, data_dir))
