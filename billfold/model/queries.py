"""Semantic model queries over a data directory."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from billfold.model import requests
from billfold.model.evaluation import get_detail_rows, measure_query
from billfold.model.measures import DEFAULT_SUMMARIES, MEASURES
from billfold.plans.star import LiveStarSchema
from billfold.sources.tables import read_table

INVOICE_EXPORT_COLUMNS = (
    "Invoices.invoice_number",
    "Invoices.date_key",
    "Date.year",
    "Date.quarter_label",
    "Date.month_label",
    "Vendors.vendor_name",
    "Vendors.vendor_address",
    "Customers.customer_name",
    "Customers.customer_address",
    "Invoices.subtotal",
    "Invoices.tax_amount",
    "Invoices.total_amount",
    "Invoices.currency",
    "Invoices.extraction_status",
    "Invoices.data_quality_status",
)
LINE_EXPORT_COLUMNS = (
    "Line_Items.invoice_number",
    "Line_Items.line_number",
    "Line_Items.description",
    "Line_Items.quantity",
    "Line_Items.unit_price",
    "Line_Items.line_total",
    "Date.date_key",
    "Vendors.vendor_name",
    "Customers.customer_name",
    "Invoices.currency",
)


def grouped_measure_query(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = tuple(MEASURES),
    group_by: Sequence[str] = ("Date.month_label", "Invoices.currency"),
    filters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run an ad hoc measure query. Defaults to all measures, grouped by month and currency."""
    return measure_query(LiveStarSchema(spark, data_dir), measures, group_by, filters)


def answer_measure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved measure request, returning its result or rejection."""
    requests_df = read_table(spark, data_dir, "measure_requests")
    return requests.evaluate_requests(LiveStarSchema(spark, data_dir), requests_df)


def model_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eleven measures without grouping or filters."""
    return measure_query(LiveStarSchema(spark, data_dir), list(MEASURES))


def model_invoice_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invoice fact row with its vendor, customer and calendar attributes."""
    return get_detail_rows(LiveStarSchema(spark, data_dir), INVOICE_EXPORT_COLUMNS)


def model_line_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all line items with invoice date, vendor, customer and currency where unambiguous."""
    return get_detail_rows(LiveStarSchema(spark, data_dir), LINE_EXPORT_COLUMNS)


def quality_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invoice count and total spend by data quality status."""
    return measure_query(
        LiveStarSchema(spark, data_dir),
        ["Invoice_Count", "Total_Spend"],
        ["Invoices.data_quality_status"],
    )


def issue_rate_by_vendor(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Compute each vendor's issue rate for a year: null without issues, 0 without invoices."""
    return measure_query(
        LiveStarSchema(spark, data_dir),
        ["Invoice_Count", "Invoices_with_Issues", "Issue_Rate"],
        ["Vendors.vendor_name"],
        {"Date.year": year},
    )


def issues_by_quality_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices by currency and quality status, with the currency's issue count per row."""
    return measure_query(
        LiveStarSchema(spark, data_dir),
        ["Invoice_Count", "Invoices_with_Issues", "Issue_Rate"],
        ["Invoices.currency", "Invoices.data_quality_status"],
    )


def failed_by_vendor_and_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices by vendor and extraction status, with the vendor's failure count per row."""
    return measure_query(
        LiveStarSchema(spark, data_dir),
        ["Invoice_Count", "Failed_Extractions"],
        ["Vendors.vendor_name", "Invoices.extraction_status"],
    )


def default_summaries_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default aggregations of both fact tables' numeric columns by currency."""
    return measure_query(
        LiveStarSchema(spark, data_dir), list(DEFAULT_SUMMARIES), ["Invoices.currency"]
    )


def line_spend_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line item count and spend by vendor, joining through invoices."""
    return measure_query(
        LiveStarSchema(spark, data_dir),
        ["Line_Item_Count", "Total_Line_Item_Spend"],
        ["Vendors.vendor_name"],
    )


def invoice_and_line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invoice and line item measures by customer and quarter."""
    return measure_query(
        LiveStarSchema(spark, data_dir),
        [
            "Invoice_Count",
            "Total_Spend",
            "Total_Tax",
            "Line_Item_Count",
            "Total_Line_Item_Spend",
        ],
        ["Customers.customer_name", "Date.quarter_label"],
    )
