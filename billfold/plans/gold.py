"""The gold layer: a date dimension and two fact tables. Party dimensions are reused from silver."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from billfold import statuses
from billfold.functions.dates import CALENDAR_ATTRIBUTES, calendar_attribute
from billfold.plans import silver

INVOICE_FACT_COLUMNS = (
    "invoice_number",
    "date_key",
    "vendor_id",
    "customer_id",
    "subtotal",
    "tax_amount",
    "total_amount",
    "currency",
    "extraction_confidence",
    "extraction_status",
    "is_total_missing",
    "is_extraction_failed",
    "data_quality_status",
)


def build_date_dimension(invoices: DataFrame) -> DataFrame:
    """Build one row per day from the first to the last ``invoice_date``, with calendar attributes."""
    date_range = invoices.selectExpr(
        "min(invoice_date) AS first_day", "max(invoice_date) AS last_day"
    )
    days = date_range.selectExpr(
        "explode(sequence(unix_date(first_day), unix_date(last_day))) AS day"
    )
    return days.selectExpr("date_from_unix_date(day) AS date_key").select(
        "date_key", *map(calendar_attribute, CALENDAR_ATTRIBUTES)
    )


def with_fact_columns(invoices: DataFrame) -> DataFrame:
    """Add ``date_key`` and ``data_quality_status`` to conformed headers."""
    quality_status = when(silver.has_issues(), statuses.HAS_ISSUES).otherwise(
        statuses.CLEAN
    )
    return invoices.withColumns(
        {"date_key": col("invoice_date"), "data_quality_status": quality_status}
    )


def build_invoice_fact(silver_invoices: DataFrame) -> DataFrame:
    """Build the invoice fact table with dimension keys and a data quality status."""
    return with_fact_columns(silver_invoices).selectExpr(*INVOICE_FACT_COLUMNS)


def build_line_fact(silver_line_items: DataFrame) -> DataFrame:
    """Build the line item fact table, which joins to the dimensions through the invoice number."""
    return silver_line_items.drop("processed_at")
