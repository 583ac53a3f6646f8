"""Vendor master data queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from billfold.plans.current import get_latest_headers
from billfold.sources.tables import read_headers, read_metadata
from billfold.vendors import history, identities


def vendor_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's addresses with their validity periods."""
    return history.build_address_history(read_headers(spark, data_dir))


def invoice_address_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per current invoice, with the vendor's address as of the invoice date."""
    headers = read_headers(spark, data_dir)
    invoices = get_latest_headers(
        headers, "invoice_date", "vendor_name", "currency", "total_amount"
    )
    return history.with_address_version(
        invoices, history.build_address_history(headers)
    )


def resolve_vendor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vendor name and address to its resolved identity."""
    return identities.resolve_identities(read_headers(spark, data_dir))


def spend_by_vendor_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by vendor identity and currency, across name and address variants."""
    return identities.aggregate_spend_by_identity(read_headers(spark, data_dir))


def similar_vendor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unknown vendor names to known names within an edit distance of one."""
    headers = read_headers(spark, data_dir)
    metadata = read_metadata(spark, data_dir)
    return identities.match_unknown_names(headers, metadata)
