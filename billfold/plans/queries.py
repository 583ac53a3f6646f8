"""Silver and gold tables and their checks, computed from a data directory and not persisted."""

from pyspark.sql import DataFrame, SparkSession

from billfold.plans import gold, integrity, silver
from billfold.plans.star import LiveStarSchema
from billfold.sources.tables import read_checked_table, read_headers, read_lines

BRONZE_INPUTS = ("extracted_invoices", "extracted_line_items", "invoice_metadata")


def silver_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct vendor names and addresses with ids, identical to the gold dimension."""
    return silver.build_party_dimension(read_headers(spark, data_dir), silver.VENDOR)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct customer names and addresses with ids, identical to the gold dimension."""
    return silver.build_party_dimension(read_headers(spark, data_dir), silver.CUSTOMER)


def silver_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed headers with quality flags, one row per matching vendor and customer id pair."""
    vendors, customers = map(LiveStarSchema(spark, data_dir).dimension, silver.PARTIES)
    return silver.build_silver_invoices(
        read_headers(spark, data_dir), vendors, customers
    )


def silver_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with decimal amounts, flagged where quantity * price doesn't match the total."""
    return silver.silver_line_items(read_lines(spark, data_dir))


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every day in the invoice date range, so that reports include days with no invoices."""
    return LiveStarSchema(spark, data_dir).calendar


def gold_fact_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice fact table: amounts, dimension keys and a data quality status."""
    return gold.build_invoice_fact(silver_invoices(spark, data_dir))


def gold_fact_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line item fact table, which links to the dimensions via the invoice number."""
    return LiveStarSchema(spark, data_dir).lines


def dimension_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate party names and invoice numbers that break many-to-one relationships."""
    return integrity.find_key_violations(
        read_headers(spark, data_dir), LiveStarSchema(spark, data_dir)
    )


def relationship_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unmatched and ambiguous foreign keys in the star schema's four relationships."""
    return integrity.relationship_integrity(LiveStarSchema(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every bronze column, failing if a table doesn't match its declared schema."""
    tables = {name: read_checked_table(spark, data_dir, name) for name in BRONZE_INPUTS}
    return integrity.profile_columns(tables)
