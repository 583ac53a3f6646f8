"""Audit queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from billfold.audits import amounts, extraction, issuer, sequences
from billfold.plans.star import LiveStarSchema
from billfold.sources.tables import read_headers, read_lines, read_metadata


def reconcile_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that were not extracted, not issued, or differ from the issuer's record."""
    return issuer.reconcile(
        read_headers(spark, data_dir), read_metadata(spark, data_dir)
    )


def extraction_field_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correct, missing and wrong values per extracted field against the issuer's records."""
    return issuer.compute_field_accuracy(
        read_headers(spark, data_dir),
        read_lines(spark, data_dir),
        read_metadata(spark, data_dir),
    )


def invoice_arithmetic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headers with a miscalculated tax or total."""
    return amounts.find_arithmetic_errors(read_headers(spark, data_dir))


def line_mismatches_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the overbilled and underbilled amounts on each vendor's miscalculated lines."""
    return amounts.summarise_line_errors_by_vendor(
        read_headers(spark, data_dir), read_lines(spark, data_dir)
    )


def header_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose header and lines don't match, or where either is missing."""
    headers = read_headers(spark, data_dir)
    lines = read_lines(spark, data_dir)
    return amounts.find_header_line_mismatches(headers, lines)


def recover_missing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing totals from the other amounts to show spend omitted from reports."""
    return amounts.recover_totals(
        read_headers(spark, data_dir), read_lines(spark, data_dir)
    )


def spend_overstatement_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each vendor's reported spend is double-counted or untraceable."""
    return amounts.compute_spend_overstatement(
        read_headers(spark, data_dir), LiveStarSchema(spark, data_dir)
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines priced far from the item's median, likely extraction errors or overcharges."""
    return amounts.find_price_outliers(read_lines(spark, data_dir))


def double_billing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that duplicate one from the previous 14 days under a different number."""
    return sequences.find_double_billing(read_headers(spark, data_dir))


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the invoice number sequence."""
    return sequences.find_number_gaps(read_headers(spark, data_dir))


def extraction_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extracted headers and missing totals per status."""
    return extraction.count_by_status(read_headers(spark, data_dir))


def extraction_lag_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lag from invoice date to extraction, to judge when a month is complete."""
    return extraction.compute_lag_by_month(read_headers(spark, data_dir))


def changed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices changed by a later extraction or a resent file."""
    return extraction.changed_readings(read_headers(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1 in 50 files for manual review, stratified by status and currency."""
    return extraction.sample_files(read_headers(spark, data_dir))
