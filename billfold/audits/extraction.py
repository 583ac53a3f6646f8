"""Extraction audits: status counts, lag, changed invoices, and sampling for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_diff,
    expr,
    isnull,
    struct,
)

from billfold.audits.issuer import COMPARED_FIELDS, list_mismatched_fields
from billfold.functions.dates import month_start, utc_date
from billfold.functions.text import is_non_empty
from billfold.operators.latest import latest_per_key
from billfold.operators.sampling import stratified_sample
from billfold.plans.current import HEADER_KEY
from billfold.plans.silver import conform_headers


def count_by_status(headers: DataFrame) -> DataFrame:
    """Count extracted headers and missing totals per status."""
    return headers.groupBy("extraction_status").agg(
        count("*").alias("documents"), count_if(isnull("total")).alias("missing_totals")
    )


def compute_lag_by_month(headers: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Summarise the lag in days between invoice date and extraction, by invoice month.

    The percentiles are exact. Spark keeps one counter per distinct lag to compute them, so memory
    use is bounded by the date range.
    """
    dated_headers = (
        conform_headers(headers).select(*HEADER_KEY, "invoice_date").dropna().distinct()
    )
    lags = dated_headers.select(
        month_start("invoice_date").alias("month_start"),
        date_diff(utc_date("extracted_at"), "invoice_date").alias("lag"),
    )
    return lags.groupBy("month_start").agg(
        count("*").alias("headers"),
        count_if(col("lag") > late_after_days).alias("late_headers"),
        avg("lag").alias("mean_lag"),
        expr("int(percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)) AS median_lag"),
        expr("int(percentile_disc(0.95) WITHIN GROUP (ORDER BY lag)) AS p95_lag"),
        F.max("lag").alias("max_lag"),
    )


def changed_readings(headers: DataFrame) -> DataFrame:
    """Find invoices whose latest header differs from their first, and list the changed fields."""
    header_version = struct(*HEADER_KEY, *COMPARED_FIELDS.values())
    first_and_latest = (
        conform_headers(headers.filter(is_non_empty("invoice_number")))
        .groupBy("invoice_number")
        .agg(
            F.min(header_version).alias("first"), F.max(header_version).alias("current")
        )
        .withColumn(
            "changed_fields", list_mismatched_fields(col("first"), col("current"))
        )
    )
    return first_and_latest.filter(is_non_empty("changed_fields")).selectExpr(
        "invoice_number",
        "changed_fields",
        "first.extracted_at AS first_extracted_at",
        "current.extracted_at AS extracted_at",
        "first.total_amount AS first_total",
        "current.total_amount AS current_total",
    )


def sample_files(headers: DataFrame, one_in: int = 50, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of files, stratified by their latest status and currency.

    ``weight`` is the number of files that each sampled file represents.
    """
    strata = ["extraction_status", "currency"]
    extractions = conform_headers(headers).select(
        *HEADER_KEY, "invoice_number", *strata
    )
    files = latest_per_key(extractions, ["file_name"], ["extracted_at"])
    return stratified_sample(files, strata, "file_name", one_in, seed).selectExpr(
        "file_name",
        "invoice_number",
        *strata,
        "stratum_size",
        "stratum_size / drawn AS weight"
    )
