"""Entry points that run each streaming job until all available input has been processed.

Rerunning with the same ``output`` resumes the job and processes only newly arrived files.
Without ``output``, the job starts from scratch in a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from billfold.sources.scratch import new_scratch_path
from billfold.sources.tables import stream_table
from billfold.streaming.current_spend import CurrentSpend
from billfold.streaming.documents import DocumentExtraction
from billfold.streaming.job import StreamingJob
from billfold.streaming.matching import HeaderLineMatch
from billfold.streaming.totals import ExtractionHealth, VendorMonthSpend


def stream_extract_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the main header fields and line item count from every landed invoice."""
    job = DocumentExtraction(spark, output or new_scratch_path(spark, "bronze-stream"))
    return job.catch_up(stream_table(spark, data_dir, "invoice_files"))


def stream_vendor_month_spend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate invoice count, issue count and spend by vendor and month."""
    return _run_streaming_job(
        VendorMonthSpend, spark, data_dir, output, "extracted_invoices"
    )


def stream_extraction_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute extraction quality metrics over sliding seven-day windows."""
    return _run_streaming_job(
        ExtractionHealth, spark, data_dir, output, "extracted_invoices"
    )


def stream_current_spend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate count and spend by customer and currency from each invoice's current extraction."""
    return _run_streaming_job(
        CurrentSpend, spark, data_dir, output, "extracted_invoices"
    )


def stream_header_line_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match every header that has an invoice number to the line count and sum from its run."""
    tables = ("extracted_invoices", "extracted_line_items")
    return _run_streaming_job(HeaderLineMatch, spark, data_dir, output, *tables)


def _run_streaming_job(
    kind: type[StreamingJob],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    *tables: str
) -> DataFrame:
    job = kind(spark, output or new_scratch_path(spark, "stream"))
    return job.catch_up(*(stream_table(spark, data_dir, table) for table in tables))
