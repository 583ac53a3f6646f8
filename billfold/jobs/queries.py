"""Entry points that run a batch job on a data directory and return its output.

Jobs write under ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from billfold.concurrency import run_concurrently
from billfold.jobs import build, end_to_end, extract, issue
from billfold.sources.scratch import new_scratch_path
from billfold.sources.tables import read_stored_table, read_table, table_path
from billfold.sources.warehouse import FolderWarehouse


def issue_invoice_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each draft as a PDF in the ``invoices`` subdirectory and return the issuer records."""
    warehouse = FolderWarehouse(spark, output or new_scratch_path(spark, "issued"))
    drafts = read_table(spark, data_dir, "invoice_drafts")
    issue.issue_documents(drafts, f"{warehouse.location}/invoices", warehouse)
    return warehouse.read(issue.METADATA_TABLE)


def quarantine_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split landed files into accepted and quarantined tables and return the quarantined rows."""
    warehouse = FolderWarehouse(spark, output or new_scratch_path(spark, "screened"))
    files = extract.read_landed_files(
        spark, table_path(data_dir, "invoice_files"), documents_only=False
    )
    extract.quarantine_files(files, warehouse)
    return warehouse.read(extract.QUARANTINED_TABLE).drop("content")


def build_silver_and_gold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the nine silver and gold tables and return row counts and control totals."""
    warehouse = FolderWarehouse(spark, output or new_scratch_path(spark, "warehouse"))
    bronze_tables = ("extracted_invoices", "extracted_line_items", "invoice_metadata")
    read_tasks = (
        partial(read_stored_table, spark, data_dir, table) for table in bronze_tables
    )
    headers, lines, metadata = run_concurrently(spark, *read_tasks)
    return build.build_layers(headers, lines, warehouse, metadata)


def documents_to_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline on the landed files and return the vendor report."""
    warehouse = FolderWarehouse(spark, output or new_scratch_path(spark, "warehouse"))
    return end_to_end.run(table_path(data_dir, "invoice_files"), warehouse)
