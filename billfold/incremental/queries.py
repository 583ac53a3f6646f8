"""Backfills that load the history in a data directory into incremental tables, batch by batch.

Each writes under ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billfold.incremental.batches import iter_yearly_batches
from billfold.incremental.dimension import AppendOnlyDimension
from billfold.incremental.monthly import MonthlySpend
from billfold.incremental.readings import (
    LatestRecordsTable,
    LatestInvoices,
    LatestLines,
)
from billfold.operators.joins import union_all
from billfold.sources.scratch import new_scratch_path
from billfold.sources.tables import read_headers, read_lines


def upsert_latest_invoices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert headers in yearly batches and return the latest header per invoice number."""
    return _backfill(LatestInvoices, read_headers(spark, data_dir), output)


def replace_invoice_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge line items in yearly batches and return the latest lines per invoice number."""
    return _backfill(LatestLines, read_lines(spark, data_dir), output)


def extend_vendor_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the vendor dimension in yearly batches and return its snapshot after each load."""
    dimension = AppendOnlyDimension(spark, output or new_scratch_path(spark, "vendors"))

    def read_snapshot(year: int) -> DataFrame:
        vendors = dimension.read().selectExpr(f"{year} AS load_year", "*")
        return vendors.filter("first_year <= load_year")

    snapshots = []
    for year, batch in iter_yearly_batches(read_headers(spark, data_dir)):
        dimension.load(year, batch)
        snapshots.append(read_snapshot(year))
    return union_all(snapshots or [read_snapshot(0)])


def restate_late_months(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    closing_day: date = date(2025, 7, 1),
) -> DataFrame:
    """Compare monthly spend at the start of ``closing_day`` with spend after late-arriving data."""
    spend = MonthlySpend(spark, output or new_scratch_path(spark, "monthly-spend"))
    headers = read_headers(spark, data_dir)
    is_before_close = col("extracted_at") < datetime.combine(closing_day, time.min, UTC)
    spend.load(headers.filter(is_before_close))
    if not spend.is_closed(closing_day):
        spend.close(closing_day)
    spend.load(headers.filter(~is_before_close))
    return spend.restatements(closing_day)


def _backfill(
    kind: type[LatestRecordsTable], history: DataFrame, output: str | None
) -> DataFrame:
    spark = history.sparkSession
    table = kind(spark, output or new_scratch_path(spark, "readings"))
    for year, batch in iter_yearly_batches(history):
        table.load(str(year), batch)
    return table.read()
