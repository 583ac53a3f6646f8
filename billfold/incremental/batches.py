"""Split extraction history into batches and quarantine rows that can't be merged."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from billfold.functions.dates import utc_date


def extraction_time_range() -> tuple[Column, Column]:
    """Return min and max aggregates of ``extracted_at``, in epoch microseconds."""
    micros = unix_micros("extracted_at")
    return F.min(micros), F.max(micros)


def extracted_between(start_micros: int | None, end_micros: int | None) -> Column:
    """Build a predicate for an ``extraction_time_range`` that allows Parquet row group skipping."""
    bounds = (
        timestamp_micros(lit(micros).cast("bigint"))
        for micros in (start_micros, end_micros)
    )
    return col("extracted_at").between(*bounds)


def iter_yearly_batches(df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(year, batch)`` for each UTC year of ``extracted_at``, oldest first."""
    year_ranges = df.groupBy(F.year(utc_date("extracted_at"))).agg(
        *extraction_time_range()
    )
    for year, start_micros, end_micros in sorted(year_ranges.collect()):
        yield year, df.filter(extracted_between(start_micros, end_micros))


def quarantine_unnumbered(batch: DataFrame, folder: str, batch_name: str) -> None:
    """Quarantine rows with no invoice number, overwriting any previous output for this batch."""
    invalid_rows = batch.filter("invoice_number IS NULL OR invoice_number = ''")
    invalid_rows.write.parquet(f"{folder}/batch={batch_name}", mode="overwrite")
