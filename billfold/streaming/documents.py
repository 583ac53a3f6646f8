"""Streaming extraction of incoming documents."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from billfold.documents.extraction import is_document
from billfold.jobs.extract import (
    HEADERS_TABLE,
    LINES_TABLE,
    extract_and_write,
    with_item_counts,
)
from billfold.operators.partitions import ensure_min_partitions
from billfold.sources.filesystem import make_folder
from billfold.sources.progress import ProgressStore
from billfold.sources.schemas import (
    BRONZE_LINE_ITEMS,
    EXTRACTED_INVOICES,
    Schema,
    to_ddl,
)
from billfold.streaming.job import StreamingJob


class DocumentExtraction(StreamingJob):
    """Extracts headers and line items from a file stream and appends them to the two bronze tables.

    Each micro-batch writes its own partition in both tables, which is overwritten on replay.
    """

    def changes(self, files_df: DataFrame) -> DataFrame:
        return files_df.filter(is_document()).select("file_name", "content")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_partition(table: str, df: DataFrame) -> None:
            df.write.parquet(
                f"{self.folder}/{table}/batch={batch_id}", mode="overwrite"
            )

        extract_and_write(
            ensure_min_partitions(batch_df, "file_name"),
            write_partition,
            self._time_of(batch_id),
        )

    def result(self) -> DataFrame:
        """Return one row per extracted file, with its main header fields and line item count."""
        headers_df = self._read(HEADERS_TABLE, EXTRACTED_INVOICES)
        return with_item_counts(
            headers_df, self._read(LINES_TABLE, BRONZE_LINE_ITEMS)
        ).select(
            "file_name",
            "invoice_number",
            "vendor_name",
            "total",
            "extraction_status",
            "line_items",
        )

    def _time_of(self, batch_id: int) -> datetime:
        """Return the batch's first attempt time, so readers treat replayed rows as duplicates."""
        progress = ProgressStore(self.spark, self.folder)
        if progress.read().get("batch_id") != batch_id:
            progress.write(batch_id=batch_id, started_at=datetime.now(UTC).isoformat())
        return datetime.fromisoformat(progress.read()["started_at"])

    def _read(self, table: str, schema: Schema) -> DataFrame:
        make_folder(self.spark, f"{self.folder}/{table}")
        return self.spark.read.schema(to_ddl(schema)).parquet(f"{self.folder}/{table}")
