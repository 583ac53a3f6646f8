"""Persisted tables that hold only the latest extraction of each invoice."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from billfold.concurrency import run_concurrently
from billfold.functions.money import MONEY
from billfold.functions.text import is_non_empty
from billfold.incremental.batches import quarantine_unnumbered
from billfold.operators.latest import latest_per_key
from billfold.plans.current import HEADER_KEY, get_latest_lines, with_file_names
from billfold.plans.silver import conform_headers, conform_lines
from billfold.sources.merge_table import MergeTable, invoice_number_range
from billfold.sources.schemas import Schema


class LatestRecordsTable(ABC):
    """A table in ``folder/current``; rows with no invoice number go to ``folder/quarantine``.

    Deduplication depends only on row values, so batches can be loaded in any order.
    """

    schema: Schema

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._quarantine = f"{folder}/quarantine"
        self._table = MergeTable(
            spark,
            f"{folder}/current",
            self.schema,
            ["invoice_number"],
            invoice_number_range(),
        )

    def load(self, batch_name: str, batch: DataFrame) -> None:
        """Merge a batch of extracted rows into the table."""
        incoming = self._conform(
            batch.filter(is_non_empty("invoice_number"))
        ).selectExpr(*self.schema)
        run_concurrently(
            self._spark,
            lambda: quarantine_unnumbered(batch, self._quarantine, batch_name),
            lambda: self._table.merge(incoming, self._winners),
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._table.read()

    @abstractmethod
    def _conform(self, batch: DataFrame) -> DataFrame:
        """Conform extracted rows to the table schema."""

    @abstractmethod
    def _winners(self, records: DataFrame) -> DataFrame:
        """Deduplicate existing and incoming rows, keeping the latest extraction per invoice."""


class LatestInvoices(LatestRecordsTable):
    """The latest header per invoice number, with the invoice's first extraction timestamp."""

    schema = {
        "invoice_number": "string",
        "file_name": "string",
        "invoice_date": "date",
        "vendor_name": "string",
        "customer_name": "string",
        "currency": "string",
        "total_amount": MONEY,
        "extraction_status": "string",
        "first_extracted_at": "timestamp",
        "extracted_at": "timestamp",
    }

    def _conform(self, batch: DataFrame) -> DataFrame:
        return conform_headers(batch).withColumn(
            "first_extracted_at", col("extracted_at")
        )

    def _winners(self, records: DataFrame) -> DataFrame:
        first_extracted_at = F.min("first_extracted_at")
        return latest_per_key(
            records,
            ["invoice_number"],
            HEADER_KEY,
            first_extracted_at=first_extracted_at,
        )


class LatestLines(LatestRecordsTable):
    """Line items from each invoice's latest extraction, which replace all of its earlier lines."""

    schema = {
        "invoice_number": "string",
        "line_number": "bigint",
        "description": "string",
        "quantity": MONEY,
        "unit_price": MONEY,
        "line_total": MONEY,
        "extracted_at": "timestamp",
        "file_name": "string",
    }

    def read(self) -> DataFrame:
        return super().read().drop("file_name")

    def _conform(self, batch: DataFrame) -> DataFrame:
        return conform_lines(with_file_names(batch))

    def _winners(self, records: DataFrame) -> DataFrame:
        return get_latest_lines(records)
