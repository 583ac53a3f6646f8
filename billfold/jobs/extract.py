"""Load landed documents into the bronze tables and quarantine files that need review."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from billfold.documents import extraction, screening
from billfold.operators.partitions import ensure_min_partitions
from billfold.sources.folders import list_folder, read_files
from billfold.sources.schemas import (
    BRONZE_LINE_ITEMS,
    EXTRACTED_INVOICES,
    INVOICE_FILES,
    Schema,
    to_ddl,
    require_schema,
)
from billfold.sources.scratch import cached
from billfold.sources.warehouse import Warehouse

HEADERS_TABLE = "bronze_extracted_invoices"
LINES_TABLE = "bronze_extracted_line_items"
QUARANTINED_TABLE = "quarantined_files"
ACCEPTED_TABLE = "accepted_files"


def read_landed_files(
    spark: SparkSession, path: str, documents_only: bool = True
) -> DataFrame:
    """Read files from a landing folder, or from a table if ``path`` ends in ``.parquet``."""
    file_filter = extraction.is_document() if documents_only else lit(True)
    if path.endswith(".parquet"):
        files = spark.read.schema(to_ddl(INVOICE_FILES)).parquet(path)
        return ensure_min_partitions(
            files.select("file_name", "content"), "file_name"
        ).filter(file_filter)
    return read_files(list_folder(spark, path).filter(file_filter), path)


def load_bronze(source: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite both bronze tables from the documents at ``source`` and return a summary."""
    extract_and_write(
        read_landed_files(warehouse.spark, source),
        warehouse.overwrite,
        datetime.now(UTC),
    )
    return summarise_bronze(warehouse)


def extract_and_write(
    documents: DataFrame,
    write: Callable[[str, DataFrame], object],
    extracted_at: datetime,
) -> None:
    """Parse each document once and ``write`` headers and line items with the same timestamp."""
    parsed = extraction.parse(documents).selectExpr(*extraction.HEADER_COLUMNS, "items")

    def write_table(table: str, df: DataFrame, schema: Schema) -> None:
        timestamped = df.withColumn("extracted_at", lit(extracted_at))
        write(table, require_schema(timestamped, schema, table))

    with cached(parsed):
        write_table(
            HEADERS_TABLE, extraction.extract_headers(parsed), EXTRACTED_INVOICES
        )
        write_table(LINES_TABLE, extraction.line_items(parsed), BRONZE_LINE_ITEMS)


def with_item_counts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_items``, the line item count per source file, to the bronze headers."""
    counts = lines.groupBy("file_name").agg(count("*").alias("line_items"))
    return headers.join(counts, "file_name", "left").fillna({"line_items": 0})


def summarise_bronze(warehouse: Warehouse) -> DataFrame:
    """Count documents, missing totals and line items in the bronze tables by extraction status."""
    documents = with_item_counts(
        warehouse.read(HEADERS_TABLE), warehouse.read(LINES_TABLE)
    )
    return documents.groupBy("extraction_status").agg(
        count("*").alias("documents"),
        count_if(isnull("total")).alias("missing_totals"),
        F.sum("line_items").alias("line_items"),
    )


def quarantine_files(files: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine invalid files with their content and reason, and record the rest as accepted."""
    with cached(screening.screen_files(files)) as screened:
        warehouse.overwrite(QUARANTINED_TABLE, screened.filter("reason IS NOT NULL"))
        accepted = screened.filter("reason IS NULL").select("file_name", "size_bytes")
        warehouse.overwrite(ACCEPTED_TABLE, accepted)
