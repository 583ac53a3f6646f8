"""Document queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from billfold.documents import extraction, rendering, screening
from billfold.operators.partitions import ensure_min_partitions
from billfold.sources.tables import read_table


def _read_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "invoice_drafts"), "invoice_number"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    files = ensure_min_partitions(
        read_table(spark, data_dir, "invoice_files"), "file_name"
    )
    return files.filter(extraction.is_document())


def render_invoice_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each invoice draft as printable text lines."""
    return rendering.render_text_lines(_read_drafts(spark, data_dir))


def render_invoice_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each draft on a single page and count the lines that overflow it."""
    return rendering.render_pages(_read_drafts(spark, data_dir))


def render_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each draft as PDF bytes, for storing documents in a table instead of a directory."""
    return rendering.render_pdf_files(_read_drafts(spark, data_dir))


def render_extract_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which drafts would lose data in a render and extract round trip."""
    return screening.check_round_trip(_read_drafts(spark, data_dir))


def extract_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text lines of every landed invoice."""
    return extraction.explode_document_lines(_read_documents(spark, data_dir))


def extract_invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the typed header of every landed invoice, with its extraction status."""
    return extraction.extract_headers(
        extraction.parse(_read_documents(spark, data_dir))
    )


def extract_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the typed line items of every landed invoice."""
    return extraction.line_items(extraction.parse(_read_documents(spark, data_dir)))


def rejected_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item lines rejected during extraction, with the rejection reason."""
    return extraction.find_rejected_lines(
        extraction.parse(_read_documents(spark, data_dir))
    )


def document_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label occurrences in landed invoices to detect template changes."""
    return screening.count_labels(_read_documents(spark, data_dir))
