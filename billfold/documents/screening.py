"""Document quality checks: file validation, template drift and round-trip data loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    instr,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from billfold import statuses
from billfold.documents import extraction, rendering, template
from billfold.functions.money import WIDE_MONEY


def screen_files(files: DataFrame) -> DataFrame:
    """Tag each file with its first quarantine ``reason``, or null if it is a complete invoice.

    ``content`` is retained only for files that fail a check.
    """
    reason = (
        when(~extraction.is_document(), "skipped_name")
        .when(col("stream") == "", "no_stream")
        .when(size("lines") == 0, "no_text")
        .when(coalesce("invoice_number", lit("")) == "", "no_number")
        .when(col("extraction_status") == statuses.PARTIAL, "unreadable_total")
        .when(isnull("total"), "no_total")
        .when(size("items") == 0, "no_items")
    )
    screened = extraction.parse(files).withColumn("reason", reason)
    return screened.select(
        "file_name",
        "reason",
        length("content").cast("bigint").alias("size_bytes"),
        when(isnotnull("reason"), col("content")).alias("content"),
    )


def count_labels(documents: DataFrame) -> DataFrame:
    """Count occurrences of each label, known to the extractor or not, to detect template drift.

    Sorting the labels within a document identifies each label's first and second occurrence, so
    documents can be counted without shuffling one row per document and label.
    """

    def parse_label(line: Column) -> Column:
        is_empty = instr(line, ":") == length(line)
        return struct(
            substring_index(line, ":", 1).alias("label"), is_empty.alias("is_empty")
        )

    def with_occurrence_flags(entry: Column, index: Column) -> Column:
        seen_once, seen_twice = (
            get("labels", index - offset)["label"].eqNullSafe(entry["label"])
            for offset in (1, 2)
        )
        return entry.withField("is_first", ~seen_once).withField(
            "is_second", seen_once & ~seen_twice
        )

    labelled_lines = F.filter(
        "lines",
        lambda line: line.contains(":") & ~line.contains(template.ITEM_SEPARATOR),
    )
    occurrences = (
        extraction.with_lines(documents)
        .withColumn("labels", sort_array(transform(labelled_lines, parse_label)))
        .select("file_name", inline(transform("labels", with_occurrence_flags)))
    )
    return occurrences.groupBy("label").agg(
        col("label").isin(*template.LABELS.values()).alias("is_known"),
        count("*").alias("line_count"),
        count_if("is_empty").alias("empty_values"),
        count_if("is_first").alias("documents"),
        count_if("is_second").alias("repeating_documents"),
        F.min("file_name").alias("example_file"),
    )


def check_round_trip(drafts: DataFrame) -> DataFrame:
    """Render each draft as a PDF, parse it back, and report which fields were preserved."""
    amount_columns = ("subtotal", "tax_amount", "total")
    item_count = size("items").alias("item_count")
    draft = struct("invoice_number", "vendor", "customer", item_count, *amount_columns)
    rendered = rendering.render_drafts(drafts).select(draft.alias("draft"), "content")

    def build_party_check(role: str) -> str:
        return f"{role}_name <=> draft.{role}.name AND {role}_address <=> draft.{role}.address"

    amount_checks = (
        f"TRY_CAST({name} AS {WIDE_MONEY}) <=> draft.{name}" for name in amount_columns
    )
    return extraction.parse(rendered).selectExpr(
        "draft.invoice_number",
        "extraction_status",
        "draft.item_count AS drafted_items",
        "size(items) AS extracted_items",
        f"{build_party_check('vendor')} AS vendor_kept",
        f"{build_party_check('customer')} AS customer_kept",
        f"{' AND '.join(amount_checks)} AS amounts_kept",
    )
