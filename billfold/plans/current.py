"""Deduplication of bronze data to the latest extraction of each invoice.

A file can be extracted several times and a row can be delivered twice, so the bronze tables hold
multiple extractions per invoice number. Rows without a number can't be identified and are excluded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct

from billfold.functions.text import is_non_empty
from billfold.operators.joins import null_safe_join
from billfold.operators.latest import latest_per_key
from billfold.plans.silver import conform_headers, conform_lines

# Deduplication keys. For each invoice number, the header with the greatest key is the latest.
HEADER_KEY = ("extracted_at", "file_name")
EXTRACTION_KEY = ("invoice_number", *HEADER_KEY)
LINE_KEY = (*EXTRACTION_KEY, "line_number")

# Invoices are salted in chunks of consecutive line numbers, across at most _NUM_SALTS buckets.
_LINES_PER_CHUNK = 128
_NUM_SALTS = 4096


def get_latest_headers(headers: DataFrame, *columns: str) -> DataFrame:
    """Return each ``invoice_number`` with the given columns of its latest conformed header."""
    conformed = conform_headers(headers.filter(is_non_empty("invoice_number")))
    projected = conformed.selectExpr(
        *dict.fromkeys(["invoice_number", *HEADER_KEY, *columns])
    )
    latest = latest_per_key(projected, ["invoice_number"], HEADER_KEY)
    return latest.selectExpr("invoice_number", *columns)


def with_file_names(lines: DataFrame) -> DataFrame:
    """Default ``file_name`` to an empty string when the column is missing or null.

    Lines with a file name are numbered per file, and two files in one run may have the same invoice
    number. Other lines are numbered per run, and the run is treated as a single extraction.
    """
    file_name_sql = "file_name" if "file_name" in lines.columns else "NULL"
    return lines.withColumn("file_name", expr(f"coalesce({file_name_sql}, '')"))


def filter_lines_with_invoice_number(lines: DataFrame) -> DataFrame:
    """Return the lines that have an invoice number, with ``file_name`` set to complete their key."""
    return with_file_names(lines.filter(is_non_empty("invoice_number")))


def filter_to_latest_extraction(lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Keep the ``lines`` from their invoice's latest extraction (by run, then file name).

    Expects lines from ``filter_lines_with_invoice_number``. Only the few invoice numbers extracted
    more than once in ``all_lines`` are on the lookup side of the join.
    """
    extraction = struct(*HEADER_KEY)
    reextracted_invoices = (
        all_lines.groupBy("invoice_number")
        .agg(F.min(extraction).alias("first"), F.max(extraction).alias("current"))
        .filter("first < current")
        .drop("first")
    )
    joined = null_safe_join(lines, reextracted_invoices, ["invoice_number"])
    return joined.filter(isnull("current") | (extraction == col("current"))).drop(
        "current"
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the deduplicated lines of each invoice's latest extraction.

    If ``line_number`` is present, a single shuffle by invoice number and salt is used to drop both
    older extractions and duplicates. A small invoice stays in one partition, while a very large one
    is distributed across all tasks.
    """
    valid_lines = filter_lines_with_invoice_number(lines)
    if "line_number" not in lines.columns:
        return (
            filter_to_latest_extraction(valid_lines, valid_lines)
            .select(*lines.columns)
            .distinct()
        )

    salt = expr(f"pmod(coalesce(line_number, 0) div {_LINES_PER_CHUNK}, {_NUM_SALTS})")
    salted = valid_lines.withColumn("_part", salt)
    extraction = struct(*HEADER_KEY)
    stale_buckets = (
        salted.groupBy(
            col("invoice_number").alias("_number"), col("_part").alias("_in_part")
        )
        .agg(F.min(extraction).alias("_first"), F.max(extraction).alias("_last"))
        .withColumn("_current", F.max("_last").over(Window.partitionBy("_number")))
        .filter("_first < _current")
    )
    # Plain equality lets the join reuse the existing partitioning.
    join_condition = expr("invoice_number = _number AND _part = _in_part")
    return (
        salted.repartition("invoice_number", "_part")
        .join(stale_buckets, join_condition, "left")
        .filter(isnull("_current") | (extraction == col("_current")))
        .select(*lines.columns, "_part")
        .distinct()
        .drop("_part")
    )


def line_amounts(lines: DataFrame) -> DataFrame:
    """Return the key and conformed ``line_total`` of each line that has an invoice number.

    Also supports streaming DataFrames.
    """
    return conform_lines(filter_lines_with_invoice_number(lines)).select(
        *LINE_KEY, "line_total"
    )


def totals_by_extraction(amounts: DataFrame) -> DataFrame:
    """Compute ``line_count`` and ``line_sum`` per extraction from deduplicated ``line_amounts``."""
    return amounts.groupBy(*EXTRACTION_KEY).agg(
        count("*").alias("line_count"), F.sum("line_total").alias("line_sum")
    )


def get_latest_line_totals(lines: DataFrame) -> DataFrame:
    """Return ``line_count`` and ``line_sum`` for each invoice's latest extraction.

    Deduplication uses the line-level key, so a very large invoice is distributed across all tasks.
    """
    extraction_totals = totals_by_extraction(line_amounts(lines).distinct())
    return latest_per_key(extraction_totals, ["invoice_number"], HEADER_KEY).drop(
        *HEADER_KEY
    )
