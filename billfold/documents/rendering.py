"""Render invoice drafts into amounts, text lines, page content streams and PDF files.

Each draft stores its line items in an array, so every transformation here is a row-level projection.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    encode,
    greatest,
    least,
    length,
    lit,
    posexplode_outer,
    printf,
    raise_error,
    size,
    transform,
    when,
)

from billfold.documents import template
from billfold.functions import pdf
from billfold.functions.money import WIDE_MONEY, apply_rate, extended_price


def price_drafts(drafts: DataFrame) -> DataFrame:
    """Add billable ``items`` with line totals, plus ``subtotal``, ``tax_amount`` and ``total``.

    An item is billable when it has a quantity and a finite price. ``total`` is null for drafts
    flagged ``has_issue``. Decimal overflow fails the job with an error that includes the invoice
    number.
    """
    for name, expr in _amount_columns().items():
        drafts = drafts.withColumn(name, expr)
    return drafts


def build_issuer_records(drafts: DataFrame) -> DataFrame:
    """Build the issuer's record of each invoice, which audits reconcile extracted data against."""
    return price_drafts(drafts).selectExpr(
        "invoice_number",
        "CAST(invoice_date AS string) AS invoice_date",
        "vendor.name AS vendor_name",
        "customer.name AS customer_name",
        "size(items) AS num_line_items",
        "CAST(subtotal AS double) AS subtotal",
        "CAST(tax_amount AS double) AS tax_amount",
        "CAST(total AS double) AS total",
        "currency",
        "has_issue",
    )


def render_drafts(drafts: DataFrame) -> DataFrame:
    """Price drafts and add ``text`` lines, the ``page`` stream, ``file_name`` and ``content``."""
    rendered = price_drafts(drafts)
    for name, expr in _layout_columns().items():
        rendered = rendered.withColumn(name, expr)
    return rendered


def render_text_lines(drafts: DataFrame) -> DataFrame:
    """Return one row per text line of each draft, numbered from 1."""
    lines = render_drafts(drafts).select("invoice_number", posexplode_outer("text"))
    return lines.selectExpr("invoice_number", "pos + 1 AS line_no", "col AS line")


def render_pages(drafts: DataFrame) -> DataFrame:
    """Return each draft's content stream with counts of the lines that fit and that overflow."""
    line_count = size("text")
    return render_drafts(drafts).select(
        "file_name",
        "page",
        length("page").cast("bigint").alias("page_bytes"),
        least(line_count, lit(pdf.LINES_PER_PAGE)).alias("shown_lines"),
        greatest(line_count - pdf.LINES_PER_PAGE, lit(0)).alias("dropped_lines"),
    )


def render_pdf_files(drafts: DataFrame) -> DataFrame:
    """Render each draft as a one-page PDF and return its ``file_name`` and ``content``."""
    return render_drafts(drafts).select("file_name", "content")


@cache
def _amount_columns() -> dict[str, Column]:
    """Return the amount column expressions in dependency order."""

    def is_billable(item: Column) -> Column:
        return item["quantity"].isNotNull() & (F.abs(item["unit_price"]) < float("inf"))

    def with_line_total(item: Column) -> Column:
        return item.withField(
            "line_total", extended_price(item["quantity"], item["unit_price"])
        )

    def add_to_subtotal(acc: Column, item: Column) -> Column:
        return (acc + item["line_total"]).try_cast(WIDE_MONEY)

    overflow_error = raise_error(
        printf(lit("The amounts of %s are too large."), "invoice_number")
    )
    subtotal = aggregate("items", lit(0).cast(WIDE_MONEY), add_to_subtotal)
    tax = apply_rate(col("subtotal"), col("tax_rate"))
    has_finite_rate = F.abs("tax_rate") < float("inf")
    return {
        "items": transform(F.filter("line_items", is_billable), with_line_total),
        "subtotal": coalesce(subtotal, overflow_error),
        "tax_amount": coalesce(tax, when(has_finite_rate, overflow_error)),
        "total": when(~col("has_issue"), col("subtotal") + col("tax_amount")),
    }


@cache
def _layout_columns() -> dict[str, Column]:
    """Return the layout column expressions in dependency order."""
    return {
        "file_name": concat("invoice_number", lit(template.FILE_SUFFIX)),
        "text": _format_invoice_text(),
        "page": pdf.build_page_stream(col("text")),
        "encoded_page": encode("page", pdf.ENCODING),
        "content": pdf.build_pdf_bytes(col("encoded_page")),
    }


def _format_invoice_text() -> Column:
    tax_percent = (col("tax_rate").try_cast("decimal(34,18)") * 100).try_cast("bigint")
    total = when(col("has_issue"), template.WITHHELD_TOTAL).otherwise(
        col("total").cast("string")
    )
    sections = [
        _format_labelled_lines(
            invoice_number=col("invoice_number"),
            invoice_date=col("invoice_date"),
            currency=col("currency"),
        ),
        _format_labelled_lines(
            vendor_name=col("vendor.name"), vendor_address=col("vendor.address")
        ),
        _format_labelled_lines(
            customer_name=col("customer.name"), customer_address=col("customer.address")
        ),
        array_prepend(transform("items", _format_item_line), template.ITEMS_MARKER),
        _format_labelled_lines(
            subtotal=col("subtotal"),
            tax_rate_pct=concat(tax_percent, lit("%")),
            tax_amount=col("tax_amount"),
            total=total,
        ),
    ]
    return concat(
        lit([template.TITLE]), *(array_prepend(lines, "") for lines in sections)
    )


def _format_labelled_lines(**fields: Column) -> Column:
    return array(
        *(
            _prepend_caption(f"{template.LABELS[name]}: ", value)
            for name, value in fields.items()
        )
    )


def _format_item_line(item: Column) -> Column:
    return concat_ws(
        f" {template.ITEM_SEPARATOR} ",
        coalesce(item["description"], lit("")),
        _prepend_caption(template.QUANTITY_CAPTION, item["quantity"]),
        _prepend_caption(
            template.UNIT_PRICE_CAPTION, item["unit_price"].try_cast(WIDE_MONEY)
        ),
        _prepend_caption(template.LINE_TOTAL_CAPTION, item["line_total"]),
    )


def _prepend_caption(caption: str, value: Column) -> Column:
    """Prefix a value with a caption, treating null as an empty string."""
    return concat_ws("", lit(caption), value.cast("string"))
