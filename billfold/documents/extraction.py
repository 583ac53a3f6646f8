"""Parse the bytes of invoice PDFs into typed headers and line items.

Each document becomes an array of text lines, and every field is an expression over that array. This
needs no shuffle or Python worker, works for both batch and streaming, and lets Spark prune unused
columns. Malformed content never fails the job: unparsable values become null.

Filtering directly on a parsed column makes Spark push the whole parse into the filter and run it
again. Explode the column, or materialise the parsed rows, before filtering on it.
"""

from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_prepend,
    coalesce,
    col,
    decode,
    exists,
    explode,
    flatten,
    get,
    instr,
    isnull,
    left,
    lit,
    posexplode_outer,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from billfold import statuses
from billfold.documents import template
from billfold.functions import pdf
from billfold.functions.text import parse_double, parse_int, strip, without
from billfold.sources.schemas import EXTRACTED_INVOICES

HEADER_COLUMNS = [name for name in EXTRACTED_INVOICES if name != "extracted_at"]
ITEM_NUMERIC_FIELDS = ("quantity", "unit_price", "line_total")
ITEM_FIELD_COUNT = 1 + len(ITEM_NUMERIC_FIELDS)

_TEMPLATE_LINE_PATTERN = (
    f"^(?:{template.ITEMS_MARKER}|(?:{'|'.join(template.LABELS.values())}):)"
)


def is_document() -> Column:
    """Check whether ``file_name`` identifies an invoice: a top-level ``.pdf`` file."""
    name = col("file_name")
    return name.endswith(template.FILE_SUFFIX) & ~name.contains("/")


def with_lines(documents: DataFrame) -> DataFrame:
    """Add each document's content ``stream`` and the array of text ``lines`` extracted from it."""
    return _apply_steps(documents, _line_steps())


def parse(documents: DataFrame) -> DataFrame:
    """Add the header columns, the line item ``candidates``, and the valid ``items``."""
    return _apply_steps(with_lines(documents), _header_steps() + _item_steps())


def explode_document_lines(documents: DataFrame) -> DataFrame:
    """Return one row per text line of each document, numbered from 1."""
    lines = with_lines(documents).select("file_name", posexplode_outer("lines"))
    return lines.filter("pos IS NOT NULL").selectExpr(
        "file_name", "pos + 1 AS line_no", "col AS line"
    )


def extract_headers(parsed: DataFrame) -> DataFrame:
    """Return one header per document, including documents that failed to parse."""
    return parsed.selectExpr(*HEADER_COLUMNS)


def line_items(parsed: DataFrame) -> DataFrame:
    """Return one row per line item, numbered from 1 within its document."""
    items = parsed.select("file_name", posexplode_outer("items").alias("pos", "item"))
    return items.filter("pos IS NOT NULL").selectExpr(
        "file_name",
        "CAST(pos + 1 AS bigint) AS line_number",
        *(
            f"item.{name}"
            for name in ("invoice_number", "description", *ITEM_NUMERIC_FIELDS)
        ),
    )


def find_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the candidate item lines that failed to parse, with the rejection reason."""
    rejected = F.filter(
        "candidates", lambda candidate: _rejection_reason(candidate).isNotNull()
    )
    return parsed.select("file_name", explode(rejected).alias("candidate")).select(
        "file_name",
        "candidate.line_no",
        "candidate.invoice_number",
        "candidate.line",
        _rejection_reason(col("candidate")).alias("reason"),
    )


Steps = tuple[dict[str, Column], ...]


def _apply_steps(df: DataFrame, steps: Steps) -> DataFrame:
    """Add columns step by step, so that shared subexpressions are computed once."""
    for columns in steps:
        df = df.withColumns(columns)
    return df


@cache
def _line_steps() -> Steps:
    return (
        {"file_text": decode("content", pdf.ENCODING)},
        {"opened_stream": pdf.from_first_stream(col("file_text"))},
        {"stream": pdf.until_stream_end(col("opened_stream"))},
        {"lines": pdf.extract_text_lines(col("stream"))},
    )


@cache
def _header_steps() -> Steps:
    """A repeated label overrides the earlier one, unless it brings an unreadable number.

    The total is the exception: an unreadable one erases the value and marks the header as partial.
    """
    labels = transform("lines", lambda line: left(line, instr(line, ":")))

    fields = {field: _last_value(field) for field in template.LABELS}
    fields["subtotal"] = _last_parsable_value("subtotal", _parse_amount)
    fields["tax_amount"] = _last_parsable_value("tax_amount", _parse_amount)
    fields["tax_rate_pct"] = _last_parsable_value("tax_rate_pct", _parse_rate)
    fields["total"] = _last_element(col("stated_totals"))

    is_number_missing = isnull("invoice_number")
    status = (
        when(is_number_missing, statuses.FAILED)
        .when(exists("stated_totals", isnull), statuses.PARTIAL)
        .otherwise(statuses.SUCCESS)
    )
    confidence = when(is_number_missing, statuses.FAILED_CONFIDENCE).otherwise(
        statuses.EXTRACTED_CONFIDENCE
    )
    return (
        {
            "labels_from_end": reverse(labels),
            "stated_totals": transform(_values("total"), _parse_amount),
        },
        fields,
        {"extraction_status": status, "extraction_confidence": confidence},
    )


@cache
def _item_steps() -> Steps:
    """Build the steps that parse line items, from the first marker to the end of the document."""
    markers = transform("lines", lambda line: line.startswith(template.ITEMS_MARKER))

    def parse_range_start(line: Column, index: Column) -> Column:
        line_range = _invoice_line_range(
            index + 1, _label_value(line, "invoice_number")
        )
        return when(_has_label(line, "invoice_number"), line_range)

    def parse_candidates(line_range: Column, index: Column) -> Column:
        last_line_no = coalesce(
            get("stretches", index + 1)["line_no"] - 1, size("lines")
        )
        line_numbers = F.filter(
            sequence(line_range["line_no"], last_line_no), is_candidate
        )
        rows = transform(line_numbers, split_line)
        return transform(rows, lambda row: _parse_item(row, line_range["number"]))

    def is_candidate(line_no: Column) -> Column:
        line = get("lines", line_no - 1)
        return (
            col("marker_line_no").between(1, line_no - 1)
            & line.contains(template.ITEM_SEPARATOR)
            & ~line.rlike(_TEMPLATE_LINE_PATTERN)
        )

    def split_line(line_no: Column) -> Column:
        line = get("lines", line_no - 1)
        fields = split(
            line, f"\\{template.ITEM_SEPARATOR}", ITEM_FIELD_COUNT + 1
        ).alias("pieces")
        return struct(line_no.alias("line_no"), line.alias("line"), fields)

    range_starts = array_compact(transform("lines", parse_range_start))
    return (
        {
            "marker_line_no": array_position(markers, True),
            "stretches": array_prepend(
                range_starts, _invoice_line_range(lit(0), lit(None))
            ),
        },
        {"candidates": flatten(transform("stretches", parse_candidates))},
        {
            "items": F.filter(
                "candidates", lambda candidate: _rejection_reason(candidate).isNull()
            )
        },
    )


def _invoice_line_range(line_no: Column, invoice_number: Column) -> Column:
    """Build a struct of an invoice's start line and number. Its range ends at the next invoice."""
    return struct(
        line_no.alias("line_no"), invoice_number.cast("string").alias("number")
    )


def _parse_item(row: Column, invoice_number: Column) -> Column:
    """Parse a candidate line into a struct of typed item fields."""

    def get_field(position: int) -> Column:
        return strip(get(row["pieces"], position))

    def parse_number(position: int, *to_remove: str) -> Column:
        return parse_double(strip(reduce(without, to_remove, get_field(position))))

    return struct(
        row["line_no"].alias("line_no"),
        row["line"].alias("line"),
        size(row["pieces"]).alias("piece_count"),
        invoice_number.alias("invoice_number"),
        get_field(0).alias("description"),
        parse_number(1, template.QUANTITY_CAPTION).alias("quantity"),
        parse_number(2, template.UNIT_PRICE_CAPTION, ",").alias("unit_price"),
        parse_number(3, template.LINE_TOTAL_CAPTION, ",").alias("line_total"),
    )


def _rejection_reason(candidate: Column) -> Column:
    """Return the reason a candidate is rejected, or null if it is a valid item."""
    reason = when(candidate["piece_count"] < ITEM_FIELD_COUNT, "too_few_pieces")
    for name in ITEM_NUMERIC_FIELDS:
        reason = reason.when(candidate[name].isNull(), name)
    return reason


def _has_label(line: Column, field: str) -> Column:
    return line.startswith(f"{template.LABELS[field]}:")


def _label_value(line: Column, field: str) -> Column:
    return strip(substr(line, lit(len(template.LABELS[field]) + 2)))


def _values(field: str) -> Column:
    """Return all values of a field, in document order."""
    matching_lines = F.filter("lines", lambda line: _has_label(line, field))
    return transform(matching_lines, lambda line: _label_value(line, field))


def _last_element(values: Column) -> Column:
    return try_element_at(values, lit(-1))


def _last_value(field: str) -> Column:
    """Return the last element of ``_values`` without another pass over the lines."""
    position_from_end = array_position("labels_from_end", f"{template.LABELS[field]}:")
    return _label_value(get("lines", size("lines") - position_from_end), field)


def _last_parsable_value(field: str, parser: Callable[[Column], Column]) -> Column:
    """Parse a field's last value, scanning earlier values only in the rare case that it fails."""
    parsed_values = array_compact(transform(_values(field), parser))
    return coalesce(parser(_last_value(field)), _last_element(parsed_values))


def _parse_amount(text: Column) -> Column:
    return parse_double(without(text, ","))


def _parse_rate(text: Column) -> Column:
    return parse_int(strip(without(text, "%")))
