"""The silver layer: extracted rows with typed columns, quality flags and party ids."""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from billfold import statuses
from billfold.functions.dates import parse_date
from billfold.functions.money import to_money
from billfold.operators.joins import lookup_join
from billfold.operators.keys import with_surrogate_id

# Amounts that differ by no more than this are considered equal.
AMOUNT_TOLERANCE = "0.01"

INVOICE_COLUMNS = (
    "invoice_number",
    "invoice_date",
    "vendor_id",
    "vendor_name",
    "customer_id",
    "customer_name",
    "subtotal",
    "tax_amount",
    "total_amount",
    "currency",
    "extraction_confidence",
    "extraction_status",
    "is_total_missing",
    "is_extraction_failed",
)
LINE_COLUMNS = (
    "invoice_number",
    "line_number",
    "description",
    "quantity",
    "unit_price",
    "line_total",
    "has_calculation_mismatch",
)


class PartyColumns(NamedTuple):
    """Column names for an invoice party (vendor or customer)."""

    name: str
    address: str
    id: str


VENDOR = PartyColumns("vendor_name", "vendor_address", "vendor_id")
CUSTOMER = PartyColumns("customer_name", "customer_address", "customer_id")
PARTIES = (VENDOR, CUSTOMER)


def conform_headers(headers: DataFrame) -> DataFrame:
    """Cast header dates and amounts and add the two quality flags, preserving every row.

    ``total`` becomes ``total_amount``. Also supports streaming DataFrames.
    """
    return headers.withColumns(invoice_conversions() | _header_flags()).drop("total")


def conform_lines(lines: DataFrame) -> DataFrame:
    """Cast line amounts to decimal and add ``has_calculation_mismatch``, preserving every row."""
    return lines.withColumns(_line_conversions())


def has_issues() -> Column:
    """Return a predicate matching conformed headers with a missing total or failed extraction."""
    return expr("is_total_missing OR is_extraction_failed")


def get_distinct_parties(headers: DataFrame, party: PartyColumns) -> DataFrame:
    """Return distinct (name, address) pairs, dropping null names but keeping null addresses."""
    return (
        headers.select(party.name, party.address).dropna(subset=party.name).distinct()
    )


def build_party_dimension(headers: DataFrame, party: PartyColumns) -> DataFrame:
    """Build the vendor or customer dimension, with a surrogate key per (name, address) pair."""
    return with_surrogate_id(
        get_distinct_parties(headers, party), [party.name, party.address], party.id
    )


def build_silver_invoices(
    headers: DataFrame, vendors: DataFrame, customers: DataFrame
) -> DataFrame:
    """Conform the headers and look up their vendor and customer ids.

    The join key is the name alone, so a name with several addresses fans out its invoices to one
    row per address. ``integrity.find_key_violations`` lists such names.
    """
    invoices = conform_headers(headers)
    for party, dimension in ((VENDOR, vendors), (CUSTOMER, customers)):
        invoices = lookup_join(
            invoices, dimension.select(party.name, party.id), party.name
        )
    return invoices.selectExpr(*INVOICE_COLUMNS, "extracted_at AS processed_at")


def silver_line_items(lines: DataFrame) -> DataFrame:
    """Conform the extracted lines, keeping duplicates and orphan lines with no header."""
    return conform_lines(lines).selectExpr(
        *LINE_COLUMNS, "extracted_at AS processed_at"
    )


@cache
def invoice_conversions() -> dict[str, Column]:
    """Return type conversions for the fields shared by extracted headers and issuer records."""
    return {
        "invoice_date": parse_date("invoice_date"),
        "subtotal": to_money("subtotal"),
        "tax_amount": to_money("tax_amount"),
        "total_amount": to_money("total"),
        "currency": coalesce("currency", lit(statuses.DEFAULT_CURRENCY)),
    }


@cache
def _header_flags() -> dict[str, Column]:
    return {
        "is_total_missing": isnull("total"),
        "is_extraction_failed": col("extraction_status").eqNullSafe(statuses.FAILED),
    }


@cache
def _line_conversions() -> dict[str, Column]:
    """Return the decimal casts and the mismatch flag, which is computed on unrounded values."""
    mismatch = expr(
        f"(abs(quantity * unit_price - line_total) > {AMOUNT_TOLERANCE}D) IS TRUE"
    )
    amounts = {
        name: to_money(name) for name in ("quantity", "unit_price", "line_total")
    }
    return amounts | {"has_calculation_mismatch": mismatch}
