"""Reconciliation of extracted invoices against the issuer's records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from billfold.plans import silver
from billfold.plans.current import get_latest_headers, get_latest_line_totals

# Maps each compared field to its conformed column, in reporting order.
COMPARED_FIELDS = {
    "invoice_date": "invoice_date",
    "vendor_name": "vendor_name",
    "customer_name": "customer_name",
    "currency": "currency",
    "subtotal": "subtotal",
    "tax_amount": "tax_amount",
    "total": "total_amount",
}
_SCORED_FIELDS = COMPARED_FIELDS | {
    "num_line_items": "num_line_items",
    "has_issue": "has_issue",
}


def conform_issuer_records(metadata: DataFrame) -> DataFrame:
    """Return each ``invoice_number`` with its conformed record in the ``issued`` struct."""
    conformed = metadata.withColumns(silver.invoice_conversions())
    return conformed.select(
        "invoice_number", struct(*_SCORED_FIELDS.values()).alias("issued")
    )


def list_mismatched_fields(left: Column, right: Column) -> Column:
    """Return the comma-separated compared fields that differ between two structs (null-safe)."""
    field_names = (
        when(~left[column].eqNullSafe(right[column]), field)
        for field, column in COMPARED_FIELDS.items()
    )
    return concat_ws(",", *field_names)


def reconcile(headers: DataFrame, metadata: DataFrame) -> DataFrame:
    """Find invoices missing on one side or whose latest header differs from the issuer's record."""
    columns = list(COMPARED_FIELDS.values())
    extracted = get_latest_headers(headers, *columns).select(
        "invoice_number", struct(*columns).alias("extracted")
    )
    findings = extracted.join(
        conform_issuer_records(metadata), "invoice_number", "full"
    ).select(
        "invoice_number",
        when(isnull("extracted"), "not_extracted")
        .when(isnull("issued"), "not_issued")
        .otherwise("differs")
        .alias("finding"),
        when(
            isnotnull("extracted") & isnotnull("issued"),
            list_mismatched_fields(col("issued"), col("extracted")),
        ).alias("differing_fields"),
        col("issued.total_amount").alias("issued_total"),
        col("extracted.total_amount").alias("extracted_total"),
    )
    return findings.filter("NOT differing_fields <=> ''")


def compute_field_accuracy(
    headers: DataFrame, lines: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Count correct, missing and wrong values per field, for invoices both issued and extracted."""
    flags = ("is_total_missing", "is_extraction_failed")
    joined = (
        get_latest_headers(headers, *COMPARED_FIELDS.values(), *flags)
        .join(conform_issuer_records(metadata), "invoice_number")
        .join(get_latest_line_totals(lines), "invoice_number", "left")
        .withColumns(
            {
                "num_line_items": coalesce("line_count", lit(0)),
                "has_issue": silver.has_issues(),
            }
        )
    )
    scores = ", ".join(f"""struct(
            '{field}' AS field_name,
            count(*) AS compared,
            count_if({column} <=> issued.{column}) AS correct,
            count_if({column} IS NULL AND issued.{column} IS NOT NULL) AS missing
        )""" for field, column in _SCORED_FIELDS.items())
    return (
        joined.selectExpr(f"array({scores}) AS scores")
        .select(inline_outer("scores"))
        .selectExpr(
            "*",
            "compared - correct - missing AS wrong",
            "try_divide(correct, compared) AS accuracy",
        )
    )
