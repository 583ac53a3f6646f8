"""Schema definitions and validation for the input and bronze tables."""

from pyspark.sql import DataFrame

Schema = dict[str, str]

_PARTY_TYPE = "struct<name:string,address:string>"

INVOICE_DRAFTS: Schema = {
    "invoice_number": "string",
    "invoice_date": "date",
    "vendor": _PARTY_TYPE,
    "customer": _PARTY_TYPE,
    "line_items": "array<struct<description:string,quantity:int,unit_price:double>>",
    "tax_rate": "double",
    "currency": "string",
    "has_issue": "boolean",
}

INVOICE_FILES: Schema = {
    "file_name": "string",
    "content": "binary",
    "modified_at": "timestamp",
}

EXTRACTED_INVOICES: Schema = {
    "file_name": "string",
    "invoice_number": "string",
    "invoice_date": "string",
    "currency": "string",
    "vendor_name": "string",
    "vendor_address": "string",
    "customer_name": "string",
    "customer_address": "string",
    "subtotal": "double",
    "tax_rate_pct": "int",
    "tax_amount": "double",
    "total": "double",
    "extraction_status": "string",
    "extraction_confidence": "double",
    "extracted_at": "timestamp",
}

EXTRACTED_LINE_ITEMS: Schema = {
    "invoice_number": "string",
    "description": "string",
    "quantity": "double",
    "unit_price": "double",
    "line_total": "double",
    "line_number": "bigint",
    "extracted_at": "timestamp",
}

# Line items extracted by this library also include the source file name and are numbered per file.
BRONZE_LINE_ITEMS: Schema = {"file_name": "string", **EXTRACTED_LINE_ITEMS}

INVOICE_METADATA: Schema = {
    "invoice_number": "string",
    "invoice_date": "string",
    "vendor_name": "string",
    "customer_name": "string",
    "num_line_items": "int",
    "subtotal": "double",
    "tax_amount": "double",
    "total": "double",
    "currency": "string",
    "has_issue": "boolean",
}

MEASURE_REQUESTS: Schema = {
    "request_id": "bigint",
    "measure_name": "string",
    "filters": "array<struct<column_name:string,match_value:string>>",
}

INPUT_TABLES: dict[str, Schema] = {
    "invoice_drafts": INVOICE_DRAFTS,
    "invoice_files": INVOICE_FILES,
    "extracted_invoices": EXTRACTED_INVOICES,
    "extracted_line_items": EXTRACTED_LINE_ITEMS,
    "invoice_metadata": INVOICE_METADATA,
    "measure_requests": MEASURE_REQUESTS,
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def require_schema(df: DataFrame, schema: Schema, table: str) -> DataFrame:
    """Select the declared columns in order, raising if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'absent')}"
        for name, data_type in schema.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
    return df.selectExpr(*schema)
