"""Builders for test input rows. All companies, addresses and amounts are synthetic."""

import uuid
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from billfold.sources.schemas import INPUT_TABLES, to_ddl
from billfold.sources.tables import table_path


def parse_utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


RUN_TIMESTAMP = parse_utc("2025-03-15 06:00")


def make_header(number: str | None = "INV-1", **overrides) -> dict:
    """Build an extracted header whose amounts reconcile."""
    return {
        "file_name": f"{number}.pdf",
        "invoice_number": number,
        "invoice_date": "2025-03-14",
        "currency": "USD",
        "vendor_name": "Alder Tools",
        "vendor_address": "1 Mill Lane",
        "customer_name": "Birch Farm",
        "customer_address": "2 Pond Road",
        "subtotal": 100.0,
        "tax_rate_pct": 10,
        "tax_amount": 10.0,
        "total": 110.0,
        "extraction_status": "SUCCESS",
        "extraction_confidence": 0.95,
        "extracted_at": RUN_TIMESTAMP,
    } | overrides


def line(number: str | None, line_number: int, **overrides) -> dict:
    """Build an extracted line item whose total equals the subtotal from ``make_header``."""
    return {
        "invoice_number": number,
        "description": "Bench vice",
        "quantity": 2.0,
        "unit_price": 50.0,
        "line_total": 100.0,
        "line_number": line_number,
        "extracted_at": RUN_TIMESTAMP,
    } | overrides


def record(number: str = "INV-1", **overrides) -> dict:
    """Build an issuer metadata record that matches ``make_header``."""
    return make_header(number, num_line_items=1, has_issue=False) | overrides


def item(description: str | None = "Bench vice", quantity=2, unit_price=50.0) -> dict:
    return {"description": description, "quantity": quantity, "unit_price": unit_price}


def make_draft(number: str = "INV-1", **overrides) -> dict:
    """Build the draft whose extraction would yield the ``make_header`` and ``line`` rows."""
    return {
        "invoice_number": number,
        "invoice_date": date(2025, 3, 14),
        "vendor": {"name": "Alder Tools", "address": "1 Mill Lane"},
        "customer": {"name": "Birch Farm", "address": "2 Pond Road"},
        "line_items": [item()],
        "tax_rate": 0.1,
        "currency": "USD",
        "has_issue": False,
    } | overrides


def make_pdf_bytes(*text_lines: str) -> bytes:
    """Build a minimal PDF from the given text lines, which must already be escaped."""
    operators = "".join(f"({text}) Tj\n" for text in text_lines)
    return f"%PDF-1.4\nstream\nBT\n{operators}ET\nendstream\n%%EOF".encode("latin-1")


def make_invoice_pdf(number: str = "INV-1", vendor: str = "Alder Tools") -> bytes:
    """Build a complete invoice PDF with one line item."""
    return make_pdf_bytes(
        f"Invoice Number: {number}",
        "Invoice Date: 2025-03-14",
        f"Vendor: {vendor}",
        "--- Line Items ---",
        "Bench vice | Qty: 2 | Unit Price: 50.00 | Total: 100.00",
        "Total Amount: 110.00",
    )


def make_landed_file(name: str, content: bytes) -> dict:
    return {"file_name": name, "content": content, "modified_at": RUN_TIMESTAMP}


def make_measure_request(request_id: int, measure: str | None, *filters: tuple) -> dict:
    filter_entries = [
        {"column_name": column, "match_value": value} for column, value in filters
    ]
    return {
        "request_id": request_id,
        "measure_name": measure,
        "filters": filter_entries,
    }


def add_rows(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given input table; create other missing tables as empty."""
    assert set(tables) <= set(INPUT_TABLES)
    for name, schema in INPUT_TABLES.items():
        path = Path(table_path(str(folder), name))
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            arrow_schema = to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
            arrow_table = pa.Table.from_pylist(tables.get(name, []), arrow_schema)
            # Write and then rename, so a running stream never sees a partial file.
            pq.write_table(arrow_table, path / "_unfinished")
            (path / "_unfinished").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)
