"""Tests for invoice rendering and extraction rules. The malformed documents are synthetic."""

import re
import time
from random import Random

import pytest

from billfold.documents import extraction, queries
from tests.builders import (
    add_rows,
    make_draft,
    make_invoice_pdf,
    item,
    make_landed_file,
    make_pdf_bytes,
)
from tests.comparison import assert_matches_definition

INVOICE_NUMBER_LINE = "Invoice Number: INV-1"
LINE_ITEMS_MARKER = "--- Line Items ---"
SAMPLE_ITEM_LINE = "Nails | Qty: 3 | Unit Price: 1.00 | Total: 3.00"

HEADER_CASES = {
    "escapes": (
        [INVOICE_NUMBER_LINE, r"Vendor: A \(B\) \\ C"],
        {"vendor_name": r"A (B) \ C"},
    ),
    "no number": (
        ["Vendor: A"],
        {"extraction_status": "FAILED", "extraction_confidence": 0.0},
    ),
    "empty number": (
        ["Invoice Number:"],
        {"invoice_number": "", "extraction_status": "SUCCESS"},
    ),
    "repeated label": (
        [INVOICE_NUMBER_LINE, "Vendor: A", "Vendor: B: C"],
        {"vendor_name": "B: C"},
    ),
    "label without colon": (
        [INVOICE_NUMBER_LINE, "Vendor: A", "Vendor"],
        {"vendor_name": "A"},
    ),
    "label in capitals": ([INVOICE_NUMBER_LINE, "VENDOR: A"], {"vendor_name": None}),
    "padding": (["\xa0Invoice Number:\t INV-1\x85"], {"invoice_number": "INV-1"}),
    "readable then not": (
        [INVOICE_NUMBER_LINE, "Subtotal: 4", "Subtotal: 5", "Subtotal: x"],
        {"subtotal": 5.0},
    ),
    "fractional rate": (
        [INVOICE_NUMBER_LINE, "Tax Rate: 7.5%"],
        {"tax_rate_pct": None},
    ),
    "thousands": ([INVOICE_NUMBER_LINE, "Total Amount: 1,234.50"], {"total": 1234.5}),
    "no total": (
        [INVOICE_NUMBER_LINE],
        {"total": None, "extraction_status": "SUCCESS"},
    ),
    "total withheld then given": (
        [INVOICE_NUMBER_LINE, "Total Amount: MISSING", "Total Amount: 9.00"],
        {"total": 9.0, "extraction_status": "PARTIAL", "extraction_confidence": 0.95},
    ),
    "total given then withheld": (
        [INVOICE_NUMBER_LINE, "Total Amount: 9.00", "Total Amount: MISSING"],
        {"total": None, "extraction_status": "PARTIAL"},
    ),
}

# Each case is (document lines, expected invoice number per item, expected rejection reasons).
ITEM_CASES = {
    "before the marker": (
        [INVOICE_NUMBER_LINE, SAMPLE_ITEM_LINE, LINE_ITEMS_MARKER],
        [],
        [],
    ),
    "after the totals": (
        [INVOICE_NUMBER_LINE, LINE_ITEMS_MARKER, "Total Amount: 3", SAMPLE_ITEM_LINE],
        ["INV-1"],
        [],
    ),
    "number changes": (
        [
            LINE_ITEMS_MARKER,
            SAMPLE_ITEM_LINE,
            INVOICE_NUMBER_LINE,
            SAMPLE_ITEM_LINE,
            "Invoice Number: INV-2",
            SAMPLE_ITEM_LINE,
        ],
        [None, "INV-1", "INV-2"],
        [],
    ),
    "extra piece": (
        [INVOICE_NUMBER_LINE, LINE_ITEMS_MARKER, f"{SAMPLE_ITEM_LINE} | note"],
        ["INV-1"],
        [],
    ),
    "label with pipes": (
        [INVOICE_NUMBER_LINE, LINE_ITEMS_MARKER, "Vendor: A | 1 | 2 | 3"],
        [],
        [],
    ),
    "commas": (
        [INVOICE_NUMBER_LINE, LINE_ITEMS_MARKER, "A|1,000|1|1", "A|1|1,000|1,000"],
        ["INV-1"],
        ["quantity"],
    ),
    "unreadable": (
        [
            INVOICE_NUMBER_LINE,
            LINE_ITEMS_MARKER,
            "A | 1 | 2",
            f"A | {SAMPLE_ITEM_LINE}",
            "A|1|$2|3",
            "A|1|2|",
        ],
        [],
        ["too_few_pieces", "quantity", "unit_price", "line_total"],
    ),
}


@pytest.fixture(scope="module")
def extracted(spark, tmp_path_factory) -> dict[str, list]:
    cases = HEADER_CASES | ITEM_CASES
    files = [
        make_landed_file(f"{name}.pdf", make_pdf_bytes(*case[0]))
        for name, case in cases.items()
    ]
    data_dir = add_rows(tmp_path_factory.mktemp("cases"), invoice_files=files)
    return {
        "headers": queries.extract_invoice_headers(spark, data_dir).collect(),
        "items": sorted(queries.extract_line_items(spark, data_dir).collect()),
        "rejected": sorted(queries.rejected_item_lines(spark, data_dir).collect()),
    }


def get_case_rows(rows: list, case_name: str) -> list:
    return [row for row in rows if row.file_name == f"{case_name}.pdf"]


@pytest.mark.parametrize("name", HEADER_CASES)
def test_header_extraction_rule(extracted, name):
    (header,) = get_case_rows(extracted["headers"], name)
    expected = HEADER_CASES[name][1]
    assert {field: header[field] for field in expected} == expected


@pytest.mark.parametrize("name", ITEM_CASES)
def test_line_item_extraction_rule(extracted, name):
    _, invoice_numbers, rejection_reasons = ITEM_CASES[name]
    items = get_case_rows(extracted["items"], name)
    assert [(row.line_number, row.invoice_number) for row in items] == list(
        enumerate(invoice_numbers, 1)
    )
    assert [
        row.reason for row in get_case_rows(extracted["rejected"], name)
    ] == rejection_reasons


def test_render_extract_round_trip_preserves_invoice(spark, given):
    vendor = {"name": r"Élan (Nord) \ Söhne", "address": "1: Mill Lane"}
    items = [item("Oak plank (box of 12)", 3, 19.99), item("Credit", -1, 5.0)]
    data_dir = given(
        invoice_drafts=[make_draft(vendor=vendor, line_items=items, tax_rate=0.07)]
    )
    parsed_df = extraction.parse(queries.render_invoice_files(spark, data_dir))

    parties = (*vendor.values(), "Birch Farm", "2 Pond Road")
    amounts = (54.97, 7, 3.85, 58.82)
    assert extraction.extract_headers(parsed_df).collect() == [
        ("INV-1.pdf", "INV-1", "2025-03-14", "USD", *parties, *amounts, "SUCCESS", 0.95)
    ]
    assert extraction.line_items(parsed_df).collect() == [
        ("INV-1.pdf", 1, "INV-1", "Oak plank (box of 12)", 3.0, 19.99, 59.97),
        ("INV-1.pdf", 2, "INV-1", "Credit", -1.0, 5.0, -5.0),
    ]


def test_rendered_files_are_valid_pdfs_containing_page_stream(spark, awkward_dir):
    pages_df = queries.render_invoice_pages(spark, awkward_dir).select(
        "file_name", "page"
    )
    files = dict(queries.render_invoice_files(spark, awkward_dir).collect())
    assert len(files) == pages_df.count()

    for file_name, page in pages_df.collect():
        content, stream = bytes(files[file_name]), page.encode("latin-1")
        assert content.startswith(b"%PDF-1.4\n")
        assert (
            b"<< /Length %d >>\nstream\n%b\nendstream\n" % (len(stream), stream)
            in content
        )

        xref_table = content[
            int(re.search(rb"startxref\n(\d+)\n%%EOF\n\Z", content)[1]) :
        ]
        assert xref_table.startswith(b"xref\n0 6\n")
        offsets = map(int, re.findall(rb"(\d{10}) 00000 n \n", xref_table))
        assert [content[offset : offset + 7] for offset in offsets] == [
            b"%d 0 obj" % n for n in range(1, 6)
        ]


def test_page_overflow_truncates_total_line_first(spark, given):
    data_dir = given(
        invoice_drafts=[
            make_draft(f"INV-{n}", line_items=[item()] * n) for n in (33, 34)
        ]
    )
    results = sorted(queries.render_extract_round_trip(spark, data_dir).collect())
    assert [(row.extracted_items, row.amounts_kept) for row in results] == [
        (33, True),
        (34, False),
    ]


@pytest.mark.parametrize(
    "name", ["extract_document_lines", "extract_invoice_headers", "extract_line_items"]
)
def test_extraction_matches_sql_definition_on_fuzzed_files(spark, given, name):
    rng = Random(0)
    syntax_tokens = [
        "(",
        ")",
        ") Tj\n(",
        ") Tj\n(",
        ")Tj",
        "\\",
        "\n",
        "\r",
        " ",
        "\xa0",
        "\x85",
        "é",
    ]
    text_tokens = [
        LINE_ITEMS_MARKER,
        SAMPLE_ITEM_LINE,
        "Invoice Number:",
        "Subtotal:",
        "Total Amount:",
        "Qty: ",
        *"|:,.-1e",
    ]
    fragments = [
        *syntax_tokens,
        *text_tokens,
        *(f") Tj\n({token}" for token in text_tokens),
    ] * 9 + ["\nendstream"]

    def make_fuzzed_stream() -> bytes:
        body = "".join(rng.choices(fragments, k=rng.randrange(90)))
        return f"stream\n{body}\nendstream".encode("latin-1")

    data_dir = given(
        invoice_files=[
            make_landed_file(f"{index}.pdf", make_fuzzed_stream())
            for index in range(3000)
        ]
    )
    assert_matches_definition(getattr(queries, name)(spark, data_dir), data_dir, name)


def test_large_and_pathological_files_are_fully_parsed_in_linear_time(spark, given):
    size = 300_000
    files = {
        "many items": make_pdf_bytes(
            INVOICE_NUMBER_LINE,
            LINE_ITEMS_MARKER,
            *[SAMPLE_ITEM_LINE] * 20_000,
            "Total Amount: 1",
        ),
        "never closed": b"stream\n" * size,
        "open brackets": b"stream\n" + b"(" * size + b"\n" + make_invoice_pdf(),
        "closed brackets": b"stream\n(" + b") " * size + b"\n" + make_invoice_pdf(),
        "padding": make_pdf_bytes(f"Total Amount:{' ' * size}2{' ' * size}"),
        "many numbers": make_pdf_bytes(
            LINE_ITEMS_MARKER,
            *[INVOICE_NUMBER_LINE, SAMPLE_ITEM_LINE] * 40_000,
            "Total Amount: 3",
        ),
    }
    data_dir = given(
        invoice_files=[
            make_landed_file(f"{name}.pdf", data) for name, data in files.items()
        ]
    )

    start_time = time.monotonic()
    headers_df = queries.extract_invoice_headers(spark, data_dir)
    totals = dict(headers_df.select("file_name", "total").collect())
    assert [totals[f"{name}.pdf"] for name in files] == [
        1.0,
        None,
        110.0,
        110.0,
        2.0,
        3.0,
    ]
    item_counts_df = (
        queries.extract_line_items(spark, data_dir).groupBy("invoice_number").count()
    )
    assert item_counts_df.collect() == [("INV-1", 60_002)]
    assert time.monotonic() - start_time < 60


def test_total_is_exact_for_very_large_and_very_small_prices(spark, given):
    items = [
        item(quantity=1, unit_price=1e20),
        item(quantity=3, unit_price=0.0016666666666666666),
    ]
    text_df = queries.render_invoice_text(
        spark, given(invoice_drafts=[make_draft(line_items=items)])
    )
    assert text_df.collect()[-1].line == "Total Amount: 110000000000000000000.00"


def test_decimal_overflow_error_includes_invoice_number(spark, given):
    data_dir = given(
        invoice_drafts=[make_draft("INV-7", line_items=[item(unit_price=1e40)])]
    )
    with pytest.raises(Exception, match="The amounts of INV-7 are too large"):
        queries.render_invoice_text(spark, data_dir).collect()
