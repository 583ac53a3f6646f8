"""Input tables sampled from small pools of edge-case values, so that collisions are frequent.

All names and malformed documents are synthetic test data.
"""

from datetime import date, timedelta
from math import inf, nan
from random import Random

from billfold.model.measures import MEASURES
from tests.builders import (
    make_draft,
    make_header,
    make_invoice_pdf,
    item,
    make_landed_file,
    line,
    make_pdf_bytes,
    make_measure_request,
    record,
    parse_utc,
)

INVOICE_NUMBERS = [
    f"INV-{number:05d}" for number in (*range(1, 60), 64, 70, 2**20, 2**20 + 2, 2**41)
]
EDGE_CASE_INVOICE_NUMBERS = [
    None,
    "",
    " ",
    "INV-",
    "INV-7",
    "inv-00003",
    "INV-00004\n",
    "INV-" + "9" * 19,
]
VENDORS = [
    None,
    "",
    " .,",
    "Alder Tools",
    "ALDER TOOLS",
    "Alder Tools.",
    "Alder Tool",
    "Élan Café",
    "ÉLAN CAFÉ",
    "Elan Café",
    "Cedar \U0001f332",
    "Cedar Ａ",
    "O'Hare \\ Sons",
]
CUSTOMERS = [None, "", "Birch Farm", "birch farm", "Dune School", "Yew \U0001f333"]
ADDRESSES = [None, "", "1 Mill Lane", "2 Pond Road", "3 Quay " + "far " * 300]
CURRENCIES = ["USD", "USD", "USD", "EUR", "usd", "", None]
ITEM_DESCRIPTIONS = [
    "Bench vice",
    "Bench vice",
    "Oak plank",
    "OAK PLANK",
    "Nails",
    "Glue \U0001f9f4",
    "",
]
AMOUNTS = [110.0, 110.0, 110.0, 19.99, 0.1, 1234567.89, -40.0]
EDGE_CASE_AMOUNTS = [
    None,
    None,
    0.0,
    -0.0,
    1.005,
    -2.675,
    0.004,
    nan,
    inf,
    -inf,
    1e16,
    3e17,
    9.5e15,
]
EDGE_CASE_DATES = [
    None,
    "",
    "soon",
    "2025",
    "2025-2",
    " 2025-1-5 ",
    "2025-03-31T23:00",
    "2025-01-31 noon",
    "2025-02-30",
    "31-01-2025",
    "2025/01/31",
    "20250131",
    "12025-01-01",
    "+2025-01-01",
    "-025-01-01",
    "2025-01-",
    "2025-01T",
    "2025-01-011",
    "2024-02-29",
    "2025-12-30",
]
RUN_TIMESTAMPS = [
    parse_utc("2024-12-31 23:59:59.999999"),
    parse_utc("2025-01-01 00:00"),
    parse_utc("2025-03-15 06:00"),
    parse_utc("2025-03-15 06:09"),
    parse_utc("2025-06-30 23:59:59.999999"),
    parse_utc("2025-07-01 00:00"),
    parse_utc("2025-11-05 12:00"),
]
LINE_DELAYS = [
    timedelta(0),
    timedelta(minutes=10),
    timedelta(minutes=10, microseconds=1),
]

DRAFT_FIELD_TEXTS = [
    None,
    "",
    "Alder Tools",
    "  padded\t",
    "A (B) \\ C",
    "ends in \\",
    "cut here) Tj (and go on",
    "two\nlines",
    "early\nendstream",
    "this | that",
    "Total Amount: 1.00",
    "Café € \U0001f332",
]
PDF_TEXT_LINES = [
    "",
    " ",
    "INVOICE",
    "Invoice Number: INV-00001",
    "Invoice Number:\tINV-00002\xa0",
    "Invoice Number:",
    "INVOICE NUMBER: INV-00003",
    "Invoice Date: 2025-03-14 10:30",
    "Currency: EUR",
    "\x85Vendor: Alder \\(North\\) \\\\\\( Tools",
    "Vendor: Caf\xe9 | Bar",
    "Vendor Address: 1 Mill\rLane",
    "Vendor Address: 2 Pond Road",
    "Customer: Birch Farm",
    "Customer Address:",
    "PO Number: 7",
    ": no label",
    "Subtotal: 1,234.50",
    "Subtotal: 9.00d",
    "Tax Rate: 7 %",
    "Tax Rate: 7.5%",
    "Tax Rate: 2147483648%",
    "Tax Amount: .5",
    "Tax Amount: NaN",
    "Total Amount: 1.5e2",
    "Total Amount: -5.",
    "Total Amount: 1.234,50",
    "Total Amount: MISSING",
    "--- Line Items ---",
    "--- Line Items --- | 1 | 2 | 3",
    "Nails | Qty: 3 | Unit Price: 1,000.00 | Total: 3,000.00",
    "Nails | Qty: 1,000 | Unit Price: 1.00 | Total: 1000.00",
    "Glue|2|+1.5|3|extra",
    " | Qty: Qty: 1 | Unit Price: 2 | Total:  2",
    "Saw | Qty: 1 | Unit Price: $9.00 | Total: 9.00",
    "Saw | Qty: 1 | Unit Price: 9.00 | Total:",
    "Saw | Qty: 1 |",
]


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all six input tables."""
    rng = Random(seed)
    return {
        "invoice_drafts": _generate_drafts(rng),
        "invoice_files": _files(rng),
        "extracted_invoices": _simulate_redelivery(rng, _headers(rng)),
        "extracted_line_items": _simulate_redelivery(rng, _lines(rng)),
        "invoice_metadata": _generate_records(rng),
        "measure_requests": _generate_measure_requests(rng),
    }


def _choose_usual_or_edge_case(rng: Random, typical_values: list, edge_cases: list):
    return rng.choice(edge_cases if rng.random() < 0.3 else typical_values)


def _simulate_redelivery(rng: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _headers(rng: Random) -> list[dict]:
    valid_dates = [
        str(date(2024, 12, 20) + timedelta(days))
        for days in (*range(110), *range(170, 200))
    ]
    headers = []
    for index in range(240):
        vendor = rng.choice(VENDORS)
        customer = rng.choice(CUSTOMERS)
        status = _choose_usual_or_edge_case(rng, ["SUCCESS"], ["PARTIAL", "FAILED"])
        headers.append(
            make_header(
                _choose_usual_or_edge_case(
                    rng, INVOICE_NUMBERS, EDGE_CASE_INVOICE_NUMBERS
                ),
                file_name=f"{rng.choice('aZＡ\U0001f332')}{index % 200}.pdf",
                invoice_date=_choose_usual_or_edge_case(
                    rng, valid_dates, EDGE_CASE_DATES
                ),
                currency=rng.choice(CURRENCIES),
                vendor_name=vendor,
                vendor_address=(
                    rng.choice(ADDRESSES) if index % 16 == 0 else f"{vendor} Yard"
                ),
                customer_name=customer,
                customer_address=(
                    rng.choice(ADDRESSES) if index % 80 == 0 else "2 Pond Road"
                ),
                subtotal=_choose_usual_or_edge_case(
                    rng, [100.0], AMOUNTS + EDGE_CASE_AMOUNTS
                ),
                tax_rate_pct=rng.choice([10, 10, 7, 0, -5, None]),
                tax_amount=_choose_usual_or_edge_case(
                    rng, [10.0, 10.01, -0.07], EDGE_CASE_AMOUNTS
                ),
                total=_choose_usual_or_edge_case(rng, AMOUNTS, EDGE_CASE_AMOUNTS),
                extraction_status=status,
                extraction_confidence=0.0 if status == "FAILED" else 0.95,
                extracted_at=RUN_TIMESTAMPS[index % len(RUN_TIMESTAMPS)],
            )
        )
    duplicate_invoices = [
        make_header(
            f"INV-{200 + index}", invoice_date=str(date(2025, 1, 1) + timedelta(days))
        )
        for index, days in enumerate([0, 0, 14, 28, 43, 50])
    ]
    return headers + duplicate_invoices


def _lines(rng: Random) -> list[dict]:
    return [
        line(
            (
                INVOICE_NUMBERS[0]
                if index % 3 == 0
                else _choose_usual_or_edge_case(
                    rng, INVOICE_NUMBERS, EDGE_CASE_INVOICE_NUMBERS
                )
            ),
            index // len(RUN_TIMESTAMPS) * 1500,
            description=_choose_usual_or_edge_case(
                rng, ITEM_DESCRIPTIONS, [f"Part {index}"]
            ),
            quantity=_choose_usual_or_edge_case(
                rng, [2.0, 3.0, 0.5], EDGE_CASE_AMOUNTS
            ),
            unit_price=_choose_usual_or_edge_case(
                rng, [50.0, 49.99, 10.0, 250.0, 250.01], EDGE_CASE_AMOUNTS
            ),
            line_total=_choose_usual_or_edge_case(
                rng, [100.0, 100.01, 33.33, -100.0], EDGE_CASE_AMOUNTS
            ),
            extracted_at=RUN_TIMESTAMPS[index % len(RUN_TIMESTAMPS)]
            + LINE_DELAYS[index // len(RUN_TIMESTAMPS) % 3],
        )
        for index in range(900)
    ]


def _generate_records(rng: Random) -> list[dict]:
    records = []
    for number in [*INVOICE_NUMBERS[5:], "INV-200", "INV-201", "INV-99999"]:
        has_issue = rng.random() < 0.2
        records.append(
            record(
                number,
                invoice_date=rng.choice(["2025-03-14", "2025-03-14", "2025-11-02"]),
                vendor_name=_choose_usual_or_edge_case(
                    rng, ["Alder Tools"], ["Élan Café", "Cedar X", "Cedar A"]
                ),
                num_line_items=rng.randrange(3),
                total=None if has_issue else 110.0,
                has_issue=has_issue,
            )
        )
    return records


def _generate_drafts(rng: Random) -> list[dict]:
    def generate_party() -> dict:
        return {
            "name": rng.choice(DRAFT_FIELD_TEXTS),
            "address": rng.choice(DRAFT_FIELD_TEXTS),
        }

    def generate_item() -> dict | None:
        quantity = _choose_usual_or_edge_case(rng, [1, 3, 7], [None, 0, -2, 2_000_000])
        price = _choose_usual_or_edge_case(
            rng, [50.0, 19.99], [None, nan, inf, 0.0, -0.001, 1.005, 0.3349, 1e-7]
        )
        return _choose_usual_or_edge_case(
            rng, [item(rng.choice(DRAFT_FIELD_TEXTS), quantity, price)], [None]
        )

    random_drafts = [
        make_draft(
            number,
            vendor=generate_party(),
            customer=generate_party(),
            line_items=[generate_item() for _ in range(rng.choice([0, 1, 3, 6, 70]))],
            tax_rate=rng.choice([0.0, 0.07, 0.0825, 0.29, 0.575, -0.055]),
            currency=rng.choice(CURRENCIES),
            has_issue=rng.random() < 0.2,
        )
        for number in INVOICE_NUMBERS
    ]
    return [
        *random_drafts,
        *(
            make_draft(f"INV-{item_count}", line_items=[item()] * item_count)
            for item_count in (1, 33, 34)
        ),
    ]


def _files(rng: Random) -> list[dict]:
    valid_pdf = make_invoice_pdf()
    file_names = [
        "A.PDF",
        "a.txt",
        "a.pdf.tmp",
        "old/a.pdf",
        "a b.pdf",
        "a%20b.pdf",
        "_a.pdf",
        ".pdf",
    ]
    malformed_pdfs = [
        b"",
        b"no document",
        valid_pdf[:60],
        valid_pdf.replace(b"\n", b"\r\n"),
        b"stream\n\nendstream",
        b"stream\n\nendstream\n" + valid_pdf,
        b"stream\n" + bytes(range(256)) + b"\nendstream",
        b"stream\n(Invoice Number: INV-9)Tj () Tj (Vendor: Yew)\n\xa0Tj (open\nendstream",
        valid_pdf + make_invoice_pdf("INV-2"),
        make_pdf_bytes(),
        make_pdf_bytes("Invoice Number: INV-3", "Total Amount: 0"),
    ]
    random_pdfs = [
        make_pdf_bytes(*rng.choices(PDF_TEXT_LINES, k=rng.randrange(45)))
        for _ in range(80)
    ]
    return [
        *(make_landed_file(name, valid_pdf) for name in file_names),
        *(
            make_landed_file(f"{index}.pdf", content)
            for index, content in enumerate(malformed_pdfs + random_pdfs)
        ),
    ]


def _generate_measure_requests(rng: Random) -> list[dict]:
    values_by_column = {
        "Vendors.vendor_name": VENDORS,
        "Vendors.vendor_address": [*ADDRESSES, "Alder Tools Yard"],
        "Customers.customer_name": CUSTOMERS,
        "Invoices.currency": CURRENCIES,
        "Invoices.extraction_status": ["SUCCESS", "PARTIAL", "FAILED", "failed"],
        "Invoices.data_quality_status": ["Clean", "Has Issues", None],
        "Date.year": ["2025", "2024", "02025", "1999"],
        "Date.quarter_label": ["Q1 2025", "Q2 2025", "Q4 2024"],
        "Date.month_label": [
            "Jan 2025",
            "Feb 2025",
            "Mar 2025",
            "May 2025",
            "Dec 2025",
        ],
        "Line_Items.description": ITEM_DESCRIPTIONS,
    }
    random_requests = []
    for request_id, measure in enumerate(list(MEASURES) * 20):
        columns = rng.choices(list(values_by_column), k=rng.randrange(4))
        filters = [
            (column, rng.choice(values_by_column[column])) for column in columns * 2
        ]
        random_requests.append(make_measure_request(request_id, measure, *filters))
    return [
        *random_requests,
        make_measure_request(-1, None),
        make_measure_request(-2, "total_spend"),
        make_measure_request(-3, "Total_Spend", ("Vendors.vendor_id", "1")),
        make_measure_request(-4, "Total_Spend", (None, "USD")),
        make_measure_request(-5, "Total_Spend") | {"filters": None},
        make_measure_request(-6, "Total_Spend") | {"filters": [None]},
    ]
