"""Test queries on small inputs against hand-calculated expected values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from billfold.catalogue import all_queries
from tests.builders import RUN_TIMESTAMP, make_header, line

LATER_RUN_TIMESTAMP = RUN_TIMESTAMP + timedelta(hours=6)


@pytest.fixture
def run(spark, given):
    """Run a named query on the given headers and lines and return its rows as a set."""

    def run_query(
        query_name: str, headers: list[dict] = (), lines: list[dict] = ()
    ) -> set[tuple]:
        input_dir = given(
            extracted_invoices=list(headers), extracted_line_items=list(lines)
        )
        rows = [
            tuple(row) for row in all_queries()[query_name](spark, input_dir).collect()
        ]
        assert len(rows) == len(set(rows))
        return set(rows)

    return run_query


def make_dated_header(invoice_date: str, total: float, **overrides) -> dict:
    return make_header(
        f"INV-{invoice_date}-{total}",
        invoice_date=invoice_date,
        total=total,
        **overrides,
    )


def test_spend_mom_by_period_compares_dates_shifted_back_one_month(run):
    # The calendar runs from Friday 31 January to Tuesday 1 April.
    daily_spend = {
        "01-31": 1,
        "02-03": 2,
        "02-28": 4,
        "03-01": 8,
        "03-31": 16,
        "04-01": 32,
    }
    rows = run(
        "spend_mom_by_period",
        [
            make_dated_header(f"2025-{day}", float(total))
            for day, total in daily_spend.items()
        ],
    )
    metrics_by_period = {label: tuple(metrics) for _, label, *metrics in rows}
    assert len(metrics_by_period) == 2 + 1 + 7 + 1
    assert metrics_by_period["Q1 2025"] == (8 + 16, 1 + 2 + 4, pytest.approx(17 / 7))
    assert metrics_by_period["Q2 2025"] == (32, 8, 3.0)
    assert (
        metrics_by_period["2025"]
        == metrics_by_period["all"]
        == (32, 15, pytest.approx(17 / 15))
    )
    # Monday 3 March shifts to 3 February, and Monday 31 March to 28 February.
    assert metrics_by_period["Monday"] == (24, 2 + 4, 3.0)
    # The last Friday is 28 March, which shifts to 28 February.
    assert metrics_by_period["Friday"] == (8, 4, 1.0)
    assert metrics_by_period["Thursday"] == (8, None, None)


def test_spend_mom_by_vendor_compares_previous_month_even_if_empty(run):
    headers = [
        make_dated_header("2025-01-01", 100.0),
        make_dated_header("2025-03-05", 40.0),
        make_dated_header("2025-03-20", 60.0),
    ]
    headers += [
        make_dated_header("2025-04-10", 50.0),
        make_dated_header("2025-04-02", 7.0, vendor_name=None),
    ]
    assert run("spend_mom_by_vendor", [*headers, make_dated_header("soon", 999.0)]) == {
        ("Alder Tools", date(2025, 1, 1), 100, None, None),
        ("Alder Tools", date(2025, 2, 1), None, 100, -1.0),
        ("Alder Tools", date(2025, 3, 1), 100, None, None),
        ("Alder Tools", date(2025, 4, 1), 50, 40, 0.25),
        (None, date(2025, 4, 1), 7, None, None),
    }


def test_double_billing_chains_break_on_gaps_over_fourteen_days(run):
    invoice_dates = {
        "A": "03-01",
        "B": "03-15",
        "C": "03-15",
        "D": "03-30",
        "E": "03-31",
    }
    headers = [
        make_header(number, invoice_date=f"2025-{day}")
        for number, day in invoice_dates.items()
    ]
    headers += [
        make_header("F", currency="EUR"),
        make_header("G", total=-5.0),
        make_header("H", total=-5.0),
    ]
    headers += [
        make_header("I"),
        make_header("I", total=110.01, extracted_at=LATER_RUN_TIMESTAMP),
    ]
    candidates = {row[:4] for row in run("double_billing_candidates", headers)}
    assert candidates == {("B", "A", "A", 14), ("C", "B", "A", 0), ("E", "D", "D", 1)}


def test_reverting_to_previous_address_creates_new_version(run):
    def make_address_header(invoice_number: str, day: int, address: str | None) -> dict:
        return make_header(
            invoice_number, invoice_date=f"2025-03-{day}", vendor_address=address
        )

    headers = [
        make_address_header("A", 1, "Old"),
        make_address_header("B", 5, "Old"),
        make_address_header("C", 9, "Old"),
        make_address_header("D", 9, "New"),
    ]
    headers += [
        make_address_header("E", 12, None),
        make_address_header("F", 20, "Old"),
        make_header("G", invoice_date="soon"),
    ]
    assert {row[1:] for row in run("vendor_address_history", headers)} == {
        (1, "Old", date(2025, 3, 1), date(2025, 3, 9), 2),
        (2, "New", date(2025, 3, 9), date(2025, 3, 20), 1),
        (3, "Old", date(2025, 3, 20), None, 1),
    }
    versions = {row[0]: row[5] for row in run("invoice_address_versions")}
    assert versions == {"A": 1, "B": 1, "C": 2, "D": 2, "E": 2, "F": 3, "G": None}


def test_missing_totals_are_derived_from_header_with_fallback_to_lines_and_tax_rate(
    run,
):
    null_amounts = {"total": None, "subtotal": None, "tax_amount": None}
    headers = [
        make_header("A"),
        make_header("B", total=None),
        make_header("C", **null_amounts, tax_rate_pct=5),
    ]
    headers += [
        make_header("D"),
        make_header("D", **null_amounts, extracted_at=LATER_RUN_TIMESTAMP),
    ]
    latest_lines = [
        line("C", 2, line_total=0.1, extracted_at=LATER_RUN_TIMESTAMP),
        line("C", 3, extracted_at=LATER_RUN_TIMESTAMP),
    ]
    assert run(
        "recover_missing_totals", headers, [line("C", 1), *latest_lines, *latest_lines]
    ) == {
        ("B", 100, "header", 10, "header", 110),
        ("C", Decimal("100.10"), "lines", Decimal("5.01"), "rate", Decimal("105.11")),
        ("D", None, None, None, None, None),
    }


def test_change_detection_compares_only_first_and_latest_extractions(run):
    headers = [
        make_header("A"),
        make_header(
            "A", total=120.0, vendor_name=None, extracted_at=LATER_RUN_TIMESTAMP
        ),
    ]
    headers += [
        make_header("B"),
        make_header("B", total=1.0, extracted_at=RUN_TIMESTAMP + timedelta(hours=1)),
    ]
    headers += [make_header("B", currency=None, extracted_at=LATER_RUN_TIMESTAMP)]
    changes = {(*row[:2], *row[4:]) for row in run("changed_readings", headers)}
    assert changes == {("A", "vendor_name,total", 110, 120)}


def test_line_mismatches_sum_overcharges_and_undercharges_separately(run):
    lines = [
        line("A", 1, line_total=103.0),
        *[line("A", 2, line_total=99.5)] * 2,
        line("A", 3),
    ]
    lines += [
        line("B", 4, line_total=1.0),
        line("B", 1, extracted_at=LATER_RUN_TIMESTAMP),
    ]
    lines += [line("unknown", 5, line_total=107.0)]
    assert run(
        "line_mismatches_by_vendor", [make_header("A"), make_header("B")], lines
    ) == {
        ("Alder Tools", "USD", 2, 1, 3, 0.5),
        (None, None, 1, 1, 7, 0),
    }


def test_second_address_fans_out_star_schema_but_not_vendor_spend_or_line_export(run):
    headers = [
        make_header("A"),
        make_header("B", vendor_address="9 Dock Road", total=40.0),
    ]
    headers += [
        make_header(
            "B", currency="EUR", total=None, extraction_status="PARTIAL", file_name="0"
        )
    ]
    lines = [line("A", 1), line("B", 2), line("unknown", 3)]
    assert run("extraction_status_counts", headers, lines) == {
        ("SUCCESS", 2, 0),
        ("PARTIAL", 1, 1),
    }
    assert run("quality_status_counts") == {("Clean", 4, 300), ("Has Issues", 2, None)}
    assert sum(row[-1] for row in run("spend_by_vendor_identity")) == 150
    assert {(row[0], row[7], row[9]) for row in run("model_line_export")} == {
        ("A", "Alder Tools", "USD"),
        ("B", "Alder Tools", None),
        ("unknown", None, None),
    }
