"""Tests for reports with no single expected output: tax allocation, estimates and the audit sample."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from fractions import Fraction

import pytest

from billfold.audits.queries import audit_sample
from billfold.reports import estimates, queries
from billfold.sources.tables import read_lines
from tests import awkward
from tests.builders import make_header, line
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    fetch_definition_rows,
    group_rows,
)


def assert_tax_is_allocated_exactly(spark, data_dir: str) -> None:
    allocated = queries.allocate_tax_to_lines(spark, data_dir)
    assert_matches_definition(allocated.drop("allocated_tax"), data_dir, "taxed_lines")
    assert dict(allocated.dtypes)["allocated_tax"] == "decimal(28,2)"

    for lines in group_rows(
        allocated.collect(), lambda row: row.invoice_number
    ).values():
        tax = lines[0].tax_amount
        net = sum(row.line_total or 0 for row in lines)
        for row in lines:
            if tax is None or net == 0 or row.line_total is None:
                assert row.allocated_tax is None
            else:
                exact_share = Fraction(tax) * Fraction(row.line_total) / Fraction(net)
                assert abs(Fraction(row.allocated_tax) - exact_share) < Fraction(1, 100)
        if tax is not None and net != 0:
            assert sum(row.allocated_tax or 0 for row in lines) == tax


def test_tax_allocation_is_exact_to_the_cent(spark, any_dir):
    assert_tax_is_allocated_exactly(spark, any_dir)


def test_tax_allocation_is_exact_when_invoice_spans_many_tasks(spark, given):
    lines = [line("INV-1", 9 * n, line_total=(n % 23 - 5) / 100) for n in range(10_000)]
    data_dir = given(
        extracted_invoices=[make_header(tax_amount=-77.77)], extracted_line_items=lines
    )
    assert_tax_is_allocated_exactly(spark, data_dir)


def test_tax_rounding_estimates_and_samples_are_independent_of_row_order(
    spark, awkward_dir, given
):
    reversed_dir = given(
        **{name: rows[::-1] for name, rows in awkward.generate_tables().items()}
    )
    for query in (
        queries.allocate_tax_to_lines,
        queries.approx_active_parties,
        audit_sample,
    ):
        assert_same_rows(
            query(spark, reversed_dir).collect(), query(spark, awkward_dir).collect()
        )


def test_active_party_estimates_are_within_five_percent(spark, sized_dir):
    dated_headers = [
        row
        for row in fetch_definition_rows(sized_dir, "conformed_headers")
        if row.invoice_date
    ]
    periods = {}
    for grain, date_format in {"month": "%Y-%m", "year": "%Y", "all": "all"}.items():
        for row in dated_headers:
            parties = (row.vendor_name, row.customer_name)
            periods.setdefault(
                (grain, row.invoice_date.strftime(date_format)), []
            ).append(parties)

    approx_counts = queries.approx_active_parties(spark, sized_dir).collect()
    assert sorted(row[:3] for row in approx_counts) == sorted(
        (*k, len(v)) for k, v in periods.items()
    )
    for row in approx_counts:
        pairs = set(periods[row[:2]])
        vendors, customers = (set(names) - {None} for names in zip(*pairs))
        exact_counts = (
            len(vendors),
            len(customers),
            sum(None not in pair for pair in pairs),
        )
        assert all(
            abs(approx - exact) <= max(0.05 * exact, 2)
            for approx, exact in zip(row[3:], exact_counts)
        )


def test_amount_quantiles_are_within_rank_error_bound(spark, sized_dir):
    invoices_with_total = (
        r
        for r in fetch_definition_rows(sized_dir, "star_invoices")
        if r.total_amount is not None
    )
    groups = group_rows(invoices_with_total, lambda row: (row.currency, row.year))
    approx_quantiles = queries.approx_amount_quantiles(spark, sized_dir).collect()
    assert len(approx_quantiles) == len(groups)

    for row in approx_quantiles:
        totals = sorted(
            invoice.total_amount for invoice in groups[row.currency, row.year]
        )
        assert row.invoice_count == len(totals) and row.p50 <= row.p90 <= row.p99
        for value, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            lower_rank = bisect_left(totals, value)
            upper_rank = bisect_right(totals, value)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.002) * len(totals) + 1
            assert upper_rank >= (quantile - 0.002) * len(totals) - 1


def test_frequent_descriptions_include_heavy_hitters_and_exclude_rare_values(
    spark, sized_dir
):
    counts = Counter(
        row.description for row in fetch_definition_rows(sized_dir, "silver_line_items")
    )
    total_lines = counts.total()
    reported = queries.approx_frequent_descriptions(spark, sized_dir).collect()

    frequent = {
        description
        for description, count in counts.items()
        if count >= 0.002 * total_lines
    }
    assert frequent <= {row.description for row in reported}
    for row in reported:
        assert (
            row.all_lines == total_lines
            and counts[row.description] >= 0.001 * total_lines
        )
        assert (
            abs(row.estimated_lines - counts[row.description]) <= 0.0005 * total_lines
        )


def test_audit_sample_selects_one_in_fifty_files_per_stratum(spark, sized_dir):
    extractions = sorted(
        fetch_definition_rows(sized_dir, "conformed_headers"),
        key=lambda r: r.extracted_at,
    )
    latest = {row.file_name: row for row in extractions}
    strata = group_rows(
        sorted(latest), lambda n: (latest[n].extraction_status, latest[n].currency)
    )
    sample = group_rows(audit_sample(spark, sized_dir).collect(), lambda row: row[2:4])
    assert sample.keys() == strata.keys()

    for stratum, files in strata.items():
        sampled_rows = sample[stratum]
        positions = {files.index(row.file_name) for row in sampled_rows}
        assert len(sampled_rows) == len(positions) == math.ceil(len(files) / 50)
        assert {row[4:] for row in sampled_rows} == {
            (len(files), len(files) / len(sampled_rows))
        }
        assert all(
            row.invoice_number == latest[row.file_name].invoice_number
            for row in sampled_rows
        )
        assert (
            len(sampled_rows) < 100
            or 0.35 < sum(positions) / len(positions) / len(files) < 0.65
        )


def test_cross_filter_accepts_any_vendor(spark, given):
    data_dir = given(
        extracted_invoices=[
            make_header(),
            make_header(),
            make_header("INV-2", vendor_name="Yew"),
        ]
    )
    assert sorted(queries.cross_filter_by_vendor(spark, data_dir, "Yew").collect()) == [
        ("customer_invoices", "Birch Farm", "Yew", 3, 1, 110),
        ("quality", "SUCCESS", "Yew", 3, 1, 110),
    ]


def test_frequent_descriptions_rejects_min_share_below_sketch_limit(spark, small_dir):
    with pytest.raises(ValueError, match="smallest share"):
        estimates.frequent_descriptions(read_lines(spark, small_dir), min_share=1e-5)
