"""Incremental loads match a full rebuild, even when batches are out of order or interrupted."""

import pytest

from billfold.incremental import queries
from billfold.incremental.batches import iter_yearly_batches
from billfold.incremental.monthly import MonthlySpend
from billfold.incremental.readings import LatestInvoices, LatestLines
from billfold.sources.progress import ProgressStore
from billfold.sources.tables import read_headers, read_table
from tests.builders import make_header, line, parse_utc
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.failures import stopped_at


@pytest.mark.parametrize(
    ("kind", "source", "definition"),
    [
        (LatestInvoices, "extracted_invoices", "upsert_latest_invoices"),
        (LatestLines, "extracted_line_items", "replace_invoice_lines"),
    ],
)
def test_handles_out_of_order_interrupted_and_replayed_batches(
    spark, awkward_dir, tmp_path, kind, source, definition
):
    source_df = read_table(spark, awkward_dir, source)
    older_batch, newer_batch = (
        (str(year), batch_df) for year, batch_df in iter_yearly_batches(source_df)
    )
    table = kind(spark, str(tmp_path))
    table.load(*newer_batch)
    rows_before_failure = table.read().collect()

    with stopped_at(ProgressStore, "write"):
        table.load(*older_batch)
    table = kind(spark, str(tmp_path))
    assert_same_rows(table.read().collect(), rows_before_failure)

    table.load(*older_batch)
    table.load(*newer_batch)
    assert_matches_definition(table.read(), awkward_dir, definition)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("batch").collect(),
        [row for row in source_df.collect() if not row.invoice_number],
    )


def test_newer_extraction_replaces_all_lines_despite_line_number_gaps(spark, given):
    older_lines = [line("INV-1", number) for number in range(1000)]
    newer_lines = [
        line("INV-1", number, extracted_at=parse_utc("2025-04-01"))
        for number in (5, 2**33 + 9000)
    ]
    latest_df = queries.replace_invoice_lines(
        spark, given(extracted_line_items=older_lines + newer_lines * 2)
    )
    assert sorted(row.line_number for row in latest_df.collect()) == [5, 2**33 + 9000]


def test_extending_vendor_dimension_preserves_surrogate_keys(spark, any_dir, tmp_path):
    snapshots_df = queries.extend_vendor_dimension(spark, any_dir, str(tmp_path))
    assert_matches_definition(
        snapshots_df.drop("vendor_id"), any_dir, "vendor_entries_by_load"
    )

    rows = snapshots_df.collect()
    key_mappings = {
        ((row.vendor_name, row.vendor_address), row.vendor_id) for row in rows
    }
    assert (
        len(key_mappings)
        == len(dict(key_mappings))
        == len({row.vendor_id for row in rows})
    )
    assert all(row.vendor_id > 0 for row in rows)

    assert_same_rows(
        queries.extend_vendor_dimension(spark, any_dir, str(tmp_path)).collect(), rows
    )


def test_late_invoice_idempotently_restates_only_its_month(spark, given, tmp_path):
    output_path = str(tmp_path / "spend")
    on_time_headers = [
        make_header("INV-1", invoice_date="2025-02-10"),
        make_header("INV-2"),
    ]
    queries.restate_late_months(
        spark, given(extracted_invoices=on_time_headers), output_path
    )
    spend_table = MonthlySpend(spark, output_path)
    files_at_close = set(spend_table.read().inputFiles())

    data_dir = given(
        extracted_invoices=[make_header("INV-3", extracted_at=parse_utc("2025-07-01"))]
        * 2
    )
    queries.restate_late_months(spark, data_dir, output_path)
    restated_df = queries.restate_late_months(spark, data_dir, output_path)
    expected = [(1, 110, 1, 110, False), (1, 110, 2, 220, True)]
    assert [row[2:] for row in sorted(restated_df.collect())] == expected
    (unchanged_file,) = files_at_close & set(spend_table.read().inputFiles())
    assert "2025-02-01" in unchanged_file


def test_retry_completes_partially_written_load(spark, given, tmp_path):
    headers_df = read_headers(spark, given(extracted_invoices=[make_header()]))
    spend_table = MonthlySpend(spark, str(tmp_path / "spend"))
    with stopped_at(type(headers_df.write), "parquet", call=2):
        spend_table.load(headers_df)
    spend_table.load(headers_df)
    assert [
        (row.invoice_count, row.total_spend) for row in spend_table.read().collect()
    ] == [(1, 110)]


def test_counts_late_arriving_invoice_extracted_before_period_close(
    spark, given, tmp_path
):
    output_path = str(tmp_path / "spend")
    queries.restate_late_months(
        spark, given(extracted_invoices=[make_header("INV-1")]), output_path
    )
    data_dir = given(
        extracted_invoices=[make_header("INV-2", extracted_at=parse_utc("2025-06-30"))]
    )
    (restated_row,) = queries.restate_late_months(
        spark, data_dir, output_path
    ).collect()
    assert restated_row[2:] == (1, 110, 2, 220, True)
