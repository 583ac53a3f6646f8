"""Test that streaming results match the batch definitions across micro-batch splits and failures."""

from datetime import timedelta
from pathlib import Path

import pytest

from billfold.sources.merge_table import MergeTable
from billfold.sources.tables import stream_table
from billfold.streaming import queries
from billfold.streaming.current_spend import CurrentSpend
from billfold.streaming.documents import DocumentExtraction
from billfold.streaming.matching import HeaderLineMatch
from billfold.streaming.totals import ExtractionHealth, VendorMonthSpend
from tests import awkward
from tests.builders import (
    RUN_TIMESTAMP,
    make_header,
    make_invoice_pdf,
    make_landed_file,
    line,
)
from tests.comparison import assert_matches_definition
from tests.failures import stopped_at

HEADERS = "extracted_invoices"
LINES = "extracted_line_items"

# Query name -> (job class, input tables, merges per micro-batch).
JOBS = {
    "stream_extract_documents": (DocumentExtraction, ["invoice_files"], 0),
    "stream_vendor_month_spend": (VendorMonthSpend, [HEADERS], 1),
    "stream_extraction_health": (ExtractionHealth, [HEADERS], 1),
    "stream_current_spend": (CurrentSpend, [HEADERS], 2),
    "stream_header_line_match": (HeaderLineMatch, [HEADERS, LINES], 2),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_recovers_from_failure_at_each_write(
    spark, given, awkward_dir, tmp_path, name
):
    job_class, sources, merge_count = JOBS[name]
    tables = awkward.generate_tables()

    def append_batch(batch_index: int) -> str:
        return given(**{source: tables[source][batch_index::3] for source in sources})

    def catch_up(input_dir: str):
        job = job_class(spark, str(tmp_path / "job"))
        return job.catch_up(
            *(stream_table(spark, input_dir, source) for source in sources)
        )

    catch_up(append_batch(0))
    input_dir = append_batch(1)
    for merge_number in range(1, merge_count + 1):
        with stopped_at(MergeTable, "merge", merge_number):
            catch_up(input_dir)
    with stopped_at(job_class, "write_batch", after=True):
        catch_up(input_dir)

    catch_up(input_dir)
    assert_matches_definition(catch_up(append_batch(2)), awkward_dir, name)


def test_newer_extraction_supersedes_older_extraction(spark, given, tmp_path):
    def ingest_header(offset_hours: int, **overrides) -> list:
        header = make_header(
            extracted_at=RUN_TIMESTAMP + timedelta(hours=offset_hours), **overrides
        )
        input_dir = given(extracted_invoices=[header])
        return queries.stream_current_spend(
            spark, input_dir, str(tmp_path / "job")
        ).collect()

    assert ingest_header(0) == [("Birch Farm", "USD", 1, 110)]
    assert ingest_header(6, total=None) == [("Birch Farm", "USD", 1, None)]
    assert ingest_header(18, customer_name=None, currency="EUR") == [
        (None, "EUR", 1, 110)
    ]
    assert ingest_header(12, total=1.0) == [(None, "EUR", 1, 110)]


def test_lines_match_header_regardless_of_arrival_order(spark, given, tmp_path):
    def ingest_batch(**rows_by_table) -> list:
        matched_df = queries.stream_header_line_match(
            spark, given(**rows_by_table), str(tmp_path / "job")
        )
        return [(row.line_count, row.line_sum) for row in matched_df.collect()]

    window_end, past_window_end = (
        RUN_TIMESTAMP + timedelta(minutes=10, seconds=seconds) for seconds in (0, 1)
    )
    boundary_lines = [
        line("INV-1", 2, extracted_at=timestamp)
        for timestamp in (window_end, past_window_end)
    ]
    assert ingest_batch(extracted_line_items=[line("INV-1", 1)]) == []
    assert ingest_batch(extracted_invoices=[make_header()]) == [(1, 100)]
    assert ingest_batch(extracted_line_items=[line("INV-1", 1), *boundary_lines]) == [
        (2, 200)
    ]


def test_chained_streams_do_not_double_count_after_replay(spark, given, tmp_path):
    bronze_dir = str(tmp_path / "bronze")
    totals_dir = str(tmp_path / "totals")

    def refresh_invoice_count() -> int:
        return (
            queries.stream_vendor_month_spend(spark, bronze_dir, totals_dir)
            .first()
            .invoice_count
        )

    input_dir = given(
        invoice_files=[make_landed_file("INV-1.pdf", make_invoice_pdf("INV-1"))]
    )
    with stopped_at(DocumentExtraction, "write_batch", after=True):
        queries.stream_extract_documents(spark, input_dir, bronze_dir)
    assert refresh_invoice_count() == 1

    given(invoice_files=[make_landed_file("INV-2.pdf", make_invoice_pdf("INV-2"))])
    queries.stream_extract_documents(spark, input_dir, bronze_dir)
    assert refresh_invoice_count() == 2


def test_running_stream_processes_new_files(spark, given, tmp_path):
    job = VendorMonthSpend(spark, str(tmp_path / "job"))
    query = job.start(stream_table(spark, given(), HEADERS), interval="1 second")
    try:
        given(
            extracted_invoices=[
                make_header("INV-1"),
                make_header("INV-1"),
                make_header("INV-2", total=None),
            ]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row[2:] for row in job.result().collect()] == [(2, 1, 110)]


def test_stream_rewrites_only_affected_partition_after_state_grows(
    spark, given, tmp_path
):
    def ingest_and_list_files(*invoice_numbers: int) -> set[Path]:
        input_dir = given(
            extracted_invoices=[
                make_header(f"INV-{number}") for number in invoice_numbers
            ]
        )
        queries.stream_current_spend(spark, input_dir, str(tmp_path / "job"))
        return set((tmp_path / "job" / "readings").rglob("*.parquet"))

    ingest_and_list_files(1)
    existing_files = ingest_and_list_files(*range(500_000, 12_000_000, 500_000))
    (rewritten_dir,) = {
        file.parent for file in ingest_and_list_files(7_000_001) - existing_files
    }
    assert spark.read.parquet(str(rewritten_dir)).count() == 3


def test_deduplication_store_reads_only_month_partitions_in_batch(
    spark, given, tmp_path
):
    def ingest_and_count_invoices(*headers: dict) -> int:
        input_dir = given(extracted_invoices=list(headers))
        return queries.stream_vendor_month_spend(
            spark, input_dir, str(tmp_path / "job")
        ).first()[2]

    assert (
        ingest_and_count_invoices(
            make_header("INV-1"),
            make_header("INV-2", extracted_at=RUN_TIMESTAMP + timedelta(31)),
        )
        == 2
    )
    (april_file,) = (tmp_path / "job").rglob("month=2025-04-01/*.parquet")
    april_file.write_bytes(b"damaged for the test")
    assert (
        ingest_and_count_invoices(
            make_header("INV-1"),
            make_header("INV-3", extracted_at=RUN_TIMESTAMP + timedelta(62)),
        )
        == 3
    )
