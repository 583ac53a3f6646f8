"""Tests for batch job outputs and rerun behaviour."""

import logging
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from billfold.audits.queries import (
    extraction_field_accuracy,
    header_line_reconciliation,
)
from billfold.documents import queries as documents
from billfold.incremental.queries import replace_invoice_lines
from billfold.jobs import build, end_to_end, extract, issue, queries
from billfold.plans import integrity
from billfold.plans import queries as layers
from billfold.plans.star import StoredStarSchema
from billfold.reports.queries import allocate_tax_to_lines
from billfold.session import with_settings
from billfold.sources.schemas import (
    BRONZE_LINE_ITEMS,
    EXTRACTED_INVOICES,
    INVOICE_METADATA,
    SchemaMismatchError,
)
from billfold.sources.tables import read_headers, read_lines, read_table, table_path
from billfold.sources.warehouse import CatalogWarehouse, FolderWarehouse
from billfold.streaming.queries import stream_header_line_match
from tests import awkward
from tests.builders import (
    make_draft,
    make_header,
    make_invoice_pdf,
    item,
    make_landed_file,
    line,
    make_pdf_bytes,
)
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.failures import stopped_at


@pytest.fixture
def open_warehouse(spark, tmp_path):
    return lambda: FolderWarehouse(spark, str(tmp_path / "warehouse"))


def read_files(directory: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in directory.iterdir()}


def test_reissuing_overwrites_files_and_metadata(
    spark, awkward_dir, tmp_path, open_warehouse
):
    drafts_df = read_table(spark, awkward_dir, "invoice_drafts")
    output_dir = tmp_path / "new" / "issued"
    previous_drafts_df = drafts_df.withColumn("has_issue", ~drafts_df.has_issue)
    issue.issue_documents(previous_drafts_df, str(output_dir), open_warehouse())
    report = issue.issue_documents(drafts_df, str(output_dir), open_warehouse())

    assert report == (drafts_df.count(), drafts_df.filter("has_issue").count())
    assert read_files(output_dir) == dict(
        documents.render_invoice_files(spark, awkward_dir).collect()
    )
    metadata_df = open_warehouse().read(issue.METADATA_TABLE)
    assert dict(metadata_df.dtypes) == INVOICE_METADATA
    assert_matches_definition(metadata_df, awkward_dir, "issue_invoice_documents")


def test_loads_landing_directory_into_bronze(awkward_dir, tmp_path, open_warehouse):
    landing_dir = tmp_path / "landing"
    for file in awkward.generate_tables()["invoice_files"]:
        path = landing_dir / file["file_name"]
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(file["content"])

    extract.load_bronze(str(landing_dir), open_warehouse())
    summary = extract.load_bronze(str(landing_dir), open_warehouse()).collect()

    headers_df, lines_df = map(
        open_warehouse().read, (extract.HEADERS_TABLE, extract.LINES_TABLE)
    )
    assert (dict(headers_df.dtypes), dict(lines_df.dtypes)) == (
        EXTRACTED_INVOICES,
        BRONZE_LINE_ITEMS,
    )
    assert_matches_definition(
        headers_df.drop("extracted_at"), awkward_dir, "extract_invoice_headers"
    )
    assert_matches_definition(
        lines_df.select(
            documents.extract_line_items(lines_df.sparkSession, awkward_dir).columns
        ),
        awkward_dir,
        "extract_line_items",
    )
    assert (
        len({row.extracted_at for row in headers_df.collect() + lines_df.collect()})
        == 1
    )
    assert sum(row.documents for row in summary) == headers_df.count()
    assert sum(row.line_items for row in summary) == lines_df.count()


def test_every_file_is_either_accepted_or_quarantined(
    spark, awkward_dir, open_warehouse
):
    warehouse = open_warehouse()
    queries.quarantine_documents(spark, awkward_dir, warehouse.location)
    files = {
        file["file_name"]: file["content"]
        for file in awkward.generate_tables()["invoice_files"]
    }
    quarantined = warehouse.read(extract.QUARANTINED_TABLE).collect()
    accepted = warehouse.read(extract.ACCEPTED_TABLE).collect()

    assert sorted(row.file_name for row in quarantined + accepted) == sorted(files)
    assert all(row.content == files[row.file_name] for row in quarantined)
    assert len({row.reason for row in quarantined}) == 7


def test_rebuild_fully_overwrites_silver_and_gold_tables(
    spark, small_dir, awkward_dir, open_warehouse, caplog
):
    warehouse = open_warehouse()
    queries.build_silver_and_gold(spark, small_dir, warehouse.location)
    with caplog.at_level(logging.INFO, "billfold"):
        queries.build_silver_and_gold(spark, awkward_dir, warehouse.location)
    assert "Has Issues" in caplog.text and "invoice_metadata has" in caplog.text

    gold_to_silver = {
        "gold_dim_vendor": "silver_vendors",
        "gold_dim_customer": "silver_customers",
    }
    for table in build.SILVER_TABLES + build.GOLD_TABLES:
        expected_df = getattr(layers, gold_to_silver.get(table, table))(
            spark, awkward_dir
        )
        assert_same_rows(warehouse.read(table).collect(), expected_df.collect())

    integrity_df = integrity.relationship_integrity(StoredStarSchema(warehouse))
    assert integrity_df.filter(
        "relationship LIKE 'invoice%' AND unmatched + ambiguous > 0"
    ).isEmpty()


def test_detects_orphaned_foreign_keys_in_fact_table(spark, given, open_warehouse):
    warehouse = open_warehouse()
    queries.build_silver_and_gold(
        spark, given(extracted_invoices=[make_header()]), warehouse.location
    )
    warehouse.overwrite(
        "gold_dim_customer", warehouse.read("silver_customers").limit(0)
    )
    with pytest.raises(build.OrphanedKeyError):
        build.check_ids(warehouse)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_catalog_tables_can_be_queried_with_sql(spark, given, table_format):
    data_dir = given(
        extracted_invoices=[make_header()], extracted_line_items=[line("INV-1", 1)]
    )
    database = f"billing_{table_format}"
    warehouse = CatalogWarehouse(spark, database, table_format)
    build.build_layers(
        read_headers(spark, data_dir), read_lines(spark, data_dir), warehouse
    )
    spend_df = spark.sql(f"""
        SELECT vendor_name, sum(total_amount)
        FROM {database}.gold_fact_invoices JOIN {database}.gold_dim_vendor USING (vendor_id)
        GROUP BY vendor_name
    """)
    assert spend_df.collect() == [("Alder Tools", 110)]


def test_pipeline_builds_report_from_drafts_and_passes_audit(
    spark, given, tmp_path, open_warehouse
):
    drafts = [
        make_draft("INV-1"),
        make_draft("INV-2", line_items=[item()] * 2, has_issue=True),
    ]
    issued_dir = str(tmp_path / "issued")
    drafts_df = read_table(spark, given(invoice_drafts=drafts), "invoice_drafts")
    issue.issue_documents(drafts_df, issued_dir, open_warehouse())
    report_df = end_to_end.run(issued_dir, open_warehouse())
    assert report_df.collect() == [("Alder Tools", 2, 1, 110, 3, 300)]

    warehouse_dir = open_warehouse().location
    assert {
        row.accuracy
        for row in extraction_field_accuracy(spark, warehouse_dir).collect()
    } == {1}
    matched_df = stream_header_line_match(spark, warehouse_dir)
    assert [row.line_sum for row in sorted(matched_df.collect())] == [100, 200]


@pytest.mark.parametrize(("stopped_write", "writes_left"), [(2, 11), (5, 9), (9, 5)])
def test_interrupted_run_resumes_from_incomplete_stage(
    awkward_dir, open_warehouse, stopped_write, writes_left
):
    source_path = table_path(awkward_dir, "invoice_files")
    with stopped_at(FolderWarehouse, "overwrite", stopped_write):
        end_to_end.run(source_path, open_warehouse(), run_id="monday")

    warehouse = open_warehouse()
    with patch.object(
        warehouse, "overwrite", wraps=warehouse.overwrite
    ) as overwrite_spy:
        report_df = end_to_end.run(source_path, warehouse, run_id="monday")
    assert len(overwrite_spy.call_args_list) == writes_left
    assert_matches_definition(report_df, awkward_dir, "documents_to_report")


def test_new_run_ingests_newly_landed_files(given, open_warehouse):
    for expected_count, invoice_number in enumerate(("INV-1", "INV-2"), start=1):
        data_dir = given(
            invoice_files=[
                make_landed_file(
                    f"{invoice_number}.pdf", make_invoice_pdf(invoice_number)
                )
            ]
        )
        report_df = end_to_end.run(
            table_path(data_dir, "invoice_files"), open_warehouse()
        )
        assert report_df.first().invoice_count == expected_count


def test_run_validates_star_schema_keys(given, open_warehouse):
    data_dir = given(invoice_files=[make_landed_file("INV-1.pdf", make_invoice_pdf())])
    with stopped_at(build, "check_ids"):
        end_to_end.run(table_path(data_dir, "invoice_files"), open_warehouse())


def test_bronze_schema_mismatch_fails_build_before_any_write(
    spark, given, open_warehouse
):
    data_dir = given(extracted_invoices=[make_header()])
    warehouse_dir = open_warehouse().location
    queries.build_silver_and_gold(spark, data_dir, warehouse_dir)
    (file,) = Path(table_path(data_dir, "extracted_invoices")).iterdir()
    pq.write_table(pq.read_table(file).rename_columns({"total": "gross"}), file)

    with pytest.raises(
        SchemaMismatchError, match="total should be double but is absent"
    ):
        queries.build_silver_and_gold(spark, data_dir, warehouse_dir)
    assert open_warehouse().read("gold_fact_invoices").first().total_amount == 110


def test_invoice_fact_files_are_clustered_by_date(spark, medium_dir, tmp_path):
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
    }
    with with_settings(
        spark, {f"spark.sql.{key}": value for key, value in settings.items()}
    ):
        queries.build_silver_and_gold(spark, medium_dir, str(tmp_path))
    files = (tmp_path / "gold_fact_invoices").glob("*.parquet")
    dates_per_file = [
        pq.read_table(file)["date_key"].drop_null().to_pylist() for file in files
    ]
    overlaps_march = [
        min(dates) < date(2025, 4, 1) and max(dates) >= date(2025, 3, 1)
        for dates in dates_per_file
    ]
    assert len(overlaps_march) == 8 and sum(overlaps_march) <= 2


def test_invoice_resent_in_same_run_replaces_original_lines(
    spark, given, open_warehouse
):
    def make_pdf_with_amounts(*amounts: int) -> bytes:
        items = (
            f"Nails | Qty: 1 | Unit Price: {amount} | Total: {amount}"
            for amount in amounts
        )
        totals = f"Subtotal: {sum(amounts)}", f"Tax Amount: {sum(amounts) / 10}"
        return make_pdf_bytes(
            "Invoice Number: INV-1", "--- Line Items ---", *items, *totals
        )

    files = [
        make_landed_file("INV-1.pdf", make_pdf_with_amounts(50, 40, 5)),
        make_landed_file("INV-1_resent.pdf", make_pdf_with_amounts(60, 40)),
    ]
    extract.load_bronze(
        table_path(given(invoice_files=files), "invoice_files"), open_warehouse()
    )
    bronze_dir = open_warehouse().location

    taxes_df = allocate_tax_to_lines(spark, bronze_dir).select(
        "line_number", "allocated_tax"
    )
    assert sorted(taxes_df.collect()) == [(1, 6), (2, 4)]
    assert header_line_reconciliation(spark, bronze_dir).collect() == []
    latest_lines = sorted(replace_invoice_lines(spark, bronze_dir).collect())
    assert [row.line_total for row in latest_lines] == [60, 40]
    matched_rows = sorted(stream_header_line_match(spark, bronze_dir).collect())
    assert [(row.line_count, row.line_sum) for row in matched_rows] == [
        (3, 95),
        (2, 100),
    ]
