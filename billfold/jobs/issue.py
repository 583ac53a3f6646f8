"""Issue draft invoices as PDF documents."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from billfold.concurrency import run_concurrently
from billfold.documents import rendering
from billfold.operators.partitions import ensure_min_partitions
from billfold.sources.folders import write_files
from billfold.sources.schemas import INVOICE_METADATA, require_schema
from billfold.sources.warehouse import Warehouse

METADATA_TABLE = "bronze_invoice_metadata"

log = logging.getLogger(__name__)


class IssueReport(NamedTuple):
    """Counts of documents written and of documents issued without a total."""

    documents: int
    with_issues: int


def issue_documents(
    drafts: DataFrame, output_dir: str, warehouse: Warehouse
) -> IssueReport:
    """Write one ``<invoice number>.pdf`` per draft and overwrite the issuer metadata table."""

    def write_documents() -> int:
        return write_files(
            rendering.render_pdf_files(ensure_min_partitions(drafts, "invoice_number")),
            output_dir,
        )

    def write_metadata() -> int:
        records = require_schema(
            rendering.build_issuer_records(drafts), INVOICE_METADATA, METADATA_TABLE
        )
        return warehouse.overwrite(METADATA_TABLE, records).filter("has_issue").count()

    report = IssueReport(
        *run_concurrently(warehouse.spark, write_documents, write_metadata)
    )
    log.info("Wrote %d documents, %d of them with issues, to %s", *report, output_dir)
    return report
