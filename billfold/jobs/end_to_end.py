"""Restartable end-to-end pipeline from landed documents to a vendor report."""

import logging
import uuid

from pyspark.sql import DataFrame

from billfold.jobs import build, extract
from billfold.model import measure_query
from billfold.plans.star import StoredStarSchema
from billfold.sources.progress import ProgressStore
from billfold.sources.warehouse import Warehouse

VENDOR_REPORT_MEASURES = (
    "Invoice_Count",
    "Invoices_with_Issues",
    "Total_Spend",
    "Line_Item_Count",
    "Total_Line_Item_Spend",
)

log = logging.getLogger(__name__)


def run(source: str, warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Build bronze, silver and gold from the documents at ``source`` and return the vendor report.

    Every stage overwrites its tables, so restarting after a failure never loses or duplicates
    rows. Restarting with the same ``run_id`` also skips completed stages.
    """
    stages = {
        "bronze": lambda: extract.load_bronze(source, warehouse),
        "silver": lambda: build.build_silver(
            warehouse.read(extract.HEADERS_TABLE),
            warehouse.read(extract.LINES_TABLE),
            warehouse,
        ),
        "gold": lambda: build.build_gold(warehouse),
        "check": lambda: build.check_ids(warehouse),
    }

    run_id = run_id or uuid.uuid4().hex
    progress_store = ProgressStore(warehouse.spark, warehouse.location)
    progress = progress_store.read()
    completed_stages = progress["finished"] if progress.get("run_id") == run_id else []
    progress_store.write(run_id=run_id, finished=completed_stages)

    for name, stage in stages.items():
        if name not in completed_stages:
            log.info("Run %s: starting the %s stage", run_id, name)
            stage()
            completed_stages.append(name)
            progress_store.write(run_id=run_id, finished=completed_stages)
    return measure_query(
        StoredStarSchema(warehouse), VENDOR_REPORT_MEASURES, ["Vendors.vendor_name"]
    )
