"""Build the silver and gold tables from bronze and audit the output."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from billfold.concurrency import run_concurrently
from billfold.functions.money import MONEY_SUM
from billfold.operators.joins import union_all
from billfold.plans import gold, silver
from billfold.plans.star import StoredStarSchema
from billfold.sources.schemas import INPUT_TABLES, require_schema
from billfold.sources.warehouse import Warehouse

SILVER_TABLES = (
    "silver_vendors",
    "silver_customers",
    "silver_invoices",
    "silver_line_items",
)
GOLD_TABLES = (
    "gold_dim_date",
    "gold_dim_vendor",
    "gold_dim_customer",
    "gold_fact_invoices",
    "gold_fact_line_items",
)

# Control total columns, whose sums must match between each silver table and its gold fact table.
_CONTROL_COLUMNS = {
    "silver_invoices": "total_amount",
    "gold_fact_invoices": "total_amount",
    "silver_line_items": "line_total",
    "gold_fact_line_items": "line_total",
}

log = logging.getLogger(__name__)


class OrphanedKeyError(RuntimeError):
    """A fact table key is missing from its dimension, so the tables are from different builds."""


def build_layers(
    headers: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    metadata: DataFrame | None = None,
) -> DataFrame:
    """Overwrite all silver and gold tables and return an audit of the inputs and outputs.

    The issuer's ``metadata`` is only counted, for comparison with the extracted header count. A
    missing column or type mismatch in any input fails the build before anything is written.
    """
    bronze = {"extracted_invoices": headers, "extracted_line_items": lines}
    if metadata is not None:
        bronze["invoice_metadata"] = metadata
    for name, df in bronze.items():
        require_schema(df, INPUT_TABLES[name], name)
    run_concurrently(
        warehouse.spark,
        lambda: _log_inputs(bronze),
        lambda: build_silver(headers, lines, warehouse),
    )
    build_gold(warehouse)
    run_concurrently(
        warehouse.spark, lambda: _log_quality(warehouse), lambda: check_ids(warehouse)
    )
    output_tables = {name: warehouse.read(name) for name in SILVER_TABLES + GOLD_TABLES}
    return audit_tables(bronze | output_tables)


def build_silver(headers: DataFrame, lines: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the four silver tables. Invoice foreign keys come from the persisted dimensions."""

    def write_invoices() -> None:
        dimensions = {
            "silver_vendors": silver.build_party_dimension(headers, silver.VENDOR),
            "silver_customers": silver.build_party_dimension(headers, silver.CUSTOMER),
        }
        vendors, customers = _overwrite_all(warehouse, dimensions)
        warehouse.overwrite(
            "silver_invoices", silver.build_silver_invoices(headers, vendors, customers)
        )

    def write_lines() -> None:
        warehouse.overwrite("silver_line_items", silver.silver_line_items(lines))

    run_concurrently(warehouse.spark, write_invoices, write_lines)


def build_gold(warehouse: Warehouse) -> None:
    """Overwrite the five gold tables from the persisted silver tables."""
    invoices = warehouse.read("silver_invoices")
    tables = {
        "gold_dim_date": gold.build_date_dimension(invoices),
        "gold_dim_vendor": warehouse.read("silver_vendors"),
        "gold_dim_customer": warehouse.read("silver_customers"),
        "gold_fact_invoices": _range_partition_by_date(
            gold.build_invoice_fact(invoices)
        ),
        "gold_fact_line_items": gold.build_line_fact(
            warehouse.read("silver_line_items")
        ),
    }
    _overwrite_all(warehouse, tables)


def check_ids(warehouse: Warehouse) -> None:
    """Check referential integrity, raising if the invoice fact table has orphaned party keys."""
    star = StoredStarSchema(warehouse)
    orphaned_keys = union_all(
        star.invoices()
        .select(party.id)
        .dropna()
        .distinct()
        .join(star.dimension(party), party.id, "left_anti")
        for party in silver.PARTIES
    )
    if count := orphaned_keys.count():
        raise OrphanedKeyError(
            f"{count} ids of gold_fact_invoices are not in their dimension."
        )


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``row_count`` and, if it has a control column, its ``control_total``."""
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"CAST(sum({_CONTROL_COLUMNS.get(name, 'NULL')}) AS {MONEY_SUM}) AS control_total",
        )
        for name, df in tables.items()
    )


def _range_partition_by_date(fact: DataFrame) -> DataFrame:
    """Range-partition and sort by date so that date filters can skip most files.

    The additional partitioning columns split dates that are too large for one file.
    """
    partitioned = fact.repartitionByRange(
        "date_key", "invoice_number", "vendor_id", "customer_id"
    )
    return partitioned.sortWithinPartitions("date_key")


def _overwrite_all(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> list[DataFrame]:
    write_tasks = (
        partial(warehouse.overwrite, name, df) for name, df in tables.items()
    )
    return run_concurrently(warehouse.spark, *write_tasks)


def _log_inputs(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        log.info("%s has %d rows of %s", name, df.count(), df.schema.simpleString())


def _log_quality(warehouse: Warehouse) -> None:
    status_counts = (
        warehouse.read("gold_fact_invoices").groupBy("data_quality_status").count()
    )
    log.info("Invoices by data quality: %s", dict(status_counts.collect()))
