"""Tables and columns exposed by the semantic model.

Filters propagate from Vendors, Customers and Date to Invoices, then to Line_Items by invoice
number. They never propagate in the reverse direction.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from billfold.functions.display import DOLLARS, PRECISE_PERCENT, iso_date
from billfold.functions.money import MONEY

INVOICES = "Invoices"
LINE_ITEMS = "Line_Items"
VENDORS = "Vendors"
CUSTOMERS = "Customers"
DATE = "Date"

SUM = "sum"
AVERAGE = "average"


class UnknownNameError(ValueError):
    """Raised when a query references a measure or column that the model doesn't expose."""


@dataclass(frozen=True)
class ModelColumn:
    """A model column with its default aggregation, display format and sort column."""

    table: str
    name: str
    data_type: str
    summarize_by: str | None = None
    display: Callable[..., Column] | None = None
    sort_by: str | None = None

    @property
    def id(self) -> str:
        """The name used in questions, such as ``Vendors.vendor_name``."""
        return f"{self.table}.{self.name}"

    @property
    def alias(self) -> str:
        """A DataFrame column name that is unique across the model."""
        return f"{self.table.lower()}_{self.name}"

    def value(self, alias: str) -> Column:
        """Cast the star schema column to its model data type and name it ``alias``."""
        return expr(f"CAST({self.name} AS {self.data_type}) AS {alias}")


COLUMNS = {
    column.id: column
    for column in (
        ModelColumn(INVOICES, "invoice_number", "string"),
        ModelColumn(INVOICES, "date_key", "date", display=iso_date),
        ModelColumn(INVOICES, "vendor_id", "bigint"),
        ModelColumn(INVOICES, "customer_id", "bigint"),
        ModelColumn(INVOICES, "subtotal", MONEY, SUM, DOLLARS),
        ModelColumn(INVOICES, "tax_amount", MONEY, SUM, DOLLARS),
        ModelColumn(INVOICES, "total_amount", MONEY, SUM, DOLLARS),
        ModelColumn(INVOICES, "currency", "string"),
        ModelColumn(
            INVOICES, "extraction_confidence", "double", AVERAGE, PRECISE_PERCENT
        ),
        ModelColumn(INVOICES, "extraction_status", "string"),
        ModelColumn(INVOICES, "data_quality_status", "string"),
        ModelColumn(LINE_ITEMS, "invoice_number", "string"),
        ModelColumn(LINE_ITEMS, "line_number", "bigint"),
        ModelColumn(LINE_ITEMS, "description", "string"),
        ModelColumn(LINE_ITEMS, "quantity", MONEY, SUM),
        ModelColumn(LINE_ITEMS, "unit_price", MONEY, AVERAGE, DOLLARS),
        ModelColumn(LINE_ITEMS, "line_total", MONEY, SUM, DOLLARS),
        ModelColumn(VENDORS, "vendor_id", "bigint"),
        ModelColumn(VENDORS, "vendor_name", "string"),
        ModelColumn(VENDORS, "vendor_address", "string"),
        ModelColumn(CUSTOMERS, "customer_id", "bigint"),
        ModelColumn(CUSTOMERS, "customer_name", "string"),
        ModelColumn(CUSTOMERS, "customer_address", "string"),
        ModelColumn(DATE, "date_key", "date", display=iso_date),
        ModelColumn(DATE, "year", "bigint"),
        ModelColumn(DATE, "quarter", "bigint"),
        ModelColumn(DATE, "month_number", "bigint"),
        ModelColumn(DATE, "month_name", "string", sort_by="Date.month_number"),
        ModelColumn(DATE, "week_of_year", "bigint"),
        ModelColumn(DATE, "day_of_month", "bigint"),
        ModelColumn(DATE, "day_name", "string"),
        ModelColumn(DATE, "quarter_label", "string"),
        ModelColumn(DATE, "month_label", "string", sort_by="Date.month_number"),
    )
}


def find_column(column_id: str) -> ModelColumn:
    """Look up a column by its exact ID."""
    if column_id not in COLUMNS:
        raise UnknownNameError(
            f"Unknown column {column_id!r}. Choose from: {', '.join(COLUMNS)}"
        )
    return COLUMNS[column_id]
