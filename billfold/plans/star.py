"""The star schema interface for reports, backed by gold tables or derived from bronze rows.

Reports are written once against ``StarSchema``. They request the attributes they need, and only
the required dimensions are joined. Calendar attributes are derived from the date without a join.
"""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, bit_or, col, count_if, getbit, lit

from billfold.functions.dates import CALENDAR_ATTRIBUTES, calendar_attribute
from billfold.operators.joins import lookup_join
from billfold.operators.keys import with_surrogate_id
from billfold.plans import gold, silver
from billfold.plans.silver import PartyColumns
from billfold.sources.tables import read_headers, read_lines
from billfold.sources.warehouse import Warehouse


class StarSchema(ABC):
    """The invoice and line item fact tables with their vendor, customer and date dimensions."""

    spark: SparkSession

    @property
    @abstractmethod
    def lines(self) -> DataFrame:
        """The line item fact table."""

    @property
    @abstractmethod
    def calendar(self) -> DataFrame:
        """The date dimension."""

    @abstractmethod
    def dimension(self, party: PartyColumns) -> DataFrame:
        """Return the vendor or customer dimension."""

    def invoices(self, *attributes: str) -> DataFrame:
        """Return the invoice fact table with the requested party and calendar columns.

        Each row represents ``copies`` fact rows, so sums and counts must be weighted by it.
        """
        return self.invoice_values("copies", *attributes)

    def invoice_values(self, *attributes: str) -> DataFrame:
        """Return unweighted ``invoices`` rows, valid for distinct combinations but not counts."""
        df = self._invoices_with_parties(set(attributes))
        date_attributes = [name for name in CALENDAR_ATTRIBUTES if name in attributes]
        return df.select("*", *map(calendar_attribute, date_attributes))

    def spanning(self, date_condition: Column) -> Column:
        """Return a cheap pre-filter that keeps at least the invoices on the matching dates."""
        return lit(True)

    @abstractmethod
    def _invoices_with_parties(self, required_columns: set[str]) -> DataFrame:
        """Return fact rows with at least the required party columns, and ``copies`` if required."""


class StoredStarSchema(StarSchema):
    """A star schema backed by the gold tables of a warehouse."""

    _DIMENSIONS = {
        silver.VENDOR: "gold_dim_vendor",
        silver.CUSTOMER: "gold_dim_customer",
    }

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self._warehouse = warehouse

    @cached_property
    def lines(self) -> DataFrame:
        return self._warehouse.read("gold_fact_line_items")

    @cached_property
    def calendar(self) -> DataFrame:
        return self._warehouse.read("gold_dim_date")

    def dimension(self, party: PartyColumns) -> DataFrame:
        return self._warehouse.read(self._DIMENSIONS[party])

    def spanning(self, date_condition: Column) -> Column:
        """Return a date range filter covering the matching dates, for predicate pushdown.

        Parquet can skip row groups by date range, but not by year or month label.
        """
        min_date, max_date = (
            self.calendar.filter(date_condition)
            .agg(F.min("date_key"), F.max("date_key"))
            .first()
        )
        return col("date_key").between(min_date, max_date)

    @cached_property
    def _fact(self) -> DataFrame:
        return self._warehouse.read("gold_fact_invoices").selectExpr(
            "*", "1L AS copies"
        )

    def _invoices_with_parties(self, required_columns: set[str]) -> DataFrame:
        df = self._fact
        for party in silver.PARTIES:
            if required_columns & {party.name, party.address}:
                df = lookup_join(df, self.dimension(party), party.id)
        return df


class LiveStarSchema(StarSchema):
    """A star schema equivalent to the gold tables, computed on demand from the extracted tables.

    The stored fact table fans out each header to one row per vendor and customer address pair.
    Unless a report requests addresses or ids, those rows are identical, so the header is kept as
    one row weighted by the number of pairs. That lookup only includes names with several addresses.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    @cached_property
    def lines(self) -> DataFrame:
        return gold.build_line_fact(
            silver.silver_line_items(read_lines(self.spark, self._data_dir))
        )

    @cached_property
    def calendar(self) -> DataFrame:
        return gold.build_date_dimension(self._headers)

    def dimension(self, party: PartyColumns) -> DataFrame:
        return with_surrogate_id(
            self._entries_of(party), [party.name, party.address], party.id
        )

    @cached_property
    def _extracted(self) -> DataFrame:
        return read_headers(self.spark, self._data_dir)

    @cached_property
    def _headers(self) -> DataFrame:
        conformed = gold.with_fact_columns(silver.conform_headers(self._extracted))
        return conformed.drop(*(party.address for party in silver.PARTIES))

    def _invoices_with_parties(self, required_columns: set[str]) -> DataFrame:
        df, weight_factors = self._headers, ["1L"]
        for party in silver.PARTIES:
            if party.id in required_columns:
                df = lookup_join(df, self.dimension(party), party.name)
            elif party.address in required_columns:
                df = lookup_join(df, self._entries_of(party), party.name)
            elif "copies" in required_columns:
                counts_column = f"{party.address}_counts"
                df = lookup_join(
                    df, self._address_counts.toDF(party.name, counts_column), party.name
                )
                weight_factors.append(
                    f"greatest({counts_column}[{silver.PARTIES.index(party)}], 1)"
                )
        if "copies" in required_columns:
            df = df.selectExpr("*", f"{' * '.join(weight_factors)} AS copies")
        return df

    @cached_property
    def _entries(self) -> DataFrame:
        """Distinct ``name`` and ``address`` pairs with a ``roles`` bitmask (vendor, customer).

        All lookups derive from this one aggregate, so Spark scans and shuffles for it only once.
        """
        party_exprs = (
            f"{1 << bit}, {p.name}, {p.address}" for bit, p in enumerate(silver.PARTIES)
        )
        stack_expr = f"stack(2, {', '.join(party_exprs)}) AS (role, name, address)"
        parties = self._extracted.selectExpr(stack_expr).filter("name IS NOT NULL")
        return parties.groupBy("name", "address").agg(bit_or("role").alias("roles"))

    def _entries_of(self, party: PartyColumns) -> DataFrame:
        party_entries = self._entries.filter(_has_role(party))
        return party_entries.selectExpr(
            f"name AS {party.name}", f"address AS {party.address}"
        )

    @cached_property
    def _address_counts(self) -> DataFrame:
        """Address counts per role, for names with several addresses in at least one role."""
        counts = array(*(count_if(_has_role(party)) for party in silver.PARTIES))
        counts_by_name = self._entries.groupBy("name").agg(counts.alias("counts"))
        return counts_by_name.filter(array_max("counts") > 1)


def _has_role(party: PartyColumns) -> Column:
    return getbit("roles", lit(silver.PARTIES.index(party))) == 1
