"""Incrementally update spend per customer as newer invoice extractions supersede older ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from billfold.functions.money import MONEY, MONEY_SUM
from billfold.functions.text import is_non_empty
from billfold.operators.latest import latest_per_key
from billfold.plans.current import HEADER_KEY
from billfold.plans.silver import conform_headers
from billfold.sources.merge_table import MergeTable, invoice_number_range
from billfold.sources.schemas import Schema
from billfold.sources.scratch import cached
from billfold.streaming.job import StreamingJob

_GROUP_KEYS = ("customer_name", "currency")
_EXTRACTIONS_SCHEMA: Schema = {
    "invoice_number": "string",
    "extracted_at": "timestamp",
    "file_name": "string",
    "customer_name": "string",
    "currency": "string",
    "total_amount": MONEY,
}
_TOTALS_SCHEMA: Schema = {
    "customer_name": "string",
    "currency": "string",
    "invoice_count": "bigint",
    "total_spend": MONEY_SUM,
    "priced_count": "bigint",
}


class CurrentSpend(StreamingJob):
    """Maintains the latest extraction per invoice and the totals per customer and currency.

    Each micro-batch retracts its invoices' previous contributions and adds their new ones, so a
    customer's other invoices are never read. Totals are merged before extractions, so a replay
    either skips the totals merge or still finds the extractions it needs to retract.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._readings = MergeTable(
            spark,
            f"{folder}/readings",
            _EXTRACTIONS_SCHEMA,
            ["invoice_number"],
            invoice_number_range(),
        )
        self._totals = MergeTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, _GROUP_KEYS
        )

    def changes(self, headers_df: DataFrame) -> DataFrame:
        return conform_headers(
            headers_df.filter(is_non_empty("invoice_number"))
        ).select(*_EXTRACTIONS_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._readings.read_matching(batch_df.select("invoice_number"))
        latest_df = latest_per_key(
            existing_df.unionByName(batch_df), ["invoice_number"], HEADER_KEY
        )
        with cached(latest_df):
            deltas_df = _to_signed_deltas(latest_df, 1).unionByName(
                _to_signed_deltas(existing_df, -1)
            )
            self._totals.merge(deltas_df, _add_up, batch_id)
            self._readings.merge(latest_df)

    def result(self) -> DataFrame:
        return self._totals.read().drop("priced_count")


def _to_signed_deltas(extractions_df: DataFrame, sign: int) -> DataFrame:
    return extractions_df.select(
        *_GROUP_KEYS,
        lit(sign).alias("invoice_count"),
        (sign * col("total_amount")).alias("total_spend"),
        (sign * isnotnull("total_amount").cast("int")).alias("priced_count"),
    )


def _add_up(contributions: DataFrame) -> DataFrame:
    """Sum by group, dropping groups with no invoices. Spend is null if no invoice has a total."""
    totals_df = contributions.groupBy(*_GROUP_KEYS).agg(
        F.sum("invoice_count").alias("invoice_count"),
        when(F.sum("priced_count") > 0, F.sum("total_spend")).alias("total_spend"),
        F.sum("priced_count").alias("priced_count"),
    )
    return totals_df.filter("invoice_count > 0")
