"""Materialized spend aggregates by month and currency, restated for late-arriving invoices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from billfold.functions.dates import month_start
from billfold.functions.money import MONEY, MONEY_SUM, sum_or_zero
from billfold.plans.current import HEADER_KEY
from billfold.plans.silver import conform_headers
from billfold.sources.filesystem import exists, make_folder
from billfold.sources.merge_table import overwrite_partitions
from billfold.sources.schemas import Schema, to_ddl
from billfold.sources.scratch import cached

_COUNTED: Schema = {
    "extracted_at": "timestamp",
    "file_name": "string",
    "currency": "string",
    "total_amount": MONEY,
    "month_start": "date",
}
_MONTHLY_SCHEMA: Schema = {
    "currency": "string",
    "invoice_count": "bigint",
    "total_spend": MONEY_SUM,
    "month_start": "date",
}


class MonthlySpend:
    """Monthly aggregates in ``folder/monthly``, backed by a table of processed headers.

    That table deduplicates redelivered headers so each is counted once. Both are partitioned by
    month. A load reads only the affected partitions and overwrites those that changed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        for table in ("counted", "monthly"):
            make_folder(spark, f"{folder}/{table}")

    def read(self) -> DataFrame:
        """Return ``invoice_count`` and ``total_spend`` per ``month_start`` and ``currency``."""
        return self._read("monthly", _MONTHLY_SCHEMA)

    def load(self, headers: DataFrame) -> None:
        """Append new headers that have an invoice date and recompute the affected months."""
        conformed = conform_headers(headers).withColumn(
            "month_start", month_start("invoice_date")
        )
        with cached(
            conformed.select(*_COUNTED).dropna(subset="month_start").distinct()
        ) as incoming:
            months = [
                month
                for (month,) in incoming.select("month_start").distinct().collect()
            ]
            partition_filter = col("month_start").isin(months)
            existing = self._read("counted", _COUNTED).filter(partition_filter)
            new_headers = incoming.join(existing, list(HEADER_KEY), "left_anti")
            new_headers.hint("rebalance", "month_start").write.parquet(
                f"{self._folder}/counted", mode="append", partitionBy="month_start"
            )
        aggregates = (
            self._read("counted", _COUNTED)
            .filter(partition_filter)
            .groupBy("month_start", "currency")
            .agg(
                count("*").alias("invoice_count"),
                sum_or_zero("total_amount").alias("total_spend"),
            )
        )
        with cached(aggregates):
            changes = aggregates.exceptAll(
                self.read().filter(partition_filter).select(*aggregates.columns)
            )
            changed_months = [
                month for (month,) in changes.select("month_start").distinct().collect()
            ]
            updates = aggregates.filter(col("month_start").isin(changed_months))
            overwrite_partitions(updates, f"{self._folder}/monthly", "month_start")

    def close(self, closing_day: date) -> None:
        """Snapshot the current aggregates for later comparison."""
        self.read().write.parquet(
            f"{self._folder}/closed/{closing_day}", mode="overwrite"
        )

    def is_closed(self, closing_day: date) -> bool:
        """Return whether the snapshot for ``closing_day`` was fully written."""
        return exists(self._spark, f"{self._folder}/closed/{closing_day}/_SUCCESS")

    def restatements(self, closing_day: date) -> DataFrame:
        """Compare closing and current totals; ``is_restated`` flags closed months with new invoices."""
        snapshot = self._read(
            f"closed/{closing_day}", _MONTHLY_SCHEMA
        ).withColumnsRenamed(
            {"invoice_count": "count_then", "total_spend": "spend_then"}
        )
        joined = self.read().join(snapshot, ["month_start", "currency"], "left")
        return joined.selectExpr(
            "month_start",
            "currency",
            "coalesce(count_then, 0) AS closed_count",
            "coalesce(spend_then, 0) AS closed_spend",
            "invoice_count AS final_count",
            "total_spend AS final_spend",
            f"month_start < DATE '{closing_day}' AND final_count > closed_count AS is_restated",
        )

    def _read(self, table: str, schema: Schema) -> DataFrame:
        return self._spark.read.schema(to_ddl(schema)).parquet(
            f"{self._folder}/{table}"
        )
