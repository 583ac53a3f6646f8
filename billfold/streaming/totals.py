"""Running totals over a stream of extracted headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, window

from billfold import statuses
from billfold.functions.dates import month_start, utc_date
from billfold.functions.money import MONEY, MONEY_SUM
from billfold.plans.current import HEADER_KEY
from billfold.plans.silver import conform_headers, has_issues
from billfold.sources.merge_table import MergeTable, month_range
from billfold.sources.schemas import Schema
from billfold.sources.scratch import cached
from billfold.streaming.job import StreamingJob
from billfold.streaming.ledger import DeduplicationStore


class PersistedAggregate(StreamingJob):
    """Maintains an aggregate in ``folder/totals``, partitioned by month on its last key column."""

    schema: Schema
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = MergeTable(
            spark,
            f"{folder}/totals",
            self.schema,
            self.keys,
            month_range(self.keys[-1]),
        )

    def result(self) -> DataFrame:
        return self._totals.read()


class VendorMonthSpend(PersistedAggregate):
    """Invoice count, issue count and spend by vendor and month, over deduplicated headers."""

    keys = ("vendor_name", "month_start")
    schema = {
        "vendor_name": "string",
        "month_start": "date",
        "invoice_count": "bigint",
        "invoices_with_issues": "bigint",
        "total_spend": MONEY_SUM,
    }
    _COUNTED: Schema = {
        "extracted_at": "timestamp",
        "file_name": "string",
        "vendor_name": "string",
        "month_start": "date",
        "has_issues": "boolean",
        "total_amount": MONEY,
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counted = DeduplicationStore(
            spark, f"{folder}/counted", self._COUNTED, HEADER_KEY
        )

    def changes(self, headers: DataFrame) -> DataFrame:
        derived_cols = {
            "month_start": month_start("invoice_date"),
            "has_issues": has_issues(),
        }
        return conform_headers(headers).withColumns(derived_cols).select(*self._COUNTED)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        increments = self._counted.admit(batch, batch_id).select(
            *self.keys,
            lit(1).alias("invoice_count"),
            col("has_issues").cast("int").alias("invoices_with_issues"),
            col("total_amount").alias("total_spend"),
        )
        self._totals.merge(increments, self._add_up, batch_id)

    def _add_up(self, increments: DataFrame) -> DataFrame:
        agg_exprs = (
            F.sum(name).alias(name) for name in self.schema if name not in self.keys
        )
        return increments.groupBy(*self.keys).agg(*agg_exprs)


class ExtractionHealth(PersistedAggregate):
    """Extraction metrics over seven-day windows of extraction time, starting at each UTC midnight.

    Spark keeps one state row per window, so a few shuffle partitions are enough at any volume.
    Each micro-batch contains the changed windows with their updated metrics.
    """

    settings = PersistedAggregate.settings | {"spark.sql.shuffle.partitions": "4"}
    keys = ("span_start",)
    schema = {
        "span_start": "date",
        "headers": "bigint",
        "partial_count": "bigint",
        "failed_count": "bigint",
        "issue_rate": "double",
        "avg_confidence": "double",
    }

    def changes(self, headers: DataFrame) -> DataFrame:
        window_metrics = (
            conform_headers(headers)
            .groupBy(window("extracted_at", "7 days", "1 day"))
            .agg(
                count("*").alias("headers"),
                count_if(col("extraction_status") == statuses.PARTIAL).alias(
                    "partial_count"
                ),
                count_if("is_extraction_failed").alias("failed_count"),
                avg(has_issues().cast("int")).alias("issue_rate"),
                avg("extraction_confidence").alias("avg_confidence"),
            )
        )
        return window_metrics.withColumn("span_start", utc_date("window.start")).drop(
            "window"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._totals.merge(batch)
