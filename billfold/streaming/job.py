"""Base class for streaming jobs.

On restart, Spark replays the unfinished micro-batch with the same ID and rows. Every job writes
idempotently, which gives its tables exactly-once semantics.

Jobs do not use watermarks, because invoices must be counted however late they arrive. Per-invoice
and per-line state is therefore kept in the job's tables rather than in Spark's state store.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from billfold.session import with_settings


class StreamingJob(ABC):
    """A streaming job with its checkpoint and tables in one folder. Reuse the folder to resume."""

    # A streaming query copies the session config, so these settings apply only to that query. They
    # reduce the file count when writing cached data and enable Parquet row group skipping by timestamp.
    settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"5 minutes"``), or ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with with_settings(self.spark, self.settings):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(*streams).awaitTermination()
        return self.result()

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose new and updated rows are passed to ``write_batch``."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored result."""
