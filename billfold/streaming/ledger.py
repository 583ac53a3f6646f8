"""Streaming deduplication without a watermark, so duplicates are caught however late they arrive.

``dropDuplicates`` on a stream would keep every row's key in the state store indefinitely, and send
all duplicates of a row to one task. This store keeps the keys in Parquet, partitioned by extraction
month. It deduplicates map-side before any shuffle, opens only the months present in a micro-batch,
and reads only the time range that the batch covers within each month.

Every micro-batch appends a small file to each of its months. A month with too many files is
compacted, sorted by time, into the other of its two directories, which the progress store then
marks as active.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, when

from billfold.functions.dates import month_start, utc_date
from billfold.incremental.batches import extracted_between, extraction_time_range
from billfold.sources.filesystem import exists, file_sizes
from billfold.sources.progress import ProgressStore
from billfold.sources.schemas import Schema, to_ddl

# Compaction threshold: a month may hold SPARE_FILES files, plus one per BYTES_PER_FILE of data.
# This bounds the amortized compaction cost per appended file, regardless of partition size.
SPARE_FILES = 64
BYTES_PER_FILE = 4 * 1024**2

_SECOND_FOLDER = "b"


class DeduplicationStore:
    """Stores the key of every distinct row in a stream, with the id of its first micro-batch.

    The ``identity`` columns form the deduplication key and must include ``extracted_at``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, identity: Sequence[str]
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._identity = list(identity)
        self._month = month_start(utc_date("extracted_at")).alias("month")
        self._note = ProgressStore(spark, path)

    def admit(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the rows not seen in earlier batches. A replay returns the same rows."""
        new_rows = batch.select(*self._schema).distinct()
        if (seen_keys := self._seen_before(batch, batch_id)) is not None:
            new_rows = new_rows.join(seen_keys, self._identity, "left_anti")
        new_rows.write.parquet(f"{self._path}/latest", mode="overwrite")
        new_rows = batch.sparkSession.read.schema(to_ddl(self._schema)).parquet(
            f"{self._path}/latest"
        )

        # A replay appends its keys again; the duplicates don't affect lookups.
        new_keys = new_rows.select(
            *self._identity, self._live_month(), expr(f"{batch_id}L AS batch")
        )
        new_keys.hint("rebalance", "month").write.parquet(
            f"{self._path}/seen", "append", "month"
        )
        return new_rows

    def _seen_before(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Return the batch's keys recorded by earlier batches, or None if no partition applies.

        Semi-joining the store against the small batch, not the reverse, avoids shuffling the store.
        """
        if not exists(self._spark, f"{self._path}/seen"):
            return None
        filters_by_path = {
            self._compacted(str(month)): extracted_between(start, end)
            for month, start, end in batch.groupBy(self._month)
            .agg(*extraction_time_range())
            .collect()
            if exists(self._spark, self._folder(str(month), moved=()))
        }
        if not filters_by_path:
            return None
        candidates = (
            self._read(*filters_by_path)
            .filter(f"batch < {batch_id}")
            .filter(reduce(or_, filters_by_path.values()))
        )
        return candidates.join(
            batch.select(*self._identity).distinct(), self._identity, "left_semi"
        )

    def _compacted(self, month: str) -> str:
        """Compact a month's partition if it has too many files, and return its active directory."""
        moved = self._moved()
        active_dir = self._folder(month, moved)
        standby_dir = self._folder(month, moved ^ {month})
        sizes = file_sizes(self._spark, active_dir)
        if len(sizes) <= SPARE_FILES + sum(sizes.values()) // BYTES_PER_FILE:
            return active_dir
        num_partitions = 1 + sum(sizes.values()) // (32 * BYTES_PER_FILE)
        repartitioned = self._read(active_dir).repartitionByRange(
            num_partitions, "extracted_at", *self._identity
        )
        repartitioned.sortWithinPartitions("extracted_at").write.parquet(
            standby_dir, mode="overwrite"
        )
        self._note.write(moved=sorted(moved ^ {month}))
        return standby_dir

    def _moved(self) -> set[str]:
        """Return the months whose secondary directory is active."""
        return set(self._note.read().get("moved", []))

    def _folder(self, month: str, moved: Collection[str]) -> str:
        return (
            f"{self._path}/seen/month={month}{_SECOND_FOLDER if month in moved else ''}"
        )

    def _live_month(self) -> Column:
        month = self._month.cast("string")
        suffix = when(month.isin(sorted(self._moved())), _SECOND_FOLDER).otherwise("")
        return concat(month, suffix).alias("month")

    def _read(self, *paths: str) -> DataFrame:
        store_schema = {name: self._schema[name] for name in self._identity} | {
            "batch": "bigint"
        }
        return self._spark.read.schema(to_ddl(store_schema)).parquet(*paths)
