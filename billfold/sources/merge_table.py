"""Atomic upserts into a partitioned Parquet table.

A row's keys determine its partition, and a merge reads, lists and rewrites only the affected
partitions. Each partition has two folders, called *slots*: one active and one standby. A merge
writes to the standby slots and then commits them as active, so an interrupted job leaves the table
either unchanged or fully merged. Only one writer at a time is supported, and a DataFrame read from
the table remains valid through the next merge.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    bit_or,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    month,
    pmod,
    regexp_extract,
    when,
    xxhash64,
    year,
)

from billfold.operators.joins import null_safe_join
from billfold.sources.filesystem import file_sizes
from billfold.sources.progress import ProgressStore
from billfold.sources.schemas import Schema, to_ddl
from billfold.sources.scratch import cached

MergeResolver = Callable[[DataFrame], DataFrame]

NUMBERS_PER_RANGE = 1_000_000
BYTES_PER_PARTITION = 256 * 1024**2
HEAVY_KEY_ROWS = 1_000_000
SMALL_FILE_BYTES = 1024**2
BROADCAST_KEYS = 500_000

# Hot key partition IDs start at this offset to avoid colliding with range partition IDs.
_FIRST_HOT_KEY_PARTITION = 2**61


class _PartitionLayout(NamedTuple):
    """The partition count per range and the hashes of hot keys with dedicated partitions."""

    fan_out: int
    heavy: list[int]


class _StoredRows(NamedTuple):
    """Existing rows: matched by key, unmatched to rebalance, and unmatched to copy unshuffled."""

    matched: DataFrame
    loose: DataFrame
    settled: DataFrame | None = None


def invoice_number_range() -> Column:
    """Bucket the trailing sequence number of ``invoice_number`` into ranges of one million.

    Sequence numbers increase over time, so a batch of recent invoices affects few ranges.
    """
    sequence_number = regexp_extract("invoice_number", r"[0-9]{1,12}\z", 0).try_cast(
        "bigint"
    )
    return floor(sequence_number / NUMBERS_PER_RANGE)


def month_range(day: str) -> Column:
    """Return the month of a date column as a ``yyyyMM`` range ID."""
    return year(day) * 100 + month(day)


def overwrite_partitions(rows: DataFrame, path: str, partition_column: str) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=partition_column)


class MergeTable:
    """A Parquet table that supports upserts by key.

    ``key_range`` is an integer expression over the keys. Each range has its own partitions,
    initially one. When the average partition size exceeds ``BYTES_PER_PARTITION``, the next merge
    splits each in two by a hash of the first key, so tables without ranges also scale.

    A value of the first key with at least ``HEAVY_KEY_ROWS`` rows in an oversized partition is a
    hot key. It gets its own partition, rewritten only when it changes and excluded from the average.

    Unchanged rows are copied between files without a shuffle. They are shuffled only to compact
    files smaller than ``SMALL_FILE_BYTES``, or when more than ``BROADCAST_KEYS`` existing keys
    change in one merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        key_range: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._range = coalesce(lit(key_range).cast("bigint"), lit(0))
        self._note = ProgressStore(spark, path)
        if not self._note.read():
            self._note.write(fan_out=1, heavy=[], slot_bytes=[], batch_id=None)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._read_slots(dict(self._note.read()["slot_bytes"]))

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that the keys in ``rows`` map to."""
        manifest = self._note.read()
        active_slots = dict(manifest["slot_bytes"])
        partitions = (
            self._partitions_of(rows, _parse_layout(manifest)) if active_slots else []
        )
        return self._read_slots(_filter_slots_by_partition(partitions, active_slots))

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the rows that match ``keys``, using a null-safe semi join on all its columns."""
        return null_safe_join(
            self.read_near(keys), keys.distinct(), keys.columns, "left_semi"
        )

    def merge(
        self,
        changes_df: DataFrame,
        resolver: MergeResolver | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``changes_df``, replacing all existing rows for each of its keys.

        If given, ``resolver`` receives the union of the matched rows and the changes, and returns
        the rows to keep; a key with no remaining rows is deleted. The merge is skipped if the last
        one had the same ``batch_id``, so replays are idempotent even for additive changes.
        ``changes_df`` is evaluated several times, so cache it if it is expensive to compute.
        """
        manifest = self._note.read()
        if batch_id is not None and batch_id == manifest["batch_id"]:
            return
        active_slots, layout = dict(manifest["slot_bytes"]), _parse_layout(manifest)
        partitions = self._partitions_of(changes_df, layout)
        replaced_slots = _filter_slots_by_partition(partitions, active_slots)
        layout, split_slots = self._grown(layout, active_slots, replaced_slots)
        if split_slots:
            partitions = self._partitions_of(
                self._read_slots(split_slots).unionByName(changes_df), layout
            )
            replaced_slots |= split_slots

        with self._divided(
            {slot: active_slots[slot] for slot in replaced_slots}, changes_df
        ) as existing:
            resolved_df = (
                resolver(existing.matched.unionByName(changes_df))
                if resolver
                else changes_df
            )
            rebalance_df = existing.loose.unionByName(resolved_df)
            new_slots = self._write_spare(
                rebalance_df, existing.settled, layout, partitions, replaced_slots
            )
        active_slots = {
            slot: size
            for slot, size in active_slots.items()
            if slot not in replaced_slots
        } | new_slots
        self._note.write(
            **layout._asdict(),
            slot_bytes=sorted(active_slots.items()),
            batch_id=batch_id,
        )

    @contextmanager
    def _divided(
        self, slot_bytes: dict[int, int], changes_df: DataFrame
    ) -> Iterator[_StoredRows]:
        """Split the given slots' rows into matched rows, rows to rebalance and rows to copy.

        Most keys in a batch are new. Existing ones are found by scanning only the key columns,
        and are usually few enough to broadcast.
        """

        def join_on_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
            return null_safe_join(rows, keys, self._keys, how)

        existing_df = self._read_slots(slot_bytes)
        incoming_keys = changes_df.select(*self._keys)
        if any(size >= SMALL_FILE_BYTES for size in slot_bytes.values()):
            with cached(
                _intersect_distinct(existing_df.select(*self._keys), incoming_keys)
            ) as matched_keys:
                if matched_keys.count() <= BROADCAST_KEYS:
                    broadcast_keys = broadcast(matched_keys)
                    in_small_file = col("_metadata.file_size") < SMALL_FILE_BYTES
                    yield _StoredRows(
                        join_on_keys(existing_df, broadcast_keys, "left_semi"),
                        join_on_keys(
                            existing_df.filter(in_small_file),
                            broadcast_keys,
                            "left_anti",
                        ),
                        join_on_keys(
                            existing_df.filter(~in_small_file),
                            broadcast_keys,
                            "left_anti",
                        ),
                    )
                    return
        keys = incoming_keys.distinct()
        yield _StoredRows(
            join_on_keys(existing_df, keys, "left_semi"),
            join_on_keys(existing_df, keys, "left_anti"),
        )

    def _grown(
        self,
        layout: _PartitionLayout,
        active_slots: dict[int, int],
        affected_slots: set[int],
    ) -> tuple[_PartitionLayout, set[int]]:
        """Return the layout adjusted for the active slot sizes, and the slots to repartition."""
        range_slots = {
            slot: size
            for slot, size in active_slots.items()
            if slot < 2 * _FIRST_HOT_KEY_PARTITION
        }
        avg_exceeds_limit = (
            sum(range_slots.values()) > len(range_slots) * BYTES_PER_PARTITION
        )
        oversized_slots = {
            slot for slot, size in range_slots.items() if size > BYTES_PER_PARTITION
        }
        candidate_slots = (
            oversized_slots if avg_exceeds_limit else oversized_slots & affected_slots
        )
        if candidate_slots and (hot_key_hashes := self._heavy_keys(candidate_slots)):
            return layout._replace(heavy=layout.heavy + hot_key_hashes), candidate_slots
        if avg_exceeds_limit:
            return layout._replace(fan_out=2 * layout.fan_out), set(range_slots)
        return layout, set()

    def _heavy_keys(self, slots: Collection[int]) -> list[int]:
        counts_df = self._read_slots(slots).groupBy(self._key_hash()).count()
        return sorted(
            key for key, _ in counts_df.filter(col("count") >= HEAVY_KEY_ROWS).collect()
        )

    def _key_hash(self) -> Column:
        return xxhash64(self._range, self._keys[0])

    def _partition(self, layout: _PartitionLayout) -> Column:
        fan_out, hot_key_hashes = layout
        range_partition = self._range * fan_out + pmod(
            xxhash64(self._keys[0]), lit(fan_out)
        )
        if not hot_key_hashes:
            return range_partition
        position = array_position(lit(hot_key_hashes), self._key_hash())
        return when(position > 0, position + _FIRST_HOT_KEY_PARTITION).otherwise(
            range_partition
        )

    def _partitions_of(self, rows: DataFrame, layout: _PartitionLayout) -> list[int]:
        return [
            partition
            for (partition,) in rows.select(self._partition(layout))
            .distinct()
            .collect()
        ]

    def _folder(self, slot: int) -> str:
        return f"{self._path}/slot={slot}"

    def _read_slots(self, slots: Collection[int]) -> DataFrame:
        if not slots:
            # limit(0) marks the relation as empty so the optimizer can eliminate joins with it.
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in self._schema.items()
            )
            return self._spark.range(0).selectExpr(*null_exprs).limit(0)
        return self._spark.read.schema(to_ddl(self._schema)).parquet(
            *map(self._folder, slots)
        )

    def _write_spare(
        self,
        rebalance_df: DataFrame,
        passthrough_df: DataFrame | None,
        layout: _PartitionLayout,
        partitions: Collection[int],
        active_slots: Collection[int],
    ) -> dict[int, int]:
        """Write partitions to their standby slots and return each written slot's size in bytes."""
        first_slot = self._partition(layout) * 2
        slot = (first_slot + first_slot.isin(list(active_slots)).cast("int")).alias(
            "slot"
        )
        typed_cols = [
            col(name).cast(data_type) for name, data_type in self._schema.items()
        ]
        output_df = rebalance_df.select(*typed_cols, slot)
        if len(partitions) > 1:
            # Rebalancing keeps the file count per partition low while splitting oversized ones.
            output_df = output_df.hint("rebalance", "slot")
        if passthrough_df is not None:
            output_df = output_df.unionByName(passthrough_df.select(*typed_cols, slot))

        standby_slots = [
            2 * partition + (2 * partition in active_slots) for partition in partitions
        ]
        files_before = self._files(standby_slots)
        overwrite_partitions(output_df, self._path, "slot")
        files_after = self._files(standby_slots).items()
        return {
            slot: sum(files.values())
            for slot, files in files_after
            if files != files_before[slot]
        }

    def _files(self, slots: Collection[int]) -> dict[int, dict[str, int]]:
        return {slot: file_sizes(self._spark, self._folder(slot)) for slot in slots}


def _intersect_distinct(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Intersect two DataFrames in a single shuffle, with map-side deduplication of both inputs."""
    tagged_df = left_df.withColumn("_side", lit(1)).unionByName(
        right_df.withColumn("_side", lit(2))
    )
    grouped_df = tagged_df.groupBy(*left_df.columns).agg(
        bit_or("_side").alias("_sides")
    )
    return grouped_df.filter("_sides = 3").drop("_sides")


def _parse_layout(manifest: dict) -> _PartitionLayout:
    return _PartitionLayout(manifest["fan_out"], manifest.get("heavy", []))


def _filter_slots_by_partition(
    partitions: Collection[int], slots: Collection[int]
) -> set[int]:
    """Return the subset of ``slots`` that belongs to the given partitions."""
    return {
        2 * partition + offset for partition in partitions for offset in (0, 1)
    }.intersection(slots)
