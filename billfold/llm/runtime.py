"""Corpus operator helpers for running Python on executors and materialising intermediate tables."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.types import StructType

from billfold.llm.arrays import slice_by_bytes
from billfold.session import with_settings
from billfold.shipping import ship_package
from billfold.sources.scratch import keeping_last_table, materialise

Batches = Iterator[pa.RecordBatch]

DOCUMENT_KEY = ["document", "variant"]


def stored(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to shared scratch storage and clean up its upstream shuffle files.

    Recovery from executor loss resumes from this table, so those files would only waste disk space.
    """
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    with with_settings(df.sparkSession, settings):
        return materialise(df)


def stores_result[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a transformation to materialise its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with keeping_last_table(df.sparkSession):
            return stored(step(df, *args, **kwargs))

    return wrapper


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def document_key() -> list[Column]:
    """Return the composite key: the id (nulls last) and a text hash to disambiguate equal ids."""
    return [
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("document"),
        xxhash64("text").alias("variant"),
    ]


def map_by_bytes(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply ``func`` to Arrow batches that hold about ``batch_bytes`` of a binary column.

    Task memory then scales with ``batch_bytes`` or the largest single value, whichever is greater.
    """

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
        for batch in batches:
            for row_slice in slice_by_bytes(batch[column], batch_bytes):
                yield func(batch[row_slice])
        # Workers are reused across tasks, so their pools would otherwise retain peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(map_batches, schema)


def unwrap_struct(df: DataFrame, struct_col: str, *added_cols: str) -> DataFrame:
    """Select a struct's fields followed by ``added_cols``, which replace fields of the same name.

    Operators pack the caller's columns into a struct to avoid collisions with internal columns.
    """
    fields = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col(struct_col)[name].alias(name) for name in fields), *added_cols
    )
