"""Read and write document folders as ``(file_name, content)`` rows.

Spark's ``binaryFile`` source is read-only and skips empty files and names starting with ``_`` or
``.``. Every landed invoice must be accounted for, so tasks read and write through Arrow's file
systems instead (local or mounted, HDFS, S3, GCS and Azure).
"""

import os
import re
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.shipping import ship_package
from billfold.sources.filesystem import (
    exists,
    iter_file_names,
    make_folder,
    qualified_uri,
)
from billfold.sources.scratch import materialise, new_scratch_path

Batches = Iterator[pa.RecordBatch]

_NAMES_PER_PAGE = 100_000
_FILES_PER_BATCH = 128
_FILES_PER_TASK = 50_000
_REMOTE_REQUESTS_PER_TASK = 16

_MOUNTED = ("file:",)
# Object store uploads are atomic, and renaming a file would copy it.
_OBJECT_STORES = ("s3:", "gs:", "abfs:", "abfss:")


class TaskFolder:
    """A folder handle for reading and writing files from Spark tasks."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        ship_package(spark)
        self._uri = re.sub("^s3[an]:", "s3:", qualified_uri(spark, folder))
        self._uploads_whole = self._uri.startswith(_OBJECT_STORES)
        self.is_mounted = self._uri.startswith(_MOUNTED)

    @cached_property
    def _location(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self._uri)

    def mounted_names(self) -> Iterator[str]:
        """Lazily list the file names in a mounted folder, without recursing."""
        return (
            entry.name for entry in os.scandir(self._location[1]) if entry.is_file()
        )

    def open(self, name: str) -> pa.NativeFile:
        filesystem, root = self._location
        return filesystem.open_input_file(f"{root}/{name}")

    def read(self, name: str) -> bytes:
        with self.open(name) as file:
            return file.read()

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a file for an atomic write. It appears under ``name`` only once complete."""
        filesystem, root = self._location
        if ".." in name.split("/"):
            raise ValueError(f"The file name {name!r} leads out of the folder.")
        if "/" in name:
            filesystem.create_dir(f"{root}/{name.rpartition('/')[0]}")
        final_path = f"{root}/{name}"
        write_path = (
            final_path if self._uploads_whole else f"{root}/.{uuid.uuid4().hex}.part"
        )
        with filesystem.open_output_stream(write_path, compression=None) as file:
            yield file
        if write_path != final_path:
            filesystem.move(write_path, final_path)

    def write(self, name: str, content: bytes) -> None:
        with self.create(name) as file:
            file.write(content)

    @contextmanager
    def mapper(self) -> Iterator[Callable]:
        """Yield a ``map`` for small-file I/O, multithreaded for remote folders to hide latency."""
        with ThreadPoolExecutor(_REMOTE_REQUESTS_PER_TASK) as pool:
            yield map if self.is_mounted else pool.map


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a non-recursive snapshot of a folder's files as ``file_name`` rows.

    A directory can only be listed sequentially. The listing is materialised page by page, which
    bounds memory use and ensures that tasks retried after executor loss see the same files even
    if more have landed. Arrow cannot paginate remote listings, so those use the Hadoop client
    instead.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    source = TaskFolder(spark, folder)
    schema = "file_name string"

    def paginate(names: Iterator[str]) -> Batches:
        for page in batched(names, _NAMES_PER_PAGE):
            yield pa.record_batch({"file_name": pa.array(page, pa.string())})

    if source.is_mounted:
        seed_df = spark.range(1, numPartitions=1)
        return materialise(
            seed_df.mapInArrow(lambda _: paginate(source.mounted_names()), schema)
        )
    listing_path = new_scratch_path(spark, "listing")
    make_folder(spark, listing_path)
    for page in paginate(iter_file_names(spark, folder)):
        spark.createDataFrame(pa.table(page)).coalesce(1).write.mode("append").parquet(
            listing_path
        )
    return spark.read.schema(schema).parquet(listing_path)


def read_files(names_df: DataFrame, folder: str) -> DataFrame:
    """Read the ``content`` of each listed file in parallel across the cluster."""
    spark = names_df.sparkSession
    source = TaskFolder(spark, folder)

    def read_contents(batches: Batches) -> Batches:
        with source.mapper() as map_fn:
            for batch in batches:
                for names in batched(batch["file_name"].to_pylist(), _FILES_PER_BATCH):
                    contents = pa.array(map_fn(source.read, names), pa.binary())
                    yield pa.record_batch(
                        {"file_name": pa.array(names), "content": contents}
                    )

    # Set the partition count explicitly: Spark would base it on the size of the names, not the files.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, names_df.count() // _FILES_PER_TASK
    )
    repartitioned_df = names_df.select("file_name").repartition(
        num_partitions, "file_name"
    )
    return repartitioned_df.mapInArrow(
        read_contents, "file_name string, content binary"
    )


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to ``folder/file_name`` and return the number of files.

    Each write is atomic, so failed or retried tasks never leave a partial document. A file name
    that would escape the folder (path traversal) fails the job.
    """
    make_folder(files.sparkSession, folder)
    target = TaskFolder(files.sparkSession, folder)

    def write_contents(batches: Batches) -> Batches:
        with target.mapper() as map_fn:
            for batch in batches:
                results = list(map_fn(target.write, *batch.to_pydict().values()))
                yield pa.record_batch({"files": pa.array([len(results)], pa.int64())})

    counts_df = files.select("file_name", "content").mapInArrow(
        write_contents, "files bigint"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0
