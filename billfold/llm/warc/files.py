"""Read and write folders of WARC files. Files are streamed, never fully loaded into memory."""

import gzip
import io
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, regexp_replace

from billfold.llm.runtime import Batches, stored
from billfold.llm.warc.derivatives import derive_records
from billfold.operators.partitions import repartition_for_compute
from billfold.sources.filesystem import make_folder
from billfold.sources.folders import TaskFolder, list_folder

_ARCHIVE_SUFFIX = r"\.warc(\.\w+)?(\.gz)?$"
_BATCH_BYTES = 1 << 22


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's WARC files into rows of ``file_name``, ``position`` and ``record``.

    Files may be uncompressed or gzipped. If a file is corrupt, a single null record is emitted in
    place of the unreadable remainder.
    """
    source = TaskFolder(spark, folder)

    def read_file(file_name: str) -> Batches:
        rows, buffered_bytes = [], 0
        with io.BufferedReader(source.open(file_name), _BATCH_BYTES) as file:
            stream = (
                gzip.GzipFile(fileobj=file)
                if file.peek(2).startswith(b"\x1f\x8b")
                else file
            )
            for position, record in enumerate(_split_records(stream)):
                rows.append(
                    {"file_name": file_name, "position": position, "record": record}
                )
                if (
                    buffered_bytes := buffered_bytes + len(record or b"")
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for file_name in batch["file_name"].to_pylist():
                yield from read_file(file_name)

    schema = pa.schema(
        {"file_name": pa.string(), "position": pa.int64(), "record": pa.binary()}
    )
    archives_df = list_folder(spark, folder).filter(
        col("file_name").rlike(_ARCHIVE_SUFFIX)
    )
    partitioned_df = repartition_for_compute(archives_df, "file_name")
    return partitioned_df.mapInArrow(
        read_partition, "file_name string, position long, record binary"
    )


def _split_records(stream: BinaryIO) -> Iterator[bytes | None]:
    """Split a stream into records by Content-Length, since a block may itself look like a record."""
    try:
        for version_line in filter(bytes.strip, stream):
            if not version_line.startswith(b"WARC/"):
                raise EOFError
            header_lines, content_length = [version_line], None
            while (line := stream.readline()).strip():
                header_lines.append(line)
                if content_length is None and line.lower().startswith(
                    b"content-length:"
                ):
                    content_length = int(line.partition(b":")[2])
            if content_length is None or not 0 <= content_length < 1 << 31:
                raise EOFError
            if len(block := stream.read(content_length)) < content_length:
                raise EOFError
            yield b"".join([*header_lines, line, block, b"\r\n\r\n"])
    except (EOFError, ValueError, gzip.BadGzipFile, zlib.error):
        yield None


def write_archives(records_df: DataFrame, folder: str) -> DataFrame:
    """Write each non-null ``record`` to its ``file_name``, ordered by ``position``.

    Each record is a separate gzip member so that readers can seek to it. Task retries write
    identical bytes. Returns ``file_name`` and ``n_records`` for each file written.
    """
    make_folder(records_df.sparkSession, folder)
    target = TaskFolder(records_df.sparkSession, folder)

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for file_name, file_rows in groupby(rows, itemgetter(0)):
            with target.create(file_name) as file:
                n_records = 0
                for _, record in file_rows:
                    file.write(gzip.compress(record, compresslevel=6, mtime=0))
                    n_records += 1
            yield pa.record_batch({"file_name": [file_name], "n_records": [n_records]})

    valid_df = records_df.dropna(subset=["file_name", "record"])
    projected_df = valid_df.select("file_name", "position", "record")
    sorted_df = repartition_for_compute(projected_df, "file_name").sortWithinPartitions(
        "file_name", "position", "record"
    )
    schema = "file_name string, n_records long"
    return stored(sorted_df.drop("position").mapInArrow(write_partition, schema))


def write_derivatives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """For each ``x.warc.gz``, write metadata to ``x.warc.wat.gz`` and text to ``x.warc.wet.gz``."""
    derived_df = derive_records(read_archives(spark, source)).selectExpr(
        "file_name",
        "position",
        "stack(2, '.wat.gz', metadata_record, '.wet.gz', conversion_record) AS (suffix, record)",
    )
    output_name = concat(regexp_replace("file_name", r"\.gz$", ""), "suffix")
    return write_archives(derived_df.withColumn("file_name", output_name), target)
