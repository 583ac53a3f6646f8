"""Read and write tokenized documents as rANS-encoded binary files.

A token folder contains:

* ``frequencies.u32``: the corpus-wide frequency table, one little-endian integer per token id.
* ``data/*.rans``: the documents, in ascending order of file name and document id. Each file has a
  header, a document index, one checkpoint per block, and the encoded words of each block.
* ``manifest``: a Parquet table with each file's name, size and starting token offset. It is written
  last, so its presence marks the folder as complete.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from billfold.llm import arrays, rans
from billfold.llm.runtime import (
    DOCUMENT_KEY,
    Batches,
    document_key,
    map_by_bytes,
    stored,
    stores_result,
)
from billfold.llm.tokens import BATCH_BYTES, ID_TYPE, Encoder
from billfold.operators.ordered import assign_range_slices, with_running_sums
from billfold.operators.partitions import repartition_for_compute
from billfold.sources.filesystem import exists, make_folder, read_bytes, write_bytes
from billfold.sources.folders import TaskFolder
from billfold.sources.schemas import to_ddl

_MAGIC = b"BFRANS01"
# Magic bytes, document count, block count, CRC32 of the frequency table, and CRC32 of the index
# (document entries and block checkpoints).
_HEADER = struct.Struct("<8sIIII")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = {
    "file_name": "string",
    "n_documents": "long",
    "n_tokens": "long",
    "n_bytes": "long",
}


class TokenFile(NamedTuple):
    """In-memory representation of a token file."""

    documents: np.ndarray
    checkpoints: np.ndarray
    words: np.ndarray
    table: rans.FrequencyTable

    @classmethod
    def parse(cls, content: bytes, table: rans.FrequencyTable) -> "TokenFile":
        """Parse a file and validate its header and index. Blocks are validated when decoded."""
        if len(content) < _HEADER.size or not content.startswith(_MAGIC):
            raise rans.CorruptDataError("This is no token file.")
        _, n_documents, n_blocks, table_crc32, index_crc32 = _HEADER.unpack_from(
            content
        )
        if table_crc32 != table.crc32:
            raise rans.CorruptDataError(
                "The file was coded with another frequency table."
            )
        body = memoryview(content)[_HEADER.size :]
        documents_end = n_documents * _DOCUMENT_DTYPE.itemsize
        index_end = documents_end + n_blocks * rans.CHECKPOINT.itemsize
        if zlib.crc32(body[:index_end]) != index_crc32:
            raise rans.CorruptDataError(
                "The lists of documents and blocks are damaged."
            )
        checkpoints = np.frombuffer(body[documents_end:index_end], rans.CHECKPOINT)
        if len(body) - index_end != 4 * checkpoints["n_words"].sum():
            raise rans.CorruptDataError(
                "The file does not have the length that its blocks need."
            )
        documents = np.frombuffer(body[:documents_end], _DOCUMENT_DTYPE)
        return cls(
            documents, checkpoints, np.frombuffer(body[index_end:], "<u4"), table
        )

    def to_bytes(self) -> bytes:
        index_bytes = self.documents.tobytes() + self.checkpoints.tobytes()
        counts = len(self.documents), len(self.checkpoints)
        header = _HEADER.pack(
            _MAGIC, *counts, self.table.crc32, zlib.crc32(index_bytes)
        )
        return header + index_bytes + self.words.tobytes()

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token ids in ``[start:stop]``, decoding only the overlapping blocks."""
        block_offsets = arrays.lengths_to_offsets(self.checkpoints["n_ids"])
        start, stop, _ = slice(start, stop).indices(block_offsets[-1])
        start_block = np.searchsorted(block_offsets, start, "right") - 1
        end_block = np.searchsorted(block_offsets, stop)
        words = self.words[
            slice(
                *arrays.lengths_to_offsets(self.checkpoints["n_words"])[
                    [start_block, end_block]
                ]
            )
        ]
        decoded = rans.decode(
            self.checkpoints[start_block:end_block], words, self.table
        )
        return decoded[
            start - block_offsets[start_block] : stop - block_offsets[start_block]
        ]


def write_tokens(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    end_id: int | None = None,
    file_tokens: int = 1 << 22,
    block_tokens: int = 1 << 15,
) -> DataFrame:
    """Tokenize ``text``, write the token ids in ``doc_id`` order, and return the manifest.

    Each file contains whole documents totaling at most ``file_tokens`` tokens, or a single
    oversized document. Null text is treated as empty. All rows are written: null ids sort last, and
    duplicate ids are ordered by text hash. Other columns are ignored. Raises ``FileExistsError`` if
    the folder already has a manifest.
    """
    if block_tokens < 1 or block_tokens % rans.LANES:
        raise ValueError(f"A block holds a multiple of {rans.LANES} tokens.")
    if exists(docs.sparkSession, manifest_path := f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds tokens.")
    files_df = _write_files(docs, encoder, folder, end_id, file_tokens, block_tokens)
    _with_start_offsets(files_df).write.parquet(manifest_path)
    return docs.sparkSession.read.parquet(manifest_path)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global token offset ``start``, and binary ``ids``.

    Files are decoded in parallel. A missing or corrupt file raises an error that names the file.
    """
    frequencies = np.frombuffer(read_bytes(spark, f"{folder}/frequencies.u32"), "<u4")
    source = TaskFolder(spark, f"{folder}/data")
    decode_file = partial(_decode_file, source, rans.FrequencyTable(frequencies))

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield from (decode_file(**entry) for entry in batch.to_pylist())

    manifest_df = spark.read.parquet(f"{folder}/manifest").select("file_name", "start")
    return repartition_for_compute(manifest_df, "file_name").mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


@stores_result
def _write_files(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    end_id: int | None,
    file_tokens: int,
    block_tokens: int,
) -> DataFrame:
    """Write the frequency table and data files, and return one manifest row per data file."""
    spark = docs.sparkSession
    id_dtype = np.min_scalar_type(max(encoder.largest_id, end_id or 0))
    tokenized_df = stored(_sort_and_tokenize(docs, encoder, end_id, id_dtype))
    table = rans.FrequencyTable.from_counts(_count_ids(tokenized_df, id_dtype))
    make_folder(spark, f"{folder}/data")
    write_bytes(spark, f"{folder}/frequencies.u32", table.frequencies.tobytes())
    target = TaskFolder(spark, f"{folder}/data")

    def write_partition(batches: Batches) -> Batches:
        for batch in _iter_consecutive_runs(batches, file_tokens * id_dtype.itemsize):
            token_file = _encode_file(batch, id_dtype, table, block_tokens)
            position = batch["position"][0].as_py()
            content = token_file.to_bytes()
            name = f"{position:016x}-{zlib.crc32(content):08x}.rans"
            target.write(name, content)
            stats = (
                len(batch),
                int(token_file.documents["n_tokens"].sum()),
                len(content),
            )
            yield pa.record_batch(
                [[value] for value in (name, *stats)], list(_MANIFEST_SCHEMA)
            )

    return tokenized_df.mapInArrow(write_partition, to_ddl(_MANIFEST_SCHEMA))


def _sort_and_tokenize(
    docs: DataFrame, encoder: Encoder, end_id: int | None, id_dtype: np.dtype
) -> DataFrame:
    """Return ``doc_id``, downcast ``ids``, and a ``position`` that is consecutive per partition.

    Text is smaller than its token ids, so sorting comes first to avoid shuffling the ids.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = arrays.flatten_binary(
            broadcast_encoder.value.encode(batch["text"], last=end_id)
        )
        ids = arrays.to_binary_array(
            data.view(ID_TYPE).astype(id_dtype), offsets // ID_TYPE.itemsize
        )
        return batch.drop_columns("text").append_column("ids", ids)

    texts_df = docs.select(col("doc_id").cast("long"), "text", *document_key())
    sorted_df = texts_df.repartitionByRange(*DOCUMENT_KEY).sortWithinPartitions(
        *DOCUMENT_KEY
    )
    indexed_df = sorted_df.select(
        monotonically_increasing_id().alias("position"),
        "doc_id",
        encoder.prepare(col("text")).alias("text"),
    )
    schema = "position long, doc_id long, ids binary"
    return map_by_bytes(indexed_df, "text", encode_batch, schema, BATCH_BYTES)


def _count_ids(tokenized_df: DataFrame, id_dtype: np.dtype) -> np.ndarray:
    """Count occurrences of each token id. Tasks pre-aggregate, emitting at most one row per id."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for row_slice in arrays.slice_by_bytes(batch["ids"], 1 << 19):
                ids = arrays.flatten_binary(batch["ids"][row_slice])[0].view(id_dtype)
                counts = np.bincount(ids, minlength=len(totals))
                totals = counts + np.pad(totals, (0, len(counts) - len(totals)))
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    ids, counts = partial_counts_df.groupBy("id").sum("count").toArrow().columns
    return np.bincount(ids.to_numpy(), counts.to_numpy())


def _iter_consecutive_runs(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of rows with consecutive positions and at most ``max_bytes`` of token ids."""
    pending = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        is_run_start = arrays.changes(
            rows["position"].to_numpy() - np.arange(len(rows))
        )
        runs = (
            rows.slice(*span)
            for span in zip(*arrays.find_runs(is_run_start), strict=True)
        )
        chunks = [
            run[row_slice]
            for run in runs
            for row_slice in arrays.slice_by_bytes(run["ids"], max_bytes)
        ]
        yield from (pa.concat_batches(chunk.to_batches()) for chunk in chunks[:-1])
        pending = [pa.concat_batches(chunk.to_batches()) for chunk in chunks[-1:]]
    yield from pending


def _encode_file(
    batch: pa.RecordBatch,
    id_dtype: np.dtype,
    table: rans.FrequencyTable,
    block_tokens: int,
) -> TokenFile:
    data, offsets = arrays.flatten_binary(batch["ids"])
    documents = np.empty(len(batch), _DOCUMENT_DTYPE)
    documents["doc_id"] = batch["doc_id"].fill_null(0)
    documents["has_id"] = batch["doc_id"].is_valid()
    documents["n_tokens"] = np.diff(offsets) // id_dtype.itemsize
    return TokenFile(
        documents, *rans.encode(data.view(id_dtype), table, block_tokens), table
    )


def _with_start_offsets(files_df: DataFrame) -> DataFrame:
    sliced_df = assign_range_slices(files_df, ["file_name"])
    cumulative_df = with_running_sums(sliced_df, [], ["file_name"], end=col("n_tokens"))
    return cumulative_df.selectExpr(*_MANIFEST_SCHEMA, "end - n_tokens AS start")


def _decode_file(
    source: TaskFolder, table: rans.FrequencyTable, file_name: str, start: int
) -> pa.RecordBatch:
    try:
        token_file = TokenFile.parse(source.read(file_name), table)
        ids = token_file.ids()
    except rans.CorruptDataError as error:
        raise rans.CorruptDataError(f"{file_name}: {error}") from None
    offsets = arrays.lengths_to_offsets(token_file.documents["n_tokens"])
    return pa.record_batch(
        {
            "doc_id": pa.array(
                token_file.documents["doc_id"].copy(),
                mask=~token_file.documents["has_id"],
            ),
            "start": start + offsets[:-1],
            "ids": arrays.to_binary_array(ids, offsets),
        }
    )
