"""Packs tokenized documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split into multiple chunks. A bin-packing plan is computed
from the histogram of chunk lengths, which has one entry per possible length. Each chunk is then
assigned to a sequence by its rank among chunks of the same length, so no task needs all the chunks.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    when,
)

from billfold.llm import arrays
from billfold.llm.cutting_stock import Plan, plan_bins
from billfold.llm.numbering import with_row_numbers
from billfold.llm.runtime import map_by_bytes, stored, unwrap_struct
from billfold.llm.tokens import BATCH_BYTES, ID_TYPE, Encoder

_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


def chunk_documents(
    docs: DataFrame, encoder: Encoder, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the ids into chunks that fit a sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and binary ``ids``. Only a document's first
    chunk can be shorter than ``capacity``. A null text is treated as empty and yields only the EOS
    id. Every row counts as a document, even with a null or duplicate id. Other columns are ignored.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = arrays.flatten_binary(
            broadcast_encoder.value.encode(batch["text"], last=eos_id)
        )
        offsets = offsets // ID_TYPE.itemsize
        n_tokens = np.diff(offsets)
        n_chunks = -(-n_tokens // capacity)
        doc_idx = arrays.parent_indices(n_chunks)
        chunk_idx = arrays.positions_in_row(n_chunks)
        start = np.maximum(
            n_tokens[doc_idx] - (n_chunks[doc_idx] - chunk_idx) * capacity, 0
        )
        bounds = np.append(offsets[doc_idx] + start, offsets[-1])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": start,
                "length": np.diff(bounds),
                "ids": arrays.to_binary_array(data, bounds * ID_TYPE.itemsize),
            }
        )

    texts = docs.select(
        col("doc_id").cast("long"), encoder.prepare(col("text")).alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_by_bytes(texts, "text", chunk_batch, schema, BATCH_BYTES)


def pack_pieces(
    chunks: DataFrame, capacity: int, order_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both zero-based and gapless.

    Each ``length`` must be between 1 and ``capacity``. ``order_cols`` break ties between chunks of
    equal length, so the result doesn't depend on partitioning. All input columns are preserved,
    except that existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    chunks = stored(chunks)
    length = col("length").cast("long")
    length_or_zero = when(length.between(1, capacity), length).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for chunk_length, count in chunks.groupBy(length_or_zero).count().collect():
        histogram[chunk_length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}."
        )

    wrapped = chunks.select(
        struct("*").alias("row"), length, struct(*order_cols).alias("tie")
    )
    group_size = expr(f"array({', '.join(map(str, histogram))})[int(length)]")
    ranked = with_row_numbers(wrapped, "rank", "length", ["tie"], group_size)
    # Safe to broadcast: a plan has a few patterns per possible length, regardless of chunk count.
    placements = broadcast(
        chunks.sparkSession.createDataFrame(_build_placements(plan_bins(histogram)))
    )
    assigned = ranked.join(placements, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    assigned = assigned.selectExpr(
        "row",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )
    return unwrap_struct(assigned, "row", "sequence_id", "offset")


def _build_placements(plan: Plan) -> pa.Table:
    """Build a lookup table from rank ranges to sequence positions, per pattern and chunk length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, n_bins in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in Counter(pattern).items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + n_bins * copies,
            )
            rows.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += n_bins
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        _PLACEMENT_COLUMNS,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's binary ``ids``, with the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
