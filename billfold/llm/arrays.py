"""Vectorised operations on the list and binary columns of an Arrow batch.

A list column is represented as one flat array and its *offsets*: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_row(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each flattened value within its row, given the row lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first element and each position where any key changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def flatten_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list column."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values``, split at the element ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_bytes(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``; a larger row gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values in place."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    if not len(starts):
        return np.empty(0, np.uint64)
    chunk_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(chunk_counts)
    positions = positions_in_row(chunk_counts)
    chunks = sliding_uint64(data)[np.repeat(starts, chunk_counts) + (positions << 3)]
    chunks[offsets[1:] - 1] <<= ((-lengths & 7) << 3).astype(np.uint64)
    chunks += positions.view(np.uint64) * GOLDEN_GAMMA
    return mix64(
        np.add.reduceat(mix64(chunks), offsets[:-1]) + lengths.astype(np.uint64)
    )
