"""A static range asymmetric numeral system (rANS) coder for token ids.

Ids are encoded in independent *blocks* that share one frequency table. Within a block, ``LANES``
interleaved coder states write to a single stream of 32-bit words (Giesen, "Interleaved entropy
coders", 2014). A block's *checkpoint* holds its initial decoder states and a checksum, so any
subset of blocks can be decoded and verified on its own. Coding is vectorized across blocks.
"""

import zlib
from functools import cached_property

import numpy as np

from billfold.llm.arrays import lengths_to_offsets

LANES = 32
PRECISION = 20

CHECKPOINT = np.dtype(
    [
        ("n_ids", "<u4"),
        ("n_words", "<u4"),
        ("ids_crc32", "<u4"),
        ("states", "<u8", LANES),
    ]
)

_WORD_BITS = np.uint64(32)
_SCALE = np.uint64(PRECISION)
_SLOTS = np.uint64(1 << PRECISION)
_STATE_LOWER_BOUND = np.uint64(1 << 31)


class CorruptDataError(ValueError):
    """Raised when encoded data does not match its checksum or its frequency table."""


class FrequencyTable:
    """Token id frequencies, quantized to a total of ``2 ** PRECISION`` slots."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = np.asarray(frequencies, "<u4")
        if self.frequencies.sum() != 1 << PRECISION:
            raise CorruptDataError(
                "The frequencies don't add up to the number of slots."
            )
        self.first_slots = lengths_to_offsets(self.frequencies)[:-1].astype(np.uint32)
        self.crc32 = zlib.crc32(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table proportional to ``counts``, giving every observed id at least one slot."""
        counts = counts if counts.any() else np.ones(1)
        spare_slots = (1 << PRECISION) - np.count_nonzero(counts)
        if spare_slots < 0:
            raise ValueError(f"A table holds at most {1 << PRECISION} different ids.")
        frequencies = (counts / counts.sum() * spare_slots).astype(np.int64) + (
            counts > 0
        )
        frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def slot_ids(self) -> np.ndarray:
        """Lookup table from slot to token id."""
        vocab_size = len(self.frequencies)
        return np.repeat(
            np.arange(vocab_size, dtype=np.min_scalar_type(vocab_size)),
            self.frequencies,
        )


def encode(
    ids: np.ndarray, table: FrequencyTable, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``ids`` and return one checkpoint per block along with the encoded words.

    ``block_size`` is the number of ids per block and must be a multiple of ``LANES``.
    """
    if len(ids) and (
        ids.max() >= len(table.frequencies) or not table.frequencies.take(ids).all()
    ):
        raise ValueError("An id is missing from the frequency table.")
    blocks = [
        ids[start : start + block_size] for start in range(0, len(ids), block_size)
    ]
    checkpoints = np.zeros(len(blocks), CHECKPOINT)
    checkpoints["n_ids"] = [len(block) for block in blocks]
    checkpoints["ids_crc32"] = [zlib.crc32(block.astype("<u4")) for block in blocks]
    n_steps, lane_steps = _count_lane_steps(checkpoints)
    grid = np.pad(ids, (0, n_steps * len(lane_steps) - len(ids)), "edge")
    grid = _transpose_grid(grid, len(blocks), n_steps)

    states = np.full(len(lane_steps), _STATE_LOWER_BOUND)
    words, emit_mask = np.empty(grid.shape, "<u4"), np.empty(grid.shape, bool)
    for step in reversed(range(n_steps)):
        step_ids = grid[step].astype(np.intp)
        is_active = step < lane_steps
        frequency = table.frequencies.take(step_ids).astype(np.uint64)
        needs_renorm = is_active & (states >= frequency << np.uint64(63 - PRECISION))
        words[step], emit_mask[step] = states, needs_renorm
        renormalized = np.where(needs_renorm, states >> _WORD_BITS, states)
        scaled = renormalized // frequency * (_SLOTS - frequency) + renormalized
        states = np.where(is_active, scaled + table.first_slots.take(step_ids), states)

    words, emit_mask = (
        _transpose_grid(arr, n_steps, len(blocks)) for arr in (words, emit_mask)
    )
    checkpoints["states"] = states.reshape(-1, LANES)
    checkpoints["n_words"] = [np.count_nonzero(block_mask) for block_mask in emit_mask]
    return checkpoints, words.take(np.flatnonzero(emit_mask))


def decode(
    checkpoints: np.ndarray, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Decode blocks from their checkpoints and words, verify each one, and return the ids."""
    n_steps, lane_steps = _count_lane_steps(checkpoints)
    offsets = lengths_to_offsets(checkpoints["n_words"])
    first_lanes = np.arange(len(offsets)) * LANES
    cursors = offsets[:-1].copy()
    words = np.append(words, np.uint32(0))
    states = checkpoints["states"].flatten()
    grid = np.empty((n_steps, len(states)), table.slot_ids.dtype)
    for step in range(n_steps):
        slots = states & (_SLOTS - np.uint64(1))
        grid[step] = table.slot_ids.take(slots.view(np.int64))
        step_ids = grid[step].astype(np.intp)
        scaled = table.frequencies.take(step_ids) * (states >> _SCALE) + slots
        states = np.where(
            step < lane_steps, scaled - table.first_slots.take(step_ids), states
        )

        to_refill = np.flatnonzero(states < _STATE_LOWER_BOUND)
        refill_offsets = np.searchsorted(to_refill, first_lanes)
        positions = (cursors - refill_offsets[:-1]).take(
            to_refill // LANES
        ) + np.arange(len(to_refill))
        states[to_refill] = (states.take(to_refill) << _WORD_BITS) | words.take(
            positions, mode="clip"
        )
        cursors += refill_offsets[1:] - refill_offsets[:-1]

    grid = _transpose_grid(grid, n_steps, len(checkpoints))
    blocks = [
        block[:n_ids].astype("<u4") for block, n_ids in zip(grid, checkpoints["n_ids"])
    ]
    is_valid = (states == _STATE_LOWER_BOUND).reshape(-1, LANES).all(axis=1) & (
        cursors == offsets[1:]
    )
    is_valid &= checkpoints["ids_crc32"] == [zlib.crc32(block) for block in blocks]
    if not is_valid.all():
        raise CorruptDataError(
            f"Blocks {np.flatnonzero(~is_valid).tolist()} are damaged."
        )
    return np.concatenate([np.empty(0, "<u4"), *blocks])


def _transpose_grid(values: np.ndarray, n_rows: int, n_cols: int) -> np.ndarray:
    """Transpose between block-major and step-major order. Each cell holds one value per lane."""
    return (
        values.reshape(n_rows, n_cols, LANES)
        .swapaxes(0, 1)
        .reshape(n_cols, n_rows * LANES)
    )


def _count_lane_steps(checkpoints: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the maximum number of ids in any lane, and the count for each lane of each block."""
    ids_per_lane = (
        checkpoints["n_ids"][:, None] + np.arange(LANES - 1, -1, -1)
    ) // LANES
    return int(ids_per_lane.max(initial=0)), ids_per_lane.ravel()
