"""Build and merge Burrows-Wheeler transforms (BWTs) of string collections.

A BWT has one *row* per suffix of its strings, in sorted order, and stores only the byte preceding
each suffix. Every string ends in a unique sentinel that sorts before all bytes, so the first rows
are the empty suffixes in string order and no common prefix extends past the end of a string.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), with
longest common prefix (LCP) lengths derived as in Egidi and Manzini, "Lightweight BWT and LCP
merging via the Gap algorithm" (2017).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from billfold.llm.arrays import changes, lengths_to_offsets, parent_indices, find_runs

_SYMBOL_BITS, _FIRST_DEPTH = 9, 4


class BurrowsWheelerTransform(NamedTuple):
    """A multi-string BWT.

    ``before[row]`` is the byte preceding a suffix. ``whole`` lists the rows whose suffix is an
    entire string.
    """

    before: np.ndarray
    whole: np.ndarray

    def steps(self) -> np.ndarray:
        """Return the LF mapping: the row of each suffix extended by one byte, or -1 for full strings."""
        proper_suffix_rows = np.delete(
            np.arange(len(self.before), dtype=np.int32), self.whole
        )
        lf_mapping = np.full(len(self.before), -1, np.int32)
        sorted_rows = proper_suffix_rows[
            np.argsort(self.before[proper_suffix_rows], kind="stable")
        ]
        lf_mapping[sorted_rows] = np.arange(
            len(self.whole), len(lf_mapping), dtype=np.int32
        )
        return lf_mapping


class MergedSuffixes(NamedTuple):
    """Sorted suffixes: ``string`` index, ``length`` and LCP with the previous suffix (``common``)."""

    string: np.ndarray
    length: np.ndarray
    common: np.ndarray


def transform(data: np.ndarray, offsets: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard's strings."""
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    bwt = np.empty_like(symbols)
    bwt[_suffix_ranks(symbols)] = np.roll(symbols, 1)
    return BurrowsWheelerTransform(
        (bwt - 1).astype(np.uint8), np.flatnonzero(bwt == 0).astype(np.int32)
    )


def _suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank suffixes by prefix doubling, re-sorting only ties. Symbol zero terminates a string."""
    size = len(symbols)
    ends = np.flatnonzero(symbols == 0)
    lengths = np.diff(ends, prepend=-1)
    tied = np.arange(size)
    suffix_lengths = np.repeat(ends, lengths) - tied
    keys = np.zeros(size, np.int64)
    padded = np.pad(symbols, (0, _FIRST_DEPTH))
    for offset in range(_FIRST_DEPTH):
        keys = (keys << _SYMBOL_BITS) | (
            padded[offset : size + offset] * (suffix_lengths > offset)
        )

    ranks = np.zeros(size, np.int64)
    depth = _FIRST_DEPTH
    while len(tied):
        order = _stable_argsort(keys)
        tied, keys = tied[order], keys[order]
        prev_ranks = ranks[tied]
        is_group_start = changes(keys) | (suffix_lengths[tied] < depth)
        ranks[tied] = (
            prev_ranks
            + _run_start_indices(is_group_start)
            - _run_start_indices(changes(prev_ranks))
        )
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        keys = np.cumsum(is_group_start[still_tied]) * size + ranks[tied + depth]
        depth *= 2
    return ranks


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort. Sorting keys packed with their index is several times faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort((keys << index_bits) | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def _run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    return np.repeat(*find_runs(is_run_start))


def merge(shards: Sequence[BurrowsWheelerTransform], depth: int) -> MergedSuffixes:
    """Sort the suffixes of all shards by their first ``depth`` bytes, without direct comparisons.

    Strings are numbered consecutively across shards, and LCP values are capped at ``depth``.

    The *interleave* maps each merged position to a shard's row. After round ``h`` it is sorted by
    the first ``h`` bytes, and rows that share such a prefix form a *block*. Bucketing the rows by
    their preceding byte extends the order to ``h + 1`` bytes. Two adjacent rows are split in round
    ``h + 1`` if and only if they come from different blocks, in which case their LCP is ``h``. Only
    blocks that have just split can split others, so each round visits only those.
    """
    shard_offsets = lengths_to_offsets([len(shard.before) for shard in shards])
    bwt = np.concatenate([shard.before for shard in shards])
    lf_mapping = np.concatenate([shard.steps() for shard in shards])
    size = len(bwt)
    lf_mapping += (lf_mapping >= 0) * np.repeat(
        shard_offsets[:-1], np.diff(shard_offsets)
    ).astype(np.int32)

    first_symbols = np.zeros(size, np.uint16)
    first_symbols[lf_mapping[lf_mapping >= 0]] = (
        bwt[lf_mapping >= 0].astype(np.uint16) + 1
    )
    interleave = np.argsort(first_symbols, kind="stable").astype(np.int32)
    is_boundary = changes(first_symbols[interleave]) | (first_symbols[interleave] == 0)
    lcp = np.where(is_boundary, 0, depth).astype(np.int32)
    rows = interleave.copy()
    blocks = _run_start_indices(is_boundary).astype(np.int32)
    block_by_row = np.empty(size, np.int32)
    block_by_row[rows] = blocks

    for prefix_length in range(1, depth):
        order = np.argsort(bwt[rows], kind="stable")
        rows = lf_mapping[rows][order]
        source_blocks = blocks[order]
        rows, source_blocks = rows[rows >= 0], source_blocks[rows >= 0]
        target_blocks = block_by_row[rows]
        is_block_start = changes(target_blocks)
        is_split_point = changes(source_blocks) & ~is_block_start
        if not is_split_point.any():
            break
        starts, sizes = find_runs(is_block_start)
        in_split_block = np.repeat(
            np.logical_or.reduceat(is_split_point, starts), sizes
        )
        positions = (
            np.repeat(target_blocks[starts] - starts, sizes) + np.arange(len(rows))
        )[in_split_block]
        rows = rows[in_split_block]
        is_split_point = is_split_point[in_split_block]
        is_block_start = is_block_start[in_split_block]
        interleave[positions], lcp[positions[is_split_point]] = rows, prefix_length
        starts, sizes = find_runs(is_block_start | is_split_point)
        block_by_row[rows] = blocks = np.repeat(
            positions[starts].astype(np.int32), sizes
        )

    string_ids, suffix_lengths = _locate_suffixes(
        lf_mapping, np.flatnonzero(first_symbols == 0)
    )
    return MergedSuffixes(string_ids[interleave], suffix_lengths[interleave], lcp)


def _locate_suffixes(
    lf_mapping: np.ndarray, sentinel_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's string index and suffix length by traversing all strings backwards."""
    string_ids = np.empty(len(lf_mapping), np.int32)
    suffix_lengths = np.empty(len(lf_mapping), np.int32)
    rows = sentinel_rows
    active_ids = np.arange(len(sentinel_rows))
    length = 0
    while len(rows):
        string_ids[rows], suffix_lengths[rows] = active_ids, length
        rows = lf_mapping[rows]
        rows, active_ids, length = rows[rows >= 0], active_ids[rows >= 0], length + 1
    return string_ids, suffix_lengths


def find_repeated_intervals(
    lcp: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions that share ``depth`` bytes with a neighbour, and their interval indices."""
    _, sizes = find_runs(lcp < depth)
    return np.flatnonzero(np.repeat(sizes > 1, sizes)), parent_indices(sizes[sizes > 1])
