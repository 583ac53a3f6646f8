"""Tokenize batches of texts into words by splitting their bytes on ASCII whitespace."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from billfold.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    flatten_binary,
    hash_spans,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    positions_in_row,
)


class Words(NamedTuple):
    """Byte spans of the words in ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = flatten_binary(texts)
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(data, starts, ends - starts, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word after lowercasing ASCII letters."""
        return hash_spans(self._lowered(), self.starts, self.lengths)

    def stems(
        self, prefix_sizes: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size (max 8 bytes), yield the indices and prefix hashes of long-enough words."""
        prefixes = sliding_uint64(self._lowered())[self.starts]
        for size in prefix_sizes:
            word_indices = np.flatnonzero(self.lengths >= size)
            yield word_indices, mix64(
                prefixes[word_indices] << np.uint64(64 - 8 * size)
            )

    def _lowered(self) -> np.ndarray:
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return self.data | (is_upper.view(np.uint8) << 5)


def compute_shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated word shingle hashes, and the per-text offsets.

    A text with fewer than ``shingle_size`` words forms one shingle, or none if it has no words.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    n_words = np.diff(words.offsets)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_size + 1, 1), 0)
    shingle_starts = np.repeat(words.offsets[:-1], n_shingles) + positions_in_row(
        n_shingles
    )
    text_ends = np.repeat(words.offsets[1:], n_shingles)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for i in range(shingle_size):
        shingles *= GOLDEN_GAMMA
        shingles += hashes.take(shingle_starts + i, mode="clip") * (
            shingle_starts + i < text_ends
        )
    shingles = mix64(shingles).view(np.int64)
    offsets = lengths_to_offsets(n_shingles)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:stop].sort()
    distinct_mask = changes(shingles, text_ends)
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
