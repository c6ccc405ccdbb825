"""Vectorized word tokenization and sliding-window hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stagewright.llm.arrays import (
    combine_hashes,
    to_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    segment_ids,
    ranges,
)


class TokenizedBatch:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains the words from `offsets[t]` up to
    `offsets[t + 1]` (exclusive). A null text has no words.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_bounds = to_bytes_and_offsets(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return segment_ids(self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within one text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from all its bytes, in 8-byte chunks."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) // 8
        chunk_indices = ranges(0, n_chunks)
        chunk_starts = np.repeat(self.starts, n_chunks) + 8 * chunk_indices
        excess_bits = 8 * np.maximum(
            chunk_starts + 8 - np.repeat(self.ends, n_chunks), 0
        )
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_hashes = combine_hashes(
            mix64(uint64_view[chunk_starts] << excess_bits.astype(np.uint64)),
            chunk_indices,
        )
        return combine_hashes(
            np.add.reduceat(chunk_hashes, lengths_to_offsets(n_chunks)[:-1]), lengths
        )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a hash of every full sliding window `hashes[i : i + width]`.

    Hashes are only comparable between windows of the same width.
    """
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        span += step
    return hashes
