"""A suffix array over token streams, for finding long substrings that several streams share."""

from __future__ import annotations

import numpy as np

from stagewright.llm.arrays import GroupIndex, segment_ids, ranges, run_start_mask


class SuffixArray:
    """The suffixes of concatenated streams, sorted by their first `depth` tokens.

    Prefix doubling (Manber and Myers, 1993) stops at `depth`, since a longer repeat is a chain of
    repeats of that length. Suffixes with a common prefix of `depth` tokens form an interval of the
    array. Suffixes whose prefix would cross a stream boundary are excluded.
    """

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, depth: int):
        ranks, prefix_length = GroupIndex(tokens).index, 1
        while prefix_length < depth:
            step = min(prefix_length, depth - prefix_length)
            ranks = GroupIndex(ranks[:-step] << 32 | ranks[step:]).index
            prefix_length += step

        valid_starts = ranges(
            np.cumsum(lengths) - lengths, np.maximum(lengths - depth + 1, 0)
        )
        sorted_keys = np.sort(ranks[valid_starts] << 32 | valid_starts)
        self.suffixes = sorted_keys & 0xFFFFFFFF
        is_interval_start = run_start_mask(sorted_keys >> 32)
        self._heads = self.suffixes[is_interval_start]
        interval_ids = np.cumsum(is_interval_start) - 1
        stream_ids = segment_ids(lengths)[self.suffixes]
        is_new_pair = is_interval_start | run_start_mask(stream_ids)
        self._witnesses = interval_ids[is_new_pair], stream_ids[is_new_pair]

    def repeats(
        self, stream_mask: np.ndarray, min_streams: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find substrings of `depth` tokens that occur in at least `min_streams` streams.

        Counts only streams in `stream_mask`. Returns each substring's first offset and stream count.
        """
        interval_ids, stream_ids = self._witnesses
        n_streams = np.bincount(
            interval_ids[stream_mask[stream_ids]], minlength=len(self._heads)
        )
        return (
            self._heads[n_streams >= min_streams],
            n_streams[n_streams >= min_streams],
        )
