"""Compute additive boilerplate statistics for one slice of a host's pages.

Each page becomes a token stream: its words, with every block wrapped in a token for the block's DOM
path. The host's template is then inferred in three aggregation passes, each building on the last:

1. `nominate`. A suffix array over the slice's streams finds the locally frequent substrings. Any
   substring on 1% of the host's pages must be frequent in enough slices to become a candidate, so
   there are no false negatives (Savasere, Omiecinski and Navathe, 1995).
2. `confirm`. Every slice counts the candidates, which yields exactly the host's repeats. It also
   counts all its passages: long token runs and whole blocks outside marked articles. A passage needs
   only two pages regardless of host size, which detects the boilerplate of small site sections.
3. `survey`. Repeats and passages are used to locate each article. This determines which repeats
   occur in most articles and which template slots hold boilerplate.

Support counts are sums over pages, so the result does not depend on how a host is sliced. A slice
receives the keys found on a fixed fraction of the pages, plus those of its own passages and slots
that were accepted. Neither set grows with the host.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stagewright.llm.arrays import (
    GroupIndex,
    coverage_mask,
    lengths_to_offsets,
    segment_ids,
    ranges,
    segment_sums,
)
from stagewright.llm.html_article import Article
from stagewright.llm.html_blocks import BlockParser, Page
from stagewright.llm.suffix_array import SuffixArray
from stagewright.llm.words import TokenizedBatch, window_hashes

# Outside an article, text is boilerplate if it occurs on at least two pages. Short phrases within a
# block recur by chance on a large host, so they must also occur on 1% of its pages.
_REPEATED_PAGES, _REPEATED_ONE_IN = 2, 100
# A passage is a run of this many tokens within a block, or a whole block if it is shorter.
_PASSAGE_TOKENS = 8
# A slice emits a substring as a candidate if it occurs on more than one in this many of its pages.
_CANDIDATE_ONE_IN = 2 * _REPEATED_ONE_IN
# Minimum number and percentage of original articles for a repeat to be dropped inside an article.
_SITE_WIDE_PAGES, _SITE_WIDE_PERCENT = 4, 80
# Percentage of a block that repeats must cover. The remainder allows for a date or a counter.
_COVERED_PERCENT = 80
# A template slot is boilerplate if repeats cover this percentage of its words across all pages.
_SLOT_PERCENT = 15


@dataclass(frozen=True)
class HostProfile:
    """A host's distinct page count and the fingerprints accepted by each aggregation pass."""

    n_pages: int
    candidates: Sequence[int] = ()
    repeats: Sequence[int] = ()
    passages: Sequence[int] = ()
    site_wide: Sequence[int] = ()
    slots: Sequence[int] = ()


class SupportCounts(NamedTuple):
    """Per-key support counts for one slice.

    A key is accepted if `pages >= needed` and `margin >= 0`, with `pages` and `margin` summed over
    all slices.
    """

    key: np.ndarray
    pages: np.ndarray
    needed: int
    margin: np.ndarray | int = 0

    def carried(self) -> np.ndarray:
        """Return the accepted keys for a single-slice host."""
        return self.key[(self.pages >= self.needed) & (self.margin >= 0)]


class ParsedPages(NamedTuple):
    """The distinct pages in `htmls`, with fingerprints of their `sources` and `contents`.

    Pages that differ only in marked boilerplate or scripts have the same content. They count as
    duplicates, represented by the one with the smallest source fingerprint. `marked` lists the
    blocks that each page's markup identifies as its article.
    """

    page_of_row: list[int]
    sources: list[int]
    contents: list[int]
    marked: list[list[int]]
    pages: list[Page]

    @classmethod
    def of(cls, htmls: Sequence[str]) -> ParsedPages:
        index_by_html = {html: index for index, html in enumerate(dict.fromkeys(htmls))}
        pages = list(map(BlockParser().read, index_by_html))
        texts = (
            "\n".join(b.text for b in page.blocks if not b.furniture) for page in pages
        )
        sources = list(map(_fingerprint, index_by_html))
        contents = list(map(_fingerprint, texts))
        marked = [
            Article(page, np.zeros(len(page.blocks), bool)).marked_blocks()
            for page in pages
        ]
        return cls(
            [index_by_html[html] for html in htmls], sources, contents, marked, pages
        )

    def least_sources(self) -> list[int]:
        return list(
            dict(sorted(zip(self.contents, self.sources), reverse=True)).values()
        )


class _Passages:
    """All windows of `width` tokens in the given blocks, with their keys and offsets in `tokens`.

    A shorter block is padded to one full window, so it only matches an identical block.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        width: int,
        salt: int,
    ):
        bounds = lengths_to_offsets(np.maximum(lengths, width))
        n_windows = np.diff(bounds) - width + 1
        self._width, self._size = width, bounds[-1]
        self._positions = ranges(offsets, lengths)
        self._padded_positions = ranges(bounds[:-1], lengths)
        self.starts = ranges(offsets, n_windows)
        self._padded_starts = ranges(bounds[:-1], n_windows)
        padded = np.zeros(self._size, np.uint64)
        padded[self._padded_positions] = tokens[self._positions]
        self.keys = (
            window_hashes(padded, width)[self._padded_starts].view(np.int64) ^ salt
        )

    def tokens_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the positions of all tokens in the passages with these keys."""
        mask = coverage_mask(
            self._padded_starts[np.isin(self.keys, keys)], self._width, self._size
        )
        return self._positions[mask[self._padded_positions]]


class HostSlice:
    """Parsed pages as token streams. Only pages in `counted_sources` contribute to support counts.

    Fingerprints are mixed with `salt`. Hosts with different salts share no fingerprints, so a table
    of them is incompressible and its stored size can be used to decide whether to broadcast it.
    """

    def __init__(
        self,
        parsed: ParsedPages,
        counted_sources: Sequence[int],
        depth: int,
        salt: int = 0,
    ):
        self._parsed = parsed
        self._depth = depth
        self._salt = salt
        self._counted = np.isin(parsed.sources, _keys(counted_sources))
        blocks = [block for page in parsed.pages for block in page.blocks]
        self._n_blocks = np.array([len(page.blocks) for page in parsed.pages], np.int64)
        self._slots = np.array([block.path for block in blocks], np.int64) ^ salt

        words = TokenizedBatch(
            pa.array([block.text for block in blocks], pa.large_string())
        )
        self._n_words = words.counts
        self._block_bounds = lengths_to_offsets(words.counts + 2)
        self._tokens = np.repeat(self._slots.view(np.uint64), words.counts + 2)
        self._tokens[ranges(self._block_bounds[:-1] + 1, words.counts)] = words.hashes()
        self._page_bounds = self._block_bounds[lengths_to_offsets(self._n_blocks)]
        self._fingerprints = window_hashes(self._tokens, depth).view(np.int64) ^ salt

    def nominate(self, host: HostProfile) -> dict[str, SupportCounts]:
        suffix_array = SuffixArray(
            self._tokens, np.diff(self._page_bounds), self._depth
        )
        min_pages = self._counted.sum() // _CANDIDATE_ONE_IN + 1
        starts, counts = suffix_array.repeats(self._counted, min_pages)
        # Upper bound on a substring's total page count across the slices that do not report it.
        max_missed = host.n_pages // _CANDIDATE_ONE_IN
        return {
            "candidates": SupportCounts(
                self._fingerprints[starts], counts, _min_support(host) - max_missed
            )
        }

    def confirm(self, host: HostProfile) -> dict[str, SupportCounts]:
        keys = _keys(host.candidates)
        counts = self._count_pages(keys, self._starts_of(keys), self._counted)
        passages = GroupIndex(self._passages.keys)
        passage_counts = self._pages_with(
            passages, self._page_at(self._passages.starts)
        )
        return {
            "repeats": SupportCounts(
                keys[counts > 0], counts[counts > 0], _min_support(host)
            ),
            "passages": SupportCounts(passages.keys, passage_counts, _REPEATED_PAGES),
        }

    def survey(self, host: HostProfile) -> dict[str, SupportCounts]:
        repeats = _keys(host.repeats)
        starts = self._starts_of(repeats)
        words_repeated = self._words_covered(starts, host.passages)
        articles = self._articles(words_repeated, self._words_covered(starts))
        is_original = np.array([article.is_original for article in articles], bool)
        is_original &= self._counted
        original_counts = self._count_pages(repeats, starts, is_original)
        site_wide_margin = (
            100 * original_counts - _SITE_WIDE_PERCENT * is_original.sum()
        )

        page_ids = segment_ids(self._n_blocks)
        slots = GroupIndex(self._slots)
        block_margin = 100 * words_repeated - _SLOT_PERCENT * self._n_words
        slot_margin = slots.reduce(np.add, block_margin * self._counted[page_ids])
        return {
            "site_wide": SupportCounts(
                repeats, original_counts, _SITE_WIDE_PAGES, site_wide_margin
            ),
            "slots": SupportCounts(
                slots.keys, self._pages_with(slots, page_ids), 1, slot_margin
            ),
        }

    def texts(self, host: HostProfile) -> list[str]:
        """Return the main text of each row. All aggregation passes must have completed."""
        starts = self._starts_of(_keys(host.repeats))
        words_repeated = self._words_covered(starts, host.passages)
        articles = self._articles(words_repeated, self._words_covered(starts))
        site_wide = self._words_covered(self._starts_of(_keys(host.site_wide)))
        in_template_slot = self._by_page(np.isin(self._slots, _keys(host.slots)))
        texts = list(
            map(
                Article.text,
                articles,
                self._blocks_covered(site_wide),
                in_template_slot,
            )
        )
        return [texts[index] for index in self._parsed.page_of_row]

    @cached_property
    def _passages(self) -> _Passages:
        # A block must reach the repeat length, counting its two path tokens and one per neighbour.
        eligible = self._n_words + 4 >= self._depth
        for page_eligible, article_indices in zip(
            self._by_page(eligible), self._parsed.marked
        ):
            page_eligible[article_indices] = False
        offsets = self._block_bounds[:-1][eligible]
        lengths = self._n_words[eligible] + 2
        width = max(self._depth, _PASSAGE_TOKENS)
        return _Passages(self._tokens, offsets, lengths, width, self._salt)

    def _starts_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the offsets of substrings matching `keys` that do not cross a page boundary."""
        # Most substrings are unique, so prefilter on the low bits to skip their binary search.
        prefilter = np.zeros(1 << 20, bool)
        prefilter[keys & 0xFFFFF] = True
        starts = np.flatnonzero(prefilter[self._fingerprints & 0xFFFFF])
        fingerprints = self._fingerprints[starts]
        starts = starts[
            keys.take(np.searchsorted(keys, fingerprints), mode="clip") == fingerprints
        ]
        return starts[
            starts + self._depth <= self._page_bounds[self._page_at(starts) + 1]
        ]

    def _page_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._page_bounds, positions, "right") - 1

    def _count_pages(
        self, keys: np.ndarray, starts: np.ndarray, page_mask: np.ndarray
    ) -> np.ndarray:
        """Count, per key, the distinct pages in `page_mask` where it occurs at one of `starts`."""
        page_ids = self._page_at(starts)
        key_ids = np.searchsorted(keys, self._fingerprints[starts])
        return _count_distinct(
            key_ids[page_mask[page_ids]], page_ids[page_mask[page_ids]], len(keys)
        )

    def _pages_with(self, groups: GroupIndex, page_ids: np.ndarray) -> np.ndarray:
        """Return the number of counted pages per key, or 0 for a key found only on other pages."""
        is_counted = self._counted[page_ids]
        return _count_distinct(
            groups.index[is_counted], page_ids[is_counted], len(groups.keys)
        )

    def _words_covered(
        self, starts: np.ndarray, passages: Sequence[int] = ()
    ) -> np.ndarray:
        """Count the words in each block covered by the substrings at `starts` or by `passages`."""
        mask = coverage_mask(starts, self._depth, len(self._tokens))
        if len(passages):
            mask[self._passages.tokens_of(_keys(passages))] = True
        mask[self._block_bounds[:-1]] = mask[self._block_bounds[1:] - 1] = False
        return segment_sums(mask, self._block_bounds)

    def _blocks_covered(self, words_covered: np.ndarray) -> list[np.ndarray]:
        return self._by_page(100 * words_covered >= _COVERED_PERCENT * self._n_words)

    def _articles(
        self, words_repeated: np.ndarray, words_common: np.ndarray
    ) -> list[Article]:
        repeated = self._blocks_covered(words_repeated)
        common = self._blocks_covered(words_common)
        return list(map(Article, self._parsed.pages, repeated, common))

    def _by_page(self, per_block: np.ndarray) -> list[np.ndarray]:
        return np.split(per_block, lengths_to_offsets(self._n_blocks)[1:-1])


# The aggregation passes in execution order, mapped to the `HostProfile` fields they populate.
AGGREGATION_PASSES = {
    HostSlice.nominate: ("candidates",),
    HostSlice.confirm: ("repeats", "passages"),
    HostSlice.survey: ("site_wide", "slots"),
}
# Fields that grow with the host. For these, a slice needs only the keys it reported counts for.
SLICE_FIELDS = ("passages", "slots")


def _fingerprint(text: str) -> int:
    return int.from_bytes(
        blake2b(text.encode(), digest_size=8).digest(), "little", signed=True
    )


def _min_support(host: HostProfile) -> int:
    return max(_REPEATED_PAGES, -(-host.n_pages // _REPEATED_ONE_IN))


def _keys(fingerprints: Sequence[int]) -> np.ndarray:
    return np.sort(np.asarray(fingerprints, np.int64))


def _count_distinct(
    group_ids: np.ndarray, page_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.bincount(np.unique(group_ids << 32 | page_ids) >> 32, minlength=n_groups)
