"""Locate the article among a page's text blocks, given which blocks repeat across its host.

Repetition alone misclassifies three cases, so the markup is also taken into account:

- Reader comments and rotating adverts are unique, and a host may have a single page. Blocks that
  the markup identifies as boilerplate are dropped whether or not they repeat.
- Articles get republished and quote each other. A block inside an article is dropped only if most
  of the host's original articles also contain it. A duplicate article keeps its remaining blocks.
- A run of unique blocks is excluded if it is separate from the article, or in a template slot that
  holds repeated text on other pages. So are copyright and cookie notices next to the article.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np

from stagewright.llm.html_blocks import Page, Section

# Weight of repeated text relative to unique text when locating an article without article markup.
_DUPLICATE_WEIGHT = 0.25
# A part of the page with this many times as much text takes precedence over the markup.
_DOMINANCE_RATIO = 4
# Matches the start of a copyright or cookie notice.
_LEGAL_NOTICE = re.compile(
    r"©|\(c\) ?\d{4}|copyright (?:©|\(c\)|\d{4})|(?:we use|this (?:web)?site uses) cookies",
    re.IGNORECASE,
)


class Article:
    """A page's article, located by its markup or, failing that, by the amount of unique text.

    `common` flags the `repeated` blocks that are frequent across the host. Every block of a
    republished page repeats, so only this mask can distinguish its template from its article.
    """

    def __init__(
        self, page: Page, repeated: np.ndarray, common: np.ndarray | None = None
    ):
        self._blocks = page.blocks
        self._repeated = repeated.tolist()
        self._by_furniture: dict[int, list[int]] = defaultdict(list)
        for index, block in enumerate(page.blocks):
            self._by_furniture[block.furniture].append(index)
        scope = self._largest(page, main_rank=1) or self._body()
        self._nearby = self._own_blocks(scope)
        article_section = self._largest(page, main_rank=2)
        self._inside = self._own_blocks(article_section) if article_section else []
        # An article element with little of the unique text and no headline is a teaser.
        self._is_marked = bool(article_section) and (
            self._has_headline(self._inside)
            or _DOMINANCE_RATIO * self._length(self._inside)
            >= self._length(self._unique(self._nearby))
        )
        if not self._is_marked and self._nearby:
            self._inside = self._densest_part(repeated)
            if common is not None and not self.is_original:
                self._inside = self._densest_part(common)

    @property
    def is_original(self) -> bool:
        return 2 * self._length(self._unique(self._inside)) > self._length(self._inside)

    def marked_blocks(self) -> list[int]:
        """Return the article's block indices if the markup delimits it, otherwise an empty list."""
        return self._inside if self._is_marked else []

    def text(self, site_wide: np.ndarray, in_template_slot: np.ndarray) -> str:
        indices = [index for index in self._inside if not site_wide[index]]
        if indices and not self._is_marked:
            indices = self._with_unique_runs(indices, in_template_slot)
        return "\n".join(self._blocks[index].text for index in indices)

    def _length(self, indices: list[int]) -> int:
        return sum(len(self._blocks[index].text) for index in indices)

    def _unique(self, indices: list[int]) -> list[int]:
        return [
            i for i in indices if not self._repeated[i] and not self._blocks[i].is_links
        ]

    def _is_notice(self, index: int) -> bool:
        return bool(_LEGAL_NOTICE.match(self._blocks[index].text))

    def _has_headline(self, indices: list[int]) -> bool:
        return any(self._blocks[index].is_headline for index in indices)

    def _own_blocks(self, section: Section) -> list[int]:
        """Return the indices of a section's blocks, excluding nested boilerplate."""
        indices = self._by_furniture[section.furniture]
        stop = (
            len(indices) if section.stop is None else bisect_left(indices, section.stop)
        )
        return indices[bisect_left(indices, section.first) : stop]

    def _largest(self, page: Page, main_rank: int) -> Section | None:
        """Return the largest section of this rank, preferring non-boilerplate, then a headline.

        A section inside boilerplate is eligible only if it has a headline.
        """
        best = None
        best_score = (False, False, 0)
        scanned_until = Counter()
        for section in page.sections:
            if (
                section.main_rank != main_rank
                or section.first < scanned_until[section.furniture]
            ):
                continue
            indices = self._own_blocks(section)
            score = (
                not section.furniture,
                self._has_headline(indices),
                self._length(indices),
            )
            if indices and any(score[:2]) and score > best_score:
                best, best_score = section, score
            if indices:
                scanned_until[section.furniture] = indices[-1] + 1
        return best

    def _body(self) -> Section:
        """Return the root, or a form or mislabelled element wrapping the headline and most prose."""
        root = Section(0, 0)
        wrapper = next(
            (block.section for block in self._blocks if block.is_headline), root
        )
        while wrapper.parent and wrapper.parent.furniture == wrapper.furniture:
            wrapper = wrapper.parent
        wrapped = [
            i for i in self._own_blocks(wrapper) if not self._blocks[i].is_headline
        ]
        root_length = self._length(self._unique(self._own_blocks(root)))
        return (
            wrapper
            if self._length(self._unique(wrapped)) > _DOMINANCE_RATIO * root_length
            else root
        )

    def _densest_part(self, repeated: np.ndarray) -> list[int]:
        """Return the block indices of the section that directly contains the most text.

        Repeated text is down-weighted rather than ignored, so this also works on duplicate pages.
        """
        prose = [index for index in self._nearby if not self._blocks[index].is_links]
        weights: Counter[Section] = Counter()
        for index in prose or self._nearby:
            block = self._blocks[index]
            section = block.section
            # Treat an element that wraps a single block as a paragraph of its parent.
            while section.parent and section.stop == section.first + 1:
                section = section.parent
            weights[section] += len(block.text) * (
                _DUPLICATE_WEIGHT if repeated[index] else 1
            )
        [(section, _)] = weights.most_common(1)
        section_range = range(len(self._blocks))[section.first : section.stop]
        return [index for index in self._nearby if index in section_range]

    def _with_unique_runs(
        self, indices: list[int], in_template_slot: np.ndarray
    ) -> list[int]:
        """Select the final blocks of an article that is not delimited by markup.

        The article's template slots are those holding its unique text, or its prose if it is a
        duplicate. Repeated blocks are kept only in those slots. Runs of unique blocks outside the
        article are kept if they are adjacent to it or continue in one of its slots.
        """
        paths = [block.path for block in self._blocks]
        prose = [index for index in indices if not self._blocks[index].is_links]
        slots = {
            paths[i]
            for i in (self._unique(indices) if self.is_original else prose or indices)
        }
        core = {i for i in indices if paths[i] in slots or self._blocks[i].is_headline}
        unique = self._unique(self._nearby)
        boilerplate = {i for i in unique if in_template_slot[i] or self._is_notice(i)}
        extra_indices = (i for i in unique if paths[i] in slots or i not in boilerplate)
        candidates = np.array(sorted(core.union(extra_indices)), np.int64)
        runs = np.split(candidates, np.flatnonzero(np.diff(candidates) > 1) + 1)
        article_runs = [
            run for run in runs if any(i in core or paths[i] in slots for i in run)
        ]
        return [index for run in article_runs for index in run]
