"""Parse possibly malformed HTML into text blocks with metadata derived from their markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"

# Elements that delimit a text block. The first set holds text rather than other blocks.
_TEXT_CONTAINER_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p "
    "pre summary ul".split()
)
_BLOCK_TAGS = _TEXT_CONTAINER_TAGS | frozenset(
    "article aside body br center details dialog div fieldset footer form header hr html main menu "
    "nav search section table tbody td tfoot th thead tr".split()
)
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
_HEADINGS = _SUBHEADINGS | {"h1"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Elements, ARIA roles and words in class names or ids that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object search select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar "
    "navigation search toolbar".split()
)
# These also apply to inline elements, where "comment" or "related" may well label article text.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer "
    "gdpr masthead menu modal nav navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond share sharing sidebar signup social subscribe "
    "toolbar widget".split()
)
# Boilerplate words with an optional prefix or suffix, as in "sitefooter" or "cookiebar".
_BOILERPLATE_NAME = re.compile(
    "(?:bottom|global|left|main|page|post|reader|right|side|site|sub|top|user)?"
    f"(?:{'|'.join(sorted(_BOILERPLATE_WORDS))}){{1,2}}"
    "(?:area|bar|block|box|container|form|links|list|panel|section|slot|unit|wrap|wrapper)?"
)
# Headings that introduce boilerplate sections, in English, German, French and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |no )?(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)|advertisement"
    r"|(?:popular|recent|related) (?:articles|posts|stories)|most read|you m(?:ay|ight) also like"
    r"|kommentare?|anzeige|ähnliche artikel|commentaires?|publicité|à lire aussi"
    r"|comentarios?|publicidad|artículos relacionados)(?: \(\d+\))? ?:?",
    re.IGNORECASE,
)
# Words indicating that a class name describes a state or topic, as in "has-sidebar" or "tag-social".
_QUALIFIERS = frozenset("category has no tag with without".split())

# Every alternative can terminate at the end of the input, so unclosed markup is never rescanned.
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |({_RAW_TEXT_TAGS})(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1(?=[\s/>])[^>]*>?|\Z))
        |(/?[a-z](?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
        |[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_TAG_NAME = re.compile(r"(/?)([^\s/]+)")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class _Tag(NamedTuple):
    name: str
    closes: bool
    is_block: bool
    is_empty: bool = False
    signature: bytes = b""
    is_furniture: bool = False
    is_header: bool = False
    main_rank: int = 0


class Block(NamedTuple):
    """A run of text between block-level tags.

    `path` is a hash of its ancestor elements and identifies a slot in the site's template.
    `furniture` is the number of ancestors marked as boilerplate (menus, adverts, comments, etc.).
    """

    text: str
    path: int
    furniture: int
    is_links: bool
    is_headline: bool
    section: Section


@dataclass(eq=False)
class Section:
    """An element containing the blocks from index `first` up to, but excluding, `stop`.

    `main_rank` is 2 if it is marked as an article, 1 if marked as main content, and 0 otherwise.
    """

    first: int
    furniture: int
    main_rank: int = 0
    parent: Section | None = None
    stop: int | None = None


@dataclass
class Page:
    """A parsed page. `sections` holds the root section, then the others in start tag order."""

    sections: list[Section] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def flat(self) -> tuple[list[tuple], list[tuple]]:
        """Return the sections and blocks as serializable tuples, referencing sections by index."""
        section_indices = {
            section: index for index, section in enumerate(self.sections)
        }
        sections = [
            (s.first, s.furniture, s.main_rank, section_indices.get(s.parent), s.stop)
            for s in self.sections
        ]
        return sections, [
            (*block[:-1], section_indices[block.section]) for block in self.blocks
        ]

    @classmethod
    def from_flat(cls, sections: list[tuple], blocks: list[tuple]) -> Page:
        restored: list[Section] = []
        for *values, parent, stop in sections:
            restored.append(
                Section(*values, None if parent is None else restored[parent], stop)
            )
        return cls(
            restored, [Block(*values, restored[index]) for *values, index in blocks]
        )


class _OpenElement(NamedTuple):
    name: str
    path: int
    furniture: int
    in_header: bool
    section: Section


class BlockParser:
    """Parses pages one at a time, caching parsed tags because they recur across a site."""

    def __init__(self) -> None:
        self._tags: dict[str, _Tag] = {}

    def read(self, html: str | None) -> Page:
        self._page, self._pieces, self._link_chars = Page([Section(0, 0)]), [], 0
        self._stack, self._open = [
            _OpenElement("", 0, 0, False, self._page.sections[0])
        ], Counter()
        self._holder = self._stack[0]
        parts = _MARKUP.split((html or "").removeprefix("\ufeff"))
        for text, raw_tag in zip(parts[::3], [*parts[2::3], None]):
            if text:
                self._add(text)
            if raw_tag:
                tag = self._tags.get(raw_tag) or self._tags.setdefault(
                    raw_tag, _describe(raw_tag)
                )
                if tag.is_block and self._pieces:
                    self._end_block()
                self._close(tag.name) if tag.closes else self._start(tag)
                if tag.is_block or self._stack[-1].furniture < self._holder.furniture:
                    self._end_block()
                    self._holder = self._stack[-1]
        self._end_block()
        return self._page

    def _add(self, text: str) -> None:
        # Skip inline boilerplate, such as a button, without splitting the current block.
        if self._stack[-1].furniture == self._holder.furniture:
            if "&" in text:
                text = unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
            self._pieces.append(text)
            if self._open["a"]:
                self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            if self._holder.name in _SUBHEADINGS and _BOILERPLATE_HEADING.fullmatch(
                text
            ):
                self._mark_announced_section()
            _, path, boilerplate_depth, in_header, section = self._holder
            is_headline = self._open["h1"] > 0
            is_links = 2 * self._link_chars > len(text)
            # Header content is boilerplate, except for the headline in an article's header.
            in_article = self._open["article"] or self._open["main"]
            boilerplate_depth += in_header and not (is_headline and in_article)
            self._page.blocks.append(
                Block(text, path, boilerplate_depth, is_links, is_headline, section)
            )
        self._pieces, self._link_chars = [], 0

    def _mark_announced_section(self) -> None:
        """Mark the current section as boilerplate if it starts with the heading just parsed."""
        section = self._holder.section
        if section.main_rank or not 0 < section.first == len(self._page.blocks):
            return
        section.furniture += 1
        self._holder = self._holder._replace(furniture=self._holder.furniture + 1)
        updated_entries = []
        while self._stack[-1].section is section:
            entry = self._stack.pop()
            updated_entries.append(entry._replace(furniture=entry.furniture + 1))
        self._stack += reversed(updated_entries)

    def _start(self, tag: _Tag) -> None:
        # Plain inline elements are not tracked, so their unmatched end tags cannot close a block.
        should_track = (
            tag.is_block or tag.is_furniture or tag.name == "a" or self._open[tag.name]
        )
        if tag.is_empty or not should_track:
            return
        if tag.is_block:
            self._close("p")
        while self._stack[-1].name in _IMPLIED_END_TAGS.get(tag.name, ()):
            self._close(self._stack[-1].name)
        _, path, boilerplate_depth, in_header, section = self._stack[-1]
        boilerplate_depth += tag.is_furniture
        if tag.is_block:
            path = crc32(tag.signature, path)
            if tag.name not in _TEXT_CONTAINER_TAGS:
                section = Section(
                    len(self._page.blocks), boilerplate_depth, tag.main_rank, section
                )
                self._page.sections.append(section)
        in_header = tag.is_header or (in_header and not tag.main_rank)
        self._stack.append(
            _OpenElement(tag.name, path, boilerplate_depth, in_header, section)
        )
        self._open[tag.name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, and its open descendants."""
        while self._open[name]:
            closed = self._stack.pop()
            self._open[closed.name] -= 1
            if closed.section is not self._stack[-1].section:
                closed.section.stop = len(self._page.blocks) + bool(self._pieces)
            if closed.name == name:
                return


def _describe(raw_tag: str) -> _Tag:
    name_match = _TAG_NAME.match(raw_tag)
    name = name_match[2].lower()
    if name_match[1]:
        return _Tag(name, closes=True, is_block=name in _BLOCK_TAGS)
    attribute_matches = _ATTRIBUTE.findall(raw_tag, name_match.end())
    attributes = {
        key.lower(): "".join(value) for key, *value in reversed(attribute_matches)
    }
    classes = attributes.get("class", "").split()
    role = attributes.get("role", "").lower()

    words: set[str] = set()
    is_block = name in _BLOCK_TAGS
    is_custom = "-" in name
    if name not in ("html", "body", "main"):
        # Ignore heading ids, which are usually generated from the heading text.
        labels = [*classes, "" if name in _HEADINGS else attributes.get("id", "")]
        for label in [
            *labels,
            attributes.get("itemprop", ""),
            name if is_custom else "",
        ]:
            label_words = {word.lower() for word in _NAME_WORD.findall(label)}
            words |= set() if label_words & _QUALIFIERS else label_words
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or ((is_block or is_custom) and any(map(_BOILERPLATE_NAME.fullmatch, words)))
        or not words.isdisjoint(_ADVERT_WORDS)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
    return _Tag(
        name,
        closes=False,
        is_block=is_block,
        is_empty=name in _VOID_TAGS
        or (raw_tag.endswith("/") and not is_block and name != "a"),
        signature=re.sub(r"\d+", "", " ".join([name, *classes[:1]])).encode(
            errors="replace"
        ),
        is_furniture=is_boilerplate,
        is_header=name == "header" or (name == "div" and "header" in words),
        main_rank=2 if "article" in (name, role) else int("main" in (name, role)),
    )
