r"""Pre-tokenise a batch of texts into words for byte-level BPE.

Equivalent to the standard GPT-2 regex, but implemented with character class lookups in NumPy:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import numpy as np

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Suffixes that form a single word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Unicode has no letters, numbers or spaces beyond its first four planes.
_NUM_CLASSIFIED_CODE_POINTS = 0x40000


def character_classes() -> np.ndarray:
    """Build a table of character classes by code point. The last entry covers all higher ones.

    Classes come from the `tokenizers` regex engine, because Python's own tables use a different
    Unicode version and disagree on thousands of letters.
    """
    # Import lazily: executors receive the precomputed table and do not need this package.
    from tokenizers import Regex, normalizers

    class_table = np.full(_NUM_CLASSIFIED_CODE_POINTS + 1, _OTHER, np.uint8)
    characters = "".join(
        map(chr, [*range(0xD800), *range(0xE000, _NUM_CLASSIFIED_CODE_POINTS)])
    )
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        members = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
            characters
        )
        class_table[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return class_table


def word_start_mask(
    data: np.ndarray, offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts in UTF-8 `data`, plus its end. Words never cross `offsets`."""
    size = len(data)
    data = np.concatenate([data, np.zeros(3, np.uint8)])
    classes = _byte_classes(data, class_table)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[offsets] = True
    is_word_start = is_boundary.copy()
    is_word_start[1:size] |= classes[1:size] != classes[: max(size - 1, 0)]

    # Split off the last whitespace character before a word. If it is a space, it joins the word.
    word_pos = (
        np.flatnonzero(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:]
        )
        + 1
    )
    prev_char_pos = word_pos - 1
    for _ in range(2):
        prev_char_pos -= (data[prev_char_pos] & 0xC0) == 0x80
    is_word_start[prev_char_pos] = True
    is_word_start[word_pos[data[prev_char_pos] == 0x20]] = False

    apostrophes = np.flatnonzero((data == 0x27) & is_word_start)
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(suffix, 1):
            matches = matches[(data[matches + i] == byte) & ~is_boundary[matches + i]]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return is_word_start[: size + 1]


def _byte_classes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Return the class of the character that each UTF-8 byte belongs to."""
    classes = class_table[data]
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = (data[starts] & (0x7F >> width)).astype(np.int32)
        for i in range(1, width):
            code_points = code_points << 6 | (data[starts + i] & 0x3F)
        classes[starts[:, None] + np.arange(width)] = class_table.take(
            code_points, mode="clip"
        )[:, None]
    return classes
