"""Synthetic test texts and helpers for loading the sample tables as Python rows."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq

from tests.support import get_data_folder

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Null and duplicate IDs and rows, blank texts, and non-ASCII whitespace.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "one"),
    (903, "one"),
    (903, "ONE two"),
    (None, "one two"),
    (None, None),
    (-904, "no break here \x00 \x1c \x85 É é 😀 é"),
    (2**63 - 2, "x" * 5000 + " " + "x" * 4999 + "y"),
]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase_words(text: str | None) -> list[str]:
    return tokenize_words((text or "").encode().lower().decode())


def random_text(seed: int, n_words: int, vocab_size: int = 100_000) -> str:
    """Generate random lowercase words from a vocabulary of `vocab_size` words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(
        f"wo{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"edit{seed}x{edit_index}"], [], [words[pos]] * 2]
        )
    return " ".join(words)


def sample_rows(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_data_folder(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
