"""Byte-level BPE encoding and decoding, vectorised over a batch of words.

The symbols of a batch's distinct words are stored in one flat array. The merge rank of each
adjacent pair is found by binary search in the vocabulary's sorted pair keys. Each round merges the
lowest-ranked pairs of every word at once. Only pairs adjacent to a merge are looked up again, and
words with no remaining merges are removed from the array.

A word needs one round per merge rank it contains, so words are first split between any two bytes
that no merge joins. This does not change the tokens, and limits the number of rounds on text
without spaces.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType

from stagewright.functions.literals import column as named
from stagewright.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    ranges,
    run_start_mask,
)
from stagewright.llm.frames import map_column
from stagewright.llm.pretokenize import character_classes, word_start_mask

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_NO_MERGE = np.iinfo(np.int32).max

# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onwards.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _byte_alphabet() -> dict[str, int]:
    non_printable = sorted(set(range(0x100)) - set(_PRINTABLE))
    return {chr(byte): byte for byte in _PRINTABLE} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


class Vocabulary:
    """An array-backed byte-level BPE vocabulary, small enough to serialise with every task."""

    def __init__(
        self,
        token_to_id: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        special_tokens: Mapping[str, int] | None = None,
    ):
        alphabet = _byte_alphabet()
        self._special = {
            text.encode(): token_id for text, token_id in (special_tokens or {}).items()
        }
        id_to_bytes = {token_id: text for text, token_id in self._special.items()}
        for token, token_id in token_to_id.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(alphabet.__getitem__, token))
        self.size = max(id_to_bytes) + 1
        token_bytes = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(self.size + 1)],
            pa.binary(),
        )
        self._spellings, self._spelling_bounds = to_bytes_and_offsets(token_bytes)
        self._byte_ids = np.array(
            [token_to_id[c] for c in sorted(alphabet, key=alphabet.get)], np.int32
        )
        self._classes = character_classes()

        self._merged = np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        )
        keys = [
            token_to_id[left] * self.size + token_to_id[right] for left, right in merges
        ]
        self._pair_keys = np.sort(np.array([*keys, self.size**2], np.int64))
        self._pair_ranks = np.append(np.argsort(keys), _NO_MERGE).astype(np.int32)
        boundary_pairs = [
            alphabet[left[-1]] << 8 | alphabet[right[0]] for left, right in merges
        ]
        self._never_joined = ~np.isin(np.arange(1 << 16), boundary_pairs)

    @classmethod
    def load(cls, path: str | Path | None = None) -> Vocabulary:
        """Load a `tokenizers` JSON file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        config = json.loads(path.read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        unsupported_model_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        unsupported_token_options = ("single_word", "lstrip", "rstrip")
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(name) for name in unsupported_model_options)
            or any(
                token.get(name)
                for token in added_tokens
                for name in unsupported_token_options
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return cls(
            model["vocab"],
            merges,
            {token["content"]: token["id"] for token in added_tokens},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode `texts` into a flat array of token ids and the offsets of each text within it."""
        data, offsets = to_bytes_and_offsets(texts)
        starts, ends, special_ids = self._find_special(texts, data, offsets)
        is_word_start = word_start_mask(
            data, np.concatenate([offsets, starts, ends]), self._classes
        )
        is_word_start[1:-1] |= self._never_joined[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_word_start[ranges(starts + 1, ends - starts - 1)] = False
        word_offsets = np.flatnonzero(is_word_start)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        symbols, symbol_starts, lengths = self._merge_rounds(
            *to_bytes_and_offsets(words.dictionary)
        )
        word_ids = words.indices.to_numpy()
        symbol_starts = symbol_starts[word_ids]
        lengths = lengths[word_ids]
        special_pos = np.searchsorted(word_offsets, starts)
        symbol_starts[special_pos], lengths[special_pos] = (
            len(symbols) + np.arange(len(special_pos)),
            1,
        )
        ids = np.append(symbols, special_ids.astype(np.int32))[
            ranges(symbol_starts, lengths)
        ]
        return ids, lengths_to_offsets(lengths)[np.searchsorted(word_offsets, offsets)]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids into a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        data, offsets = to_bytes_and_offsets(
            to_binary_array(self._spellings, self._spelling_bounds).take(ids)
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = to_binary_array(data, offsets[lengths_to_offsets(lengths)]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _find_special(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Find special tokens in `data`; return a 3 x N array of their starts, ends and ids."""
        has_special = np.zeros(len(texts), bool)
        for token in self._special:
            has_token = pc.match_substring(texts, token.decode()).fill_null(False)
            has_special |= has_token.to_numpy(zero_copy_only=False)
        longest_first = sorted(self._special, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        matches = [
            (*match.span(), self._special[bytes(match[0])])
            for i in np.flatnonzero(has_special)
            for match in pattern.finditer(data.data, offsets[i], offsets[i + 1])
        ]
        return np.array(matches, np.int64).reshape(-1, 3).T

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        pos = np.searchsorted(self._pair_keys, keys)
        return np.where(self._pair_keys[pos] == keys, self._pair_ranks[pos], _NO_MERGE)

    def _merge_rounds(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply all merges; return the symbols and each word's start offset and symbol count."""
        symbols = self._byte_ids[data]
        word_ids = segment_ids(np.diff(offsets)).astype(np.int32)
        # ranks[i] is the rank of the pair (i, i + 1). A word's last symbol does not start a pair.
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[offsets[1:] - 1] = _NO_MERGE
        finished_symbols = [symbols[:0]]
        finished_word_ids = [word_ids[:0]]
        while len(symbols):
            starts = np.flatnonzero(run_start_mask(word_ids))
            sizes = np.diff(starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            is_active = min_ranks != _NO_MERGE
            finished_symbols.append(symbols[~is_active])
            finished_word_ids.append(word_ids[~is_active])

            merge_pos = np.flatnonzero((ranks == min_ranks) & is_active)
            # Pairs overlap in a run of identical symbols, so merge every other pair from the left.
            run_starts = np.maximum.accumulate(
                merge_pos * (np.diff(merge_pos, prepend=-2) > 1)
            )
            merge_pos = merge_pos[(merge_pos - run_starts) % 2 == 0]
            symbols[merge_pos] = self._merged[ranks[merge_pos]]
            ranks[merge_pos], is_active[merge_pos + 1] = -1, False
            active_pos = np.flatnonzero(is_active)
            symbols = symbols[active_pos]
            word_ids = word_ids[active_pos]
            ranks = ranks[active_pos]

            is_merged = ranks < 0
            ranks[is_merged] = _NO_MERGE
            stale_pos = np.flatnonzero(
                (is_merged[:-1] | is_merged[1:]) & (word_ids[:-1] == word_ids[1:])
            )
            ranks[stale_pos] = self._ranks(symbols[stale_pos], symbols[stale_pos + 1])

        word_ids = np.concatenate(finished_word_ids)
        starts = np.flatnonzero(run_start_mask(word_ids))
        symbol_starts = np.empty(len(starts), np.int64)
        symbol_starts[word_ids[starts]] = starts
        return np.concatenate(finished_symbols), symbol_starts, np.bincount(word_ids)


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Replace each row's text with its token ids. Null or empty text produces an empty list.

    Special tokens that appear in the text are encoded as such, but none are added. Other columns
    and duplicate rows are preserved, except that an existing `ids_column` is overwritten.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(*vocabulary.encode(texts))

    text = named(text_column).cast("string")
    return map_column(
        documents,
        text,
        encode_batch,
        ids_column,
        ArrayType(IntegerType()),
        [text_column],
    )


def decode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each row's token ids, including special tokens, into `text_column`.

    Null and unknown ids are skipped, and a null list produces an empty string. Invalid UTF-8, which
    can occur at the boundaries of a packed chunk, is replaced with U+FFFD.
    """
    ids = named(ids_column).cast("array<int>")
    return map_column(documents, ids, vocabulary.decode, text_column, StringType())
