from __future__ import annotations

import os
import random
import string
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagewright.llm import bpe, jobs
from stagewright.llm.arrays import to_list_array
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, sample_rows
from tests.support import assert_rows_equal, get_data_folder

FRAGMENTS = [
    *"'''   \n\t\r\x00\x1c\x85\xa0 　stdmSaaé1²٣!.😀漢́",
    *("re", "ve", "ll", "the", "<|endoftext|>", "<|endof", "text|>", "====", "0000"),
]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
)


def assert_matches_reference_tokenizer(
    vocabulary, tokenizer, texts: list[str | None]
) -> None:
    ids = to_list_array(*vocabulary.encode(pa.array(texts, pa.string())))
    expected_texts = [text or "" for text in texts]
    assert ids.to_pylist() == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in expected_texts
    ]
    assert vocabulary.decode(ids).to_pylist() == expected_texts


@given(texts=st.lists(TEXTS, max_size=6))
@settings(max_examples=600, deadline=None)
def test_encode_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    assert_matches_reference_tokenizer(vocabulary, tokenizer, texts)


def test_encodes_all_unicode_planes_and_very_long_words(vocabulary, tokenizer):
    code_points = [
        *range(1, 0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x110000, 41),
    ]
    texts = ["".join(f"a{chr(code)}'s {chr(code)}1" for code in code_points)]
    texts += [
        "a" * 100_001,
        " " * 50_000,
        "=-" * 30_000,
        random_text(1, 3000).replace(" ", ""),
    ]
    assert_matches_reference_tokenizer(vocabulary, tokenizer, texts)


@pytest.mark.parametrize(
    "letters",
    [
        string.ascii_lowercase,
        string.digits,
        "ACGT",
        "".join(map(chr, range(0x4E00, 0x9FA5))),
    ],
    ids=["latin", "digits", "bases", "han"],
)
def test_encodes_text_without_spaces_as_single_word(vocabulary, tokenizer, letters):
    text = "".join(random.Random(0).choices(letters, k=200_000))
    assert_matches_reference_tokenizer(
        vocabulary, tokenizer, [text, f"{text[:9]}<|endoftext|>{text[:9]}"]
    )


@given(
    id_lists=st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=9)
    )
)
@settings(deadline=None)
def test_decode_matches_reference_tokenizer(vocabulary, tokenizer, id_lists):
    actual = vocabulary.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert actual == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, (1, random_text(1, 500_000))]], ids=["empty", "odd"]
)
def test_round_trip_preserves_rows_and_other_columns(frame, vocabulary, rows):
    documents_df = frame(rows, "doc_id long, text string").selectExpr(
        "*", "7 AS value", "'old' AS token_ids", "map(1, doc_id) AS `c.0`"
    )
    decoded_df = bpe.decode(bpe.encode(documents_df, vocabulary), vocabulary)
    assert decoded_df.columns == ["doc_id", "value", "c.0", "token_ids", "text"]
    assert_rows_equal(
        decoded_df.drop("token_ids"), [(n, 7, {1: n}, text or "") for n, text in rows]
    )


def test_decode_skips_null_and_unknown_ids(frame, vocabulary):
    tokens_df = frame([(None,), ([0, None, -1, 10**6, 0],)], "token_ids array<long>")
    assert_rows_equal(
        bpe.decode(tokens_df, vocabulary).select("text"), [("",), ("!!",)]
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_job_digests_match_reference_tokenizer(spark, tokenizer):
    expected = []
    for doc_id, text in sample_rows("documents", "doc_id", "text", scale="sf0.01"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(jobs.bpe_round_trip(spark, get_data_folder("sf0.01")), expected)
