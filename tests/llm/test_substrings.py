from __future__ import annotations

import math

import pytest

from stagewright.llm import jobs
from stagewright.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    apply_random_edits,
    random_text,
    tokenize_words,
)
from tests.support import assert_matches_sql, assert_rows_equal, get_data_folder


def remove_duplicate_substrings_reference(
    rows: list[tuple], window: int
) -> list[tuple]:
    ranked_docs = [
        (math.inf if n is None else n, n, tokenize_words(text)) for n, text in rows
    ]
    min_rank_by_ngram: dict[tuple, float] = {}
    for rank, _, words in sorted(ranked_docs, key=lambda row: row[0]):
        for i in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(tuple(words[i : i + window]), rank)
    deduplicated_rows = []
    for rank, doc_id, words in ranked_docs:
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            i for i in starts if min_rank_by_ngram[tuple(words[i : i + window])] < rank
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        deduplicated_rows.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                remaining_words,
                sorted(removed_positions),
            )
        )
    return deduplicated_rows


def assert_substrings_removed(frame, rows: list[tuple], window: int) -> None:
    actual = [
        (
            *(row.doc_id, row.n_words, row.n_removed, tokenize_words(row.text)),
            [
                start + offset
                for start, length in row.removed_spans
                for offset in range(length)
            ],
        )
        for row in remove_duplicate_substrings(
            frame(rows, DOCUMENTS_SCHEMA).repartition(3), window=window
        ).collect()
    ]
    assert_rows_equal(actual, remove_duplicate_substrings_reference(rows, window))


@pytest.mark.parametrize("window", [1, 2, 7, 10])
def test_deduplicates_texts_with_two_word_vocabulary(frame, many_bundles, window):
    rows = [(n * 7919 % 101 - 50, random_text(n, n, 2)) for n in range(80)]
    assert_substrings_removed(
        frame, [*rows, *EDGE_CASE_ROWS, rows[60], (None, rows[70][1])], window
    )


def test_detects_only_duplicates_of_at_least_fifty_words_at_any_offset(
    frame, many_bundles
):
    rows = []
    for offset in range(27):
        for length in (49, 50):
            passage = random_text(1000 * length + offset, length)
            for prefix_length in (offset, 3):
                seed = len(rows)
                rows.append(
                    (
                        seed,
                        f"{random_text(seed, prefix_length)} {passage} {random_text(seed + 500, seed % 3)}",
                    )
                )
    assert {row[2] for row in remove_duplicate_substrings_reference(rows, 50)} == {
        0,
        50,
    }
    assert_substrings_removed(frame, rows, 50)


def test_deduplicates_frequent_passage_and_long_texts(frame, many_bundles):
    passage = random_text(1, 90)
    long_text = random_text(2, 40_000)
    rows = [
        (n, f"{random_text(n, n % 30)} {apply_random_edits(passage, n, n % 2)}")
        for n in range(10, 200)
    ]
    long_rows = [
        (5, long_text),
        (300, apply_random_edits(long_text, 3, 300)),
        (6, "la " * 5000),
        (301, "la " * 60),
    ]
    assert_substrings_removed(frame, rows + long_rows, 50)


def test_preserves_whitespace_and_other_columns(frame):
    expected_by_text = {
        "a b c": "a b c",
        " x\t\ty \n": " x\t\ty \n",
        "x\n\na b\nc  y\tz": "x\n\ny\tz",
        "a b c\nq\n": "q\n",
        " r \n a b c \n": " r",
        " a b c ": "",
        "a b c s a b c t a b c": "s t",
        None: None,
    }
    schema = "row_id int, text string, `a.b` array<int>, N_Words string, doc_id int"
    rows = [
        (7, text, [n, None], "replaced", n) for n, text in enumerate(expected_by_text)
    ]
    result_df = remove_duplicate_substrings(frame(rows, schema), window=3).drop(
        "n_removed", "removed_spans"
    )
    assert result_df.columns == ["row_id", "text", "a.b", "doc_id", "n_words"]
    assert_rows_equal(
        result_df,
        [
            (7, expected_by_text[t], extra, n, len(tokenize_words(t)))
            for _, t, extra, _, n in rows
        ],
    )


def test_handles_empty_input(frame):
    assert remove_duplicate_substrings(frame([], DOCUMENTS_SCHEMA)).isEmpty()


def test_job_matches_reference_sql(spark):
    folder = get_data_folder("sf0.001")
    result_df = jobs.substring_dedup(spark, folder).drop("removed_spans")
    assert_matches_sql(result_df, jobs.expected_sql("substring_dedup"), folder)
