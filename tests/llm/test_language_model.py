from __future__ import annotations

import math
from collections import Counter

import pytest

from stagewright.llm import jobs
from stagewright.llm.language_model import score_documents
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    tokenize_lowercase_words,
    random_text,
    sample_rows,
)
from tests.support import get_data_folder


def count_ngrams(text: str | None, order: int) -> Counter:
    words = tokenize_lowercase_words(text)
    spans = (
        (pos, pos + n) for n in range(1, order + 1) for pos in range(len(words) - n + 1)
    )
    return Counter(tuple(words[start:stop]) for start, stop in spans) + Counter(
        {(): len(words)}
    )


def reference_scores(
    rows: list[tuple], order: int, corpus: list[tuple] | None = None
) -> list[tuple]:
    counts, scores = Counter(), []
    for _, text in rows if corpus is None else corpus:
        counts.update(count_ngrams(text, order))
    for doc_id, text in rows:
        held_out_counts = count_ngrams(text, order) if corpus is None else Counter()
        words = tokenize_lowercase_words(text)
        log10_score = 0.0
        n_unseen = 0
        n_backoffs = 0
        for pos in range(len(words)):
            ngram, backoff_factor = tuple(words[max(0, pos - order + 1) : pos + 1]), 1.0
            while len(ngram) > 1 and counts[ngram] == held_out_counts[ngram]:
                ngram, backoff_factor = ngram[1:], backoff_factor * 0.4
            ngram_count, context_count = (
                counts[g] - held_out_counts[g] + (len(ngram) == 1)
                for g in (ngram, ngram[:-1])
            )
            log10_score += math.log10(backoff_factor * ngram_count / context_count)
            n_unseen += counts[ngram[-1:]] == held_out_counts[ngram[-1:]]
            n_backoffs += backoff_factor < 1
        scores.append((doc_id, len(words), n_unseen, n_backoffs, log10_score))
    return scores


def assert_scores(actual, expected: list[tuple]) -> None:
    actual, expected = (
        sorted(rows, key=lambda row: repr(row[:4])) for rows in (actual, expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], abs=1e-9
    )
    for row in actual:
        perplexity = 10 ** (-row.log10_score / row.n_words) if row.n_words else None
        assert row.perplexity == pytest.approx(perplexity)


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_implementation(frame, many_bundles, order):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, random_text(n, 7 * n, 12)) for n in range(40)),
        (50, random_text(50, 30_000, 40)),
    ]
    documents_df = (
        frame(rows, DOCUMENTS_SCHEMA)
        .repartition(3)
        .selectExpr("*", "1 AS n_words", "2 AS bundle")
    )
    assert_scores(
        score_documents(documents_df, order=order).collect(),
        reference_scores(rows, order),
    )


def test_text_similar_to_training_corpus_has_lower_perplexity(
    frame, many_bundles, monkeypatch
):
    monkeypatch.setattr("stagewright.llm.bundles.FAN_OUT", 1)
    corpus = [
        (n, f"the cat sat on the mat {random_text(n, 30, 20)}") for n in range(30)
    ]
    rows = [
        (1, "The cat sat on the mat"),
        (2, "mat the on sat cat the"),
        (3, "dogs bark loudly"),
    ]
    actual = score_documents(
        frame(rows, DOCUMENTS_SCHEMA), frame(corpus, DOCUMENTS_SCHEMA)
    ).collect()
    assert_scores(actual, reference_scores(rows, 3, corpus))
    assert [row.doc_id for row in sorted(actual, key=lambda row: row.perplexity)] == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "all alone here")]])
def test_handles_input_without_training_data(frame, rows):
    actual = score_documents(frame(rows, DOCUMENTS_SCHEMA), order=2).collect()
    assert_scores(actual, reference_scores(rows, 2))


def test_job_counts_ngrams_across_all_documents(spark):
    actual = jobs.backoff_scores(spark, get_data_folder("sf0.001")).collect()
    assert_scores(
        actual, reference_scores(sample_rows("documents", "doc_id", "text"), 3)
    )
