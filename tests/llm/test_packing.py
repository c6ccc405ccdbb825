from __future__ import annotations

import zlib
from collections import Counter
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagewright.llm import jobs, packing
from stagewright.llm.packing import assemble_sequences, pack_documents
from stagewright.llm.round_robin import DeficitRoundRobin
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, sample_rows
from tests.support import assert_rows_equal, get_data_folder

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_interleaving(
    sizes: list[int], weights: list[int], round_tokens: int
) -> list[int]:
    """Simulate deficit round robin and return the queue index of each token in the stream."""
    unit = 1 << 16
    remaining = list(sizes)
    deficits = [0] * len(sizes)
    stream = []
    while any(remaining):
        total_weight = sum(
            weight for weight, tokens in zip(weights, remaining) if tokens
        )
        for queue in [queue for queue, tokens in enumerate(remaining) if tokens]:
            deficits[queue] += int(
                np.ceil(weights[queue] / total_weight * (round_tokens * unit))
            )
            n_dequeued = min(remaining[queue], deficits[queue] // unit)
            deficits[queue] -= n_dequeued * unit
            remaining[queue] -= n_dequeued
            stream += [queue] * n_dequeued
    return stream


@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(1, 40)), min_size=1),
    st.integers(1, 16),
)
@settings(deadline=None)
def test_closed_form_matches_round_robin_simulation(queues, round_tokens):
    sizes, weights = map(list, zip(*queues))
    scheduler = DeficitRoundRobin(sizes, weights, round_tokens)
    stream = np.array(reference_interleaving(sizes, weights, round_tokens))
    for queue, size in enumerate(sizes):
        starts = np.arange(0, size, 7)
        _, turn_starts, turn_lengths = scheduler.turns(
            queue, starts, np.diff(starts, append=size)
        )
        spans = zip(scheduler.position_of(queue, turn_starts), turn_lengths)
        positions = [
            start + offset for start, n_tokens in spans for offset in range(n_tokens)
        ]
        assert positions == np.flatnonzero(stream == queue).tolist()


def assert_gapless(segments: list, window: int) -> None:
    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(position, window)
        assert 0 < segment.length <= window - segment.offset
        position += segment.length


def tokens_by_window(segments: list, source: str | None) -> np.ndarray:
    lengths = [segment.length * (segment.source == source) for segment in segments]
    return np.bincount([segment.sequence_id for segment in segments], lengths)


def test_every_token_is_packed_once(
    frame, vocabulary, tokenizer, monkeypatch, no_broadcast
):
    monkeypatch.setattr(packing, "BUCKET_TOKENS", 500)
    texts = [
        *EDGE_CASE_ROWS,
        *((n, random_text(n, n)) for n in range(60)),
        (77, random_text(77, 20_000)),
    ]
    rows = [(*row, [None, "hot", f"s{n}"][n % 3]) for n, row in enumerate(texts)]
    rows += [rows[-2]] * 2
    documents_df = frame(rows, SOURCE_DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS ids", "2 AS queue", "3 AS offset"
    )
    pack = partial(pack_documents, vocabulary=vocabulary, window=64, own_queues=3)
    segments = pack(documents_df.repartition(3)).collect()
    assert_gapless(segments, 64)

    expected = Counter()
    for doc_id, text, source in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, source, len(token_ids), *token) for token in enumerate(token_ids)
        )
    assert expected == Counter(
        (segment.doc_id, segment.source, segment.doc_tokens, *token)
        for segment in segments
        for token in enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
    )
    assert_rows_equal(pack(documents_df.repartition(5)), segments)


def test_windows_match_target_mixture_until_source_is_exhausted(
    frame, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "BUCKET_TOKENS", 500)
    rows = [(n, random_text(n, 40), ["books", "web", None][n % 3]) for n in range(90)]
    weights = {"books": 0.613, None: 0.004}
    segments = pack_documents(
        frame(rows, SOURCE_DOCUMENTS_SCHEMA), vocabulary, window=100, weights=weights
    ).collect()
    assert_gapless(segments, 100)
    n_mixed_windows = np.flatnonzero(tokens_by_window(segments, "books"))[-1]
    assert n_mixed_windows > 50
    for source, share in {**weights, "web": 0.383}.items():
        deviation = tokens_by_window(segments, source)[:n_mixed_windows] - 100 * share
        assert np.abs(deviation).max() <= 3 and np.abs(deviation.cumsum()).max() <= 3


def test_sources_in_shared_queue_are_scheduled_proportionally(
    frame, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "BUCKET_TOKENS", 500)
    pooled_counts = {"news": 600, None: 300, "": 100}
    sources = list(Counter({"web": 700, **pooled_counts}).elements())
    documents_df = frame(
        [(n, "a b", source) for n, source in enumerate(sources)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    segments = pack_documents(
        documents_df, vocabulary, window=64, own_queues=1
    ).collect()
    assert_gapless(segments, 64)
    cumulative_tokens = {
        source: tokens_by_window(segments, source).cumsum() for source in pooled_counts
    }
    for source, n_documents in pooled_counts.items():
        expected = (
            sum(cumulative_tokens.values()) * n_documents / sum(pooled_counts.values())
        )
        assert (
            np.abs(cumulative_tokens[source] - expected).max()
            <= 2 * segments[0].doc_tokens
        )


@pytest.mark.parametrize(
    "n_documents, last_window", [(11, [9, 9, 9, *[5] * 5]), (12, [9] * 4)]
)
def test_last_window_is_padded_unless_length_is_power_of_two(
    frame, vocabulary, n_documents, last_window
):
    documents_df = frame(
        [(n, "", "web") for n in range(n_documents)], SOURCE_DOCUMENTS_SCHEMA
    )
    segments_df = pack_documents(documents_df, vocabulary, window=8, end_id=9)
    remainder = n_documents - 8
    assert_rows_equal(
        assemble_sequences(segments_df, window=8, pad_id=5),
        [
            (0, 8, list(range(8)), [9] * 8),
            (1, remainder, list(range(remainder)), last_window),
        ],
    )


def test_handles_empty_input_and_rejects_zero_weight(frame, vocabulary):
    assert (
        pack_documents(frame([], SOURCE_DOCUMENTS_SCHEMA), vocabulary).collect() == []
    )
    with pytest.raises(ValueError, match="weights must be positive"):
        pack_documents(
            frame([], SOURCE_DOCUMENTS_SCHEMA), vocabulary, weights={"web": 0}
        )


def test_job_matches_tokenizer_checksums_and_corpus_mixture(spark, tokenizer):
    segments = jobs.mixture_packing(spark, get_data_folder("sf0.001")).collect()
    assert_gapless(segments, 1024)
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(segment.length for segment in segments) == total_tokens
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.doc_id][segment.start :][: segment.length]
        )
    for source in {segment.source for segment in segments}:
        token_counts = tokens_by_window(segments, source)
        assert (
            np.abs(token_counts[:-2] - 1024 * token_counts.sum() / total_tokens).max()
            <= 16
        )
