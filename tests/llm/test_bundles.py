from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagewright.llm import bundles
from stagewright.llm.bundles import ShardedCounter
from stagewright.llm.words import TokenizedBatch, window_hashes
from tests.llm.corpus import tokenize_words

TEXTS = st.lists(st.none() | st.text("ab\x00é😀 \t\n\x0b\x85", max_size=40), max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_regex_and_word_hashes_are_one_to_one(texts):
    batch = TokenizedBatch(pa.array(["skipped", *texts], pa.string())[1:])
    words = [
        bytes(batch.data[start:end]).decode()
        for start, end in zip(batch.starts, batch.ends)
    ]
    assert words == [word for text in texts for word in tokenize_words(text)]
    assert batch.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    hashes = batch.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(st.lists(st.sampled_from("ab"), max_size=80), st.integers(1, 12))
@settings(deadline=None)
def test_window_hashes_are_one_to_one(letters, width):
    hashes = window_hashes(
        TokenizedBatch(pa.array([" ".join(letters)])).hashes(), width
    ).tolist()
    windows = [
        tuple(letters[pos : pos + width]) for pos in range(len(letters) - width + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


@given(st.dictionaries(st.integers(0, 2**64 - 1), st.integers(-(2**63), 2**63 - 1)))
@settings(deadline=None)
def test_values_round_trip_regardless_of_shard_order(values_by_key):
    counter = ShardedCounter("test", n_keys=10**8, key_bytes=5)
    keys = sorted(values_by_key)
    values = np.array([values_by_key[key] for key in keys], np.int64)
    requests = pa.table(counter.deal(0, np.array(keys, np.uint64), values))
    responses = requests.rename_columns({"values": "totals"}).sort_by(
        [("shard", "descending")]
    )
    responses = responses.append_column(
        "tally", pa.array(["test"] * len(responses), pa.string())
    )
    assert counter.totals(responses).tolist() == values.tolist()


@pytest.mark.parametrize("fan_out", [100, 3], ids=["direct", "relayed"])
def test_each_bundle_receives_totals_for_its_keys(spark, monkeypatch, fan_out):
    monkeypatch.setattr(bundles, "SHARD_KEYS", 100)
    monkeypatch.setattr(bundles, "FAN_OUT", fan_out)
    counter = ShardedCounter("test", n_keys=2000, key_bytes=4)
    rng = np.random.default_rng(1)
    key_pool = rng.integers(0, 2**64, 300, np.uint64)
    bundle_keys = [
        np.unique([key_pool[0], *rng.choice(key_pool, 5 * bundle_id)])
        for bundle_id in range(24)
    ]
    expected = sum(
        (Counter(dict.fromkeys(keys, n + 1)) for n, keys in enumerate(bundle_keys)),
        Counter(),
    )
    batches = [
        counter.deal(n, keys, np.full(len(keys), n + 1))
        for n, keys in enumerate(bundle_keys)
    ]
    sharded_df = spark.createDataFrame(pa.Table.from_batches(batches))
    requests_df = sharded_df.filter("bundle < 20")
    count_only_df = sharded_df.filter("bundle >= 20")

    responses = bundles.join_totals(
        counter, requests_df, unanswered=count_only_df
    ).toArrow()
    assert set(responses["bundle"].to_pylist()) == set(range(20))
    for bundle_id, keys in enumerate(bundle_keys[:20]):
        bundle_responses = responses.filter(responses["bundle"].to_numpy() == bundle_id)
        assert counter.totals(bundle_responses).tolist() == [
            expected[key] for key in keys
        ]
