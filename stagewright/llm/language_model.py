"""Stupid-backoff scoring (Brants et al., 2007) using corpus-wide n-gram counts.

Each order has one count table, hash-partitioned by n-gram. Each table is joined to the n-grams
exploded from the documents, and word log scores are summed per document. No table is pruned,
broadcast or collected onto a single node. See `bundles` for how the join rows are packed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

from stagewright.llm.arrays import GroupIndex, combine_hashes, segment_sums
from stagewright.llm.bundles import Bundles, ShardedCounter, join_totals
from stagewright.llm.words import TokenizedBatch, window_hashes

# With a six-byte key within each shard, about one n-gram in 200 million collides and shares a count.
_KEY_BYTES = 6
_SCORE_SCHEMA = (
    "doc_id long, n_words long, n_unseen long, n_backed_off long, log10_score double"
)


def score_documents(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each word of each document, given the preceding `order - 1` words.

    A word's score is `count(context, word) / count(context)` for the longest context it was seen
    with, multiplied by `backoff` for each context word dropped. The unigram fallback is
    `(count(word) + 1) / (all words + 1)`. Text is split on ASCII whitespace with A-Z lowercased.

    Counts come from `corpus`. If it is omitted, scoring is leave-one-out over `documents`: each
    document's own n-grams are subtracted, since otherwise no n-gram would ever be unseen.

    Returns one row per input row: `doc_id`, `n_words`, `n_unseen` (out-of-vocabulary words),
    `n_backed_off`, `log10_score` (summed over words) and `perplexity`. A null or blank text has
    score 0 and a null perplexity. Ids are passed through, so they may be null or duplicated; a
    duplicate row counts as a separate document. Other columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    doc_bundles = Bundles(documents, id_column, text_column)
    corpus_bundles = (
        doc_bundles if corpus is None else Bundles(corpus, id_column, text_column)
    )
    n_keys = doc_bundles.n_words + (0 if corpus is None else corpus_bundles.n_words)
    tables = [
        ShardedCounter(f"{n}-grams", n_keys, _KEY_BYTES) for n in range(1, order + 1)
    ]

    # Process orders sequentially so that only one order's shuffle files exist at a time.
    totals_by_order = []
    for n, table in enumerate(tables, 1):
        counts = corpus_bundles.packets(table, partial(_count_ngrams, n=n, weight=1))
        if corpus is None:
            totals_by_order.append(join_totals(table, counts))
        else:
            lookups = doc_bundles.packets(table, partial(_count_ngrams, n=n, weight=0))
            totals_by_order.append(join_totals(table, lookups, unanswered=counts))

    score_fn = partial(
        _score_bundle,
        tables=tables,
        n_counted=corpus_bundles.n_words,
        backoff=backoff,
        leave_out=corpus is None,
    )
    perplexity = F.pow(lit(10.0), -try_divide("log10_score", "n_words"))
    return doc_bundles.with_answers(
        totals_by_order, score_fn, _SCORE_SCHEMA
    ).withColumn("perplexity", perplexity)


def _count_ngrams(rows: pa.Table, n: int, weight: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedBatch(pc.ascii_lower(rows["text"]))
    ngrams = window_hashes(words.hashes(), n)[words.window_starts(n)]
    keys, counts = np.unique(ngrams, return_counts=True)
    return keys, counts * weight


def _score_bundle(
    rows: pa.Table,
    answers: pa.Table,
    tables: list[ShardedCounter],
    n_counted: int,
    backoff: float,
    leave_out: bool,
) -> pa.Table:
    words = TokenizedBatch(pc.ascii_lower(rows["text"]))
    hashes = words.hashes()
    doc_indices = words.text_numbers()

    def get_counts_by_last_word(n: int) -> np.ndarray:
        starts = words.window_starts(n)
        ngrams = window_hashes(hashes, n)[starts]
        corpus_counts = tables[n - 1].totals(answers)[GroupIndex(ngrams).index]
        if leave_out:
            doc_ngrams = GroupIndex(combine_hashes(ngrams, doc_indices[starts]))
            corpus_counts -= doc_ngrams.sizes[doc_ngrams.index]
        counts = np.zeros(len(words), np.int64)
        counts[starts + n - 1] = corpus_counts
        return counts

    lower_order_counts = get_counts_by_last_word(1)
    unseen = lower_order_counts == 0
    backed_off = np.zeros(len(words), bool)
    score = (lower_order_counts + 1) / (
        n_counted - leave_out * words.counts[doc_indices] + 1
    )
    for n in range(2, len(tables) + 1):
        counts, ends = get_counts_by_last_word(n), words.window_starts(n) + n - 1
        ngram_counts = counts[ends]
        context_counts = np.maximum(lower_order_counts[ends - 1], 1)
        score[ends] = np.where(
            ngram_counts > 0,
            np.minimum(ngram_counts / context_counts, 1),
            backoff * score[ends],
        )
        backed_off[ends] = ngram_counts == 0
        lower_order_counts = counts
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "n_unseen": segment_sums(unseen, words.offsets),
            "n_backed_off": segment_sums(backed_off, words.offsets),
            "log10_score": np.bincount(doc_indices, np.log10(score), len(rows)).astype(
                np.float64
            ),
        }
    )
