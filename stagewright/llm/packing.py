"""Pack tokenised documents into context windows with a configurable mix of sources.

Each source is a queue of tokens: its documents in a seeded order, each followed by an end token.
Deficit round-robin interleaves the queues into one stream, which is split into windows. All windows
except the last are full, and no token is dropped or duplicated.

Only a document's offset in its queue depends on other rows. The offset is a running total computed
per bucket, so even a heavily skewed source is distributed across as many tasks as it needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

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
from stagewright.llm.bpe import Vocabulary
from stagewright.llm.frames import bounded_batches, map_column, materialize_parquet
from stagewright.llm.round_robin import DeficitRoundRobin
from stagewright.operators.joins import lookup

BUCKET_TOKENS = 1 << 20

_PIECE_SCHEMA = (
    "doc_id long, source string, doc_tokens long, "
    "start long, length long, sequence_id long, offset long, ids binary"
)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    window: int = 1024,
    weights: Mapping[str | None, float] | None = None,
    windows_per_round: int = 1,
    own_queues: int = 255,
    end_id: int = 0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Split documents into pieces and assign each a position in a window of `window` tokens.

    `weights` maps sources to their target share of tokens. Unweighted sources split the remaining
    share in proportion to their size, so by default every window matches the corpus distribution.
    If no share remains, they are packed after the weighted sources. An exhausted source's share is
    redistributed to the rest. Setting `windows_per_round` above 1 makes pieces proportionally
    longer, and the shares then hold over that many windows.

    A window is too small to include every source when cardinality is high. Weighted sources and the
    `own_queues` largest unweighted ones therefore get dedicated queues. The rest use one pooled
    queue, and every window holds their combined share. Pooled sources are interleaved by whole
    documents in proportion to their size: at any point, all have emitted the same fraction of their
    tokens, to within one document each.

    Returns one row per piece: `doc_id`, `source`, `doc_tokens` (including the end token), `start`
    within the document, `length`, `sequence_id`, `offset` within the sequence, and `ids` as
    little-endian 32-bit integers. The result does not depend on how the input is partitioned.

    Null or empty text produces only the end token. A null source is treated as its own source.
    Every row is packed, including duplicates and rows with a null id. Other columns are ignored.
    """
    weights = dict(weights or {})
    if window < 1 or windows_per_round < 1:
        raise ValueError("window and windows_per_round must be positive")
    if own_queues < 0 or end_id < 0:
        raise ValueError("own_queues and end_id must not be negative")
    if not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "weights must be positive; filter out a source to give it no share"
        )
    id_dtype = np.dtype("<u2" if max(vocabulary.size - 1, end_id) < 1 << 16 else "<u4")

    def tokenise(texts: pa.Array) -> pa.Array:
        ids, offsets = vocabulary.encode(texts)
        terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
        return to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))

    texts_df = documents.select(
        named(id_column).cast("long").alias("doc_id"),
        named(source_column).cast("string").alias("source"),
        named(text_column).cast("string").alias("text"),
    )
    tokens_df = materialize_parquet(
        map_column(
            texts_df, col("text"), tokenise, "ids", BinaryType(), ["text"]
        ).withColumns(
            {
                "doc_tokens": expr(f"length(ids) DIV {id_dtype.itemsize}"),
                "draw": xxhash64(lit(seed), "doc_id", "source", "ids"),
            }
        )
    )

    queue, sizes, shares = _assign_queues(tokens_df, weights, own_queues)
    scheduler = DeficitRoundRobin(sizes, shares, window * windows_per_round)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "ids"):
            starts = np.flatnonzero(run_start_mask(batch["queue"].to_numpy()))
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                yield _split_into_pieces(batch[start:stop], scheduler, window, id_dtype)

    return _with_queue_offsets(tokens_df.withColumn("queue", queue), sizes).mapInArrow(
        split_documents, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, *, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per window with `sequence_id`, `n_tokens`, `piece_offsets` and `input_ids`.

    A partial window is padded to `window` tokens, unless its length is a power of two.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )

    def pad(packed_ids: pa.Array) -> pa.Array:
        data, byte_offsets = to_bytes_and_offsets(packed_ids)
        lengths = np.diff(byte_offsets) // 4
        offsets = lengths_to_offsets(np.where(lengths & (lengths - 1), window, lengths))
        ids = np.full(offsets[-1], pad_id, np.int32)
        ids[ranges(offsets[:-1], lengths)] = data.view("<u4")
        return to_list_array(ids, offsets)

    packed_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    sequences_df = sequences_df.withColumn("piece_offsets", col("pieces.offset"))
    return map_column(
        sequences_df, packed_ids, pad, "input_ids", ArrayType(IntegerType()), ["pieces"]
    )


def _assign_queues(
    tokens_df: DataFrame, weights: dict[str | None, float], own_queues: int
) -> tuple[Column, list[int], list[float]]:
    """Return the queue id column, and the token count and target share of each queue."""
    source = col("source")
    is_weighted = coalesce(source.isin([*weights.keys() - {None}]), lit(False))
    is_weighted |= source.isNull() & lit(None in weights)
    totals_df = tokens_df.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    ranked_df = totals_df.orderBy(is_weighted.desc(), desc("tokens"), "source")
    dedicated_sizes = dict(ranked_df.limit(len(weights) + own_queues).collect())
    pooled_size = (tokens_df.agg(F.sum("doc_tokens")).first()[0] or 0) - sum(
        dedicated_sizes.values()
    )

    unweighted_size = pooled_size + sum(
        size for name, size in dedicated_sizes.items() if name not in weights
    )
    share_per_token = max(1 - sum(weights.values()), 1e-12) / max(unweighted_size, 1)
    sizes = [*dedicated_sizes.values(), pooled_size]
    shares = [
        weights.get(name, size * share_per_token)
        for name, size in dedicated_sizes.items()
    ]

    queue_ids = {name: queue_id for queue_id, name in enumerate(dedicated_sizes)}
    position = array_position(lit(list(dedicated_sizes)).cast("array<string>"), source)
    queue = when(source.isNull(), queue_ids.get(None, len(dedicated_sizes))).when(
        position > 0, position - 1
    )
    return (
        queue.otherwise(len(dedicated_sizes)).cast("int"),
        sizes,
        [*shares, pooled_size * share_per_token],
    )


def _with_queue_offsets(tokens_df: DataFrame, sizes: list[int]) -> DataFrame:
    """Add `before`, each document's token offset in its queue. Output rows are grouped by queue."""
    n_buckets = lit([size // BUCKET_TOKENS + 1 for size in sizes])[col("queue")]
    bucketed_df = tokens_df.withColumns(
        {"due": lit(0.0), "bucket": pmod("draw", n_buckets)}
    )
    if sizes[-1]:
        is_pooled = col("queue") == len(sizes) - 1
        pooled_df = _with_schedule_position(tokens_df.filter(is_pooled))
        pooled_df = pooled_df.withColumn("bucket", floor(col("due") * n_buckets))
        bucketed_df = bucketed_df.filter(~is_pooled).unionByName(pooled_df)
    offsets_df = _with_token_offsets(bucketed_df, "queue", ["due", "draw", "doc_id"])
    return offsets_df.select("doc_id", "source", "doc_tokens", "ids", "queue", "before")


def _with_schedule_position(tokens_df: DataFrame) -> DataFrame:
    """Add `due`, each document's schedule position as a fraction of its source's tokens."""
    # Null join keys never match, so map a null source to a key that no other source can have.
    join_key = coalesce(concat(lit(":"), "source"), lit(""))
    keyed_df = tokens_df.withColumn("name", join_key)
    totals_df = materialize_parquet(
        keyed_df.groupBy("name").agg(F.sum("doc_tokens").alias("total"))
    )
    bucket = pmod("draw", expr(f"total DIV {BUCKET_TOKENS} + 1"))
    bucketed_df = lookup(keyed_df, totals_df, ["name"]).withColumn("bucket", bucket)
    # Seeded jitter within each document stops single-document sources from clustering together.
    jitter = pmod(xxhash64("draw"), lit(1 << 32)) / (1 << 32)
    position = (col("before") + jitter * col("doc_tokens")) / col("total")
    offsets_df = _with_token_offsets(bucketed_df, "name", ["draw", "doc_id"])
    return materialize_parquet(
        offsets_df.select(*tokens_df.columns, position.alias("due"))
    )


def _with_token_offsets(df: DataFrame, group_key: str, order: list[str]) -> DataFrame:
    """Add `before`, the token offset within each `group_key`, sorted by `bucket` then `order`."""

    def sum_preceding(value_column: str, window_spec: WindowSpec) -> Column:
        running_window = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(value_column).over(running_window) - col(value_column)

    buckets_df = df.groupBy(group_key, "bucket").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    base_offset = sum_preceding(
        "tokens", Window.partitionBy(group_key).orderBy("bucket")
    )
    offsets_df = materialize_parquet(
        buckets_df.select(group_key, "bucket", base_offset.alias("base"))
    )
    local_offset = sum_preceding(
        "doc_tokens", Window.partitionBy(group_key, "bucket").orderBy(*order)
    )
    return df.join(offsets_df, [group_key, "bucket"]).withColumn(
        "before", col("base") + local_offset
    )


def _split_into_pieces(
    rows: pa.RecordBatch, scheduler: DeficitRoundRobin, window: int, id_dtype: np.dtype
) -> pa.RecordBatch:
    """Split one queue's documents into pieces at turn boundaries, then at window boundaries."""
    queue = rows["queue"][0].as_py()
    doc_offsets = rows["before"].to_numpy()
    row_idx, turn_start, turn_length = scheduler.turns(
        queue, doc_offsets, rows["doc_tokens"].to_numpy()
    )
    stream_pos = scheduler.position_of(queue, turn_start)

    n_windows = (stream_pos + turn_length - 1) // window - stream_pos // window + 1
    turn_idx = segment_ids(n_windows)
    sequence_id = ranges(stream_pos // window, n_windows)
    piece_pos = np.maximum(stream_pos[turn_idx], sequence_id * window)
    length = (
        np.minimum((stream_pos + turn_length)[turn_idx], (sequence_id + 1) * window)
        - piece_pos
    )
    row_idx = row_idx[turn_idx]
    start = (
        turn_start[turn_idx] - doc_offsets[row_idx] + piece_pos - stream_pos[turn_idx]
    )

    data, _ = to_bytes_and_offsets(rows["ids"])
    # Pieces are in order and cover each document, so the id buffer can be split without reordering.
    ids = to_binary_array(data.view(id_dtype).astype("<u4"), lengths_to_offsets(length))
    return pa.record_batch(
        {name: rows[name].take(row_idx) for name in ("doc_id", "source", "doc_tokens")}
        | {"start": start, "length": length, "sequence_id": sequence_id}
        | {"offset": piece_pos - sequence_id * window, "ids": ids}
    )
