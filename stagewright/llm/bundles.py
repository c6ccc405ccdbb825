"""Compute corpus-wide totals for every n-gram of every document, using a few bytes per n-gram.

Exploding n-grams into Spark rows takes many times the size of the corpus, and the most frequent
n-grams cause severe skew. The group-by and the join back therefore run on packed rows:

1. Documents are stored in `Bundles` of a few megabytes.
2. Each bundle pre-aggregates its n-grams and partitions them into one packet per hash range
   (shard). A bundle emits each n-gram once, regardless of its frequency.
3. Spark groups the packets by shard. Each shard computes its partition of the count table, joins
   it to each packet and responds with only the totals, in request order.
4. Spark shuffles the responses back to their bundles.

The shard count scales to keep each shard near `SHARD_KEYS` keys, so task memory does not grow with
the corpus. Beyond `FAN_OUT` shards, packets would shrink to single keys and a frequent n-gram would
still arrive once from every bundle. In that case bundles partition into `FAN_OUT` wider ranges and
an intermediate aggregation stage is added: each *relay* aggregates about one shard's worth of a
range's packets, then repartitions the result across that range's shards as a bundle would.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from stagewright.files import Materializer
from stagewright.functions.literals import column as named
from stagewright.llm.arrays import (
    GroupIndex,
    to_binary_array,
    to_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    run_start_mask,
)
from stagewright.llm.frames import (
    BATCH_BYTES,
    IntermediateStore,
    bounded_batches,
    checkpoint,
    materialize_parquet,
)
from stagewright.llm.words import TokenizedBatch

SHARD_KEYS = 1_500_000
FAN_OUT = 4096

_PACKET_SCHEMA = "shard int, bundle long, keys binary, values binary"
_RESPONSE_SCHEMA = "bundle long, shard int, totals binary"

# Maps a bundle's rows to its distinct keys in ascending order and one value per key.
PartialAggregator = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def _to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of 64-bit values as LEB128 varints. Values below 128 take one byte."""
    remaining = values.astype(np.int64).view(np.uint64)
    widths = np.ones(len(remaining), np.int64)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        widths += remaining >= np.uint64(1 << bits)
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    pos = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 0x7F
        data[pos] = remaining.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        remaining = remaining[has_more] >> np.uint64(7)
        pos = pos[has_more] + 1
    return to_binary_array(data, byte_offsets[offsets])


def _from_varints(column: pa.ChunkedArray) -> np.ndarray:
    data, _ = to_bytes_and_offsets(column)
    last_byte_pos = np.flatnonzero(data < 0x80)
    values = data[last_byte_pos].astype(np.int64)
    pending = np.flatnonzero(data[last_byte_pos - 1] > 0x7F)
    pos = last_byte_pos[pending] - 1
    while len(pending):
        values[pending] = (values[pending] << 7) | (data[pos] & 0x7F)
        has_more = data[pos - 1] > 0x7F
        pending = pending[has_more]
        pos = pos[has_more] - 1
    return values


def _deserialize_table(rows: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(rows.as_buffer()).read_all()


def _deal(
    bundle: int, keys: np.ndarray, values: np.ndarray, shards: range, key_bytes: int
) -> pa.RecordBatch:
    """Range-partition ascending `keys` and their `values` into one packet per non-empty shard."""
    shard_indices = ((keys >> np.uint64(32)) * np.uint64(len(shards))) >> np.uint64(32)
    starts = np.flatnonzero(run_start_mask(shard_indices))
    offsets = np.append(starts, len(keys))
    truncated_keys = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :key_bytes]
    return pa.record_batch(
        {
            "shard": shard_indices[starts].astype(np.int32) + shards.start,
            "bundle": np.full(len(starts), bundle, np.int64),
            "keys": to_binary_array(truncated_keys.ravel(), offsets * key_bytes),
            "values": _to_varints(values, offsets),
        }
    )


class _ShardAggregate:
    """The distinct `keys` and per-key `totals` aggregated from the packets of one hash range."""

    def __init__(self, packets: pa.Table, key_bytes: int, combine: np.ufunc):
        data, byte_offsets = to_bytes_and_offsets(packets["keys"])
        keys = np.zeros((len(data) // key_bytes, 8), np.uint8)
        keys[:, :key_bytes] = data.reshape(-1, key_bytes)
        self._packets = packets
        self._offsets = byte_offsets // key_bytes
        self._groups = GroupIndex(mix64(keys.view("<u8").ravel()))
        self.keys = self._groups.keys
        self.totals = self._groups.reduce(combine, _from_varints(packets["values"]))

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Join `totals`, aligned with `keys`, to the packets and return one response per packet."""
        encoded_totals = _to_varints(totals[self._groups.index], self._offsets)
        return self._packets.select(["bundle", "shard"]).append_column(
            "totals", encoded_totals
        )


class ShardedCounter:
    """The shard layout of a hash-partitioned table of totals by 64-bit key.

    `n_keys` is an upper bound on the number of keys emitted across all bundles. Within a shard,
    keys are truncated to `key_bytes` bytes, and keys that collide share a total.
    """

    def __init__(
        self, name: str, n_keys: int, key_bytes: int, combine: np.ufunc = np.add
    ):
        self.name = name
        self.key_bytes = key_bytes
        self.combine = combine
        n_shards = n_keys // SHARD_KEYS + 1
        self.n_ranges = min(n_shards, FAN_OUT)
        self.shards_per_range = math.ceil(n_shards / self.n_ranges)
        self.range_key_bytes = min(
            key_bytes + math.ceil(math.log2(self.shards_per_range) / 8), 8
        )

    def deal(self, bundle: int, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        """Partition a bundle's ascending `keys` and their `values` into packets."""
        return _deal(bundle, keys, values, range(self.n_ranges), self.range_key_bytes)

    def totals(self, responses: pa.Table) -> np.ndarray:
        """Decode this counter's totals from a bundle's responses, in the bundle's key order."""
        return _decode_responses(
            responses.filter(pc.equal(responses["tally"], self.name))
        )


def join_totals(
    tally: ShardedCounter,
    packets: DataFrame,
    materialize: Materializer = materialize_parquet,
    unanswered: DataFrame | None = None,
) -> DataFrame:
    """Aggregate `packets` by key and materialise a response with the totals for each packet.

    Packets in `unanswered` contribute to the totals but get no response.
    """
    if unanswered is not None:
        packets = packets.union(unanswered.withColumn("bundle", bitwise_not("bundle")))
    with IntermediateStore() as temp_store:
        if tally.shards_per_range == 1:
            responses = _join_in_shards(tally, packets)
        else:
            responses = _join_by_relays(tally, packets, temp_store)
        return materialize(
            responses.filter("bundle >= 0").withColumn("tally", lit(tally.name))
        )


def _join_in_shards(tally: ShardedCounter, packets: DataFrame) -> DataFrame:
    def join_shard(shard_packets: pa.Table) -> pa.Table:
        aggregate = _ShardAggregate(shard_packets, tally.key_bytes, tally.combine)
        return aggregate.answers(aggregate.totals)

    return packets.groupBy("shard").applyInArrow(join_shard, _RESPONSE_SCHEMA)


def _join_by_relays(
    tally: ShardedCounter, packets: DataFrame, store: IntermediateStore
) -> DataFrame:
    shards_per_range = tally.shards_per_range

    def aggregate_and_repartition(relay_packets: pa.Table) -> pa.Table:
        aggregate = _ShardAggregate(relay_packets, tally.range_key_bytes, tally.combine)
        relay_id = relay_packets["relay"][0].as_py()
        first_shard = relay_packets["shard"][0].as_py() * shards_per_range
        shards = range(first_shard, first_shard + shards_per_range)
        return pa.table(
            _deal(relay_id, aggregate.keys, aggregate.totals, shards, tally.key_bytes)
        )

    def join_responses(relay_packets: pa.Table, responses: pa.Table) -> pa.Table:
        return _ShardAggregate(
            relay_packets, tally.range_key_bytes, tally.combine
        ).answers(_decode_responses(responses))

    relay_id = col("shard").cast("long") * shards_per_range + pmod(
        xxhash64("bundle"), lit(shards_per_range)
    )
    relays = store(packets.withColumn("relay", relay_id)).groupBy("relay")
    responses = store(
        _join_in_shards(
            tally, relays.applyInArrow(aggregate_and_repartition, _PACKET_SCHEMA)
        )
    )
    return relays.cogroup(responses.groupBy("bundle")).applyInArrow(
        join_responses, _RESPONSE_SCHEMA
    )


def _decode_responses(responses: pa.Table) -> np.ndarray:
    return _from_varints(responses.sort_by("shard")["totals"])


class Bundles:
    """Documents checkpointed to shared storage as compressed Arrow batches, one batch per row.

    Each bundle has the columns `row_id` (unique even across duplicate rows), `doc_id`, `text` and
    any `passthrough_columns`. A bundle's id is its first `row_id`.
    """

    def __init__(
        self,
        documents: DataFrame,
        id_column: str,
        text_column: str,
        passthrough_columns: Sequence[Column] = (),
    ):
        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            for batch in bounded_batches(batches, "text", BATCH_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch)
                yield pa.record_batch(
                    {
                        "bundle": [get_bundle_id(batch)],
                        "n_words": [len(TokenizedBatch(batch["text"]))],
                        "rows": [sink.getvalue().to_pybytes()],
                    }
                )

        input_df = documents.select(
            monotonically_increasing_id().alias("row_id"),
            named(id_column).cast("long").alias("doc_id"),
            named(text_column).cast("string").alias("text"),
            *passthrough_columns,
        )
        self.schema = input_df.schema
        self._frame = checkpoint(
            input_df.mapInArrow(
                serialize_batches, "bundle long, n_words long, rows binary"
            )
        )
        self.n_words: int = self._frame.agg(F.sum("n_words")).first()[0] or 0

    def packets(
        self, tally: ShardedCounter, aggregator: PartialAggregator
    ) -> DataFrame:
        """Pre-aggregate each bundle and partition the result into packets for `tally`."""

        def build_packets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in map(_deserialize_table, batch["rows"]):
                    yield tally.deal(get_bundle_id(rows), *aggregator(rows))

        return self._frame.mapInArrow(build_packets, _PACKET_SCHEMA)

    def with_answers(
        self,
        responses: Sequence[DataFrame],
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str = _PACKET_SCHEMA,
    ) -> DataFrame:
        """Cogroup each bundle with its responses and apply `func(rows, responses)`.

        `func` must return packets unless a different `schema` is given.
        """

        def process_bundle(bundle: pa.Table, bundle_responses: pa.Table) -> pa.Table:
            return func(_deserialize_table(bundle["rows"][0]), bundle_responses)

        grouped_responses = reduce(DataFrame.unionByName, responses).groupBy("bundle")
        return (
            self._frame.groupBy("bundle")
            .cogroup(grouped_responses)
            .applyInArrow(process_bundle, schema)
        )


def get_bundle_id(rows: pa.Table | pa.RecordBatch) -> int:
    return rows["row_id"][0].as_py()
