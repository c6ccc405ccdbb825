"""Extract the main text of web pages, using suffix arrays to detect each host's boilerplate.

The token streams of a host's pages are concatenated, and a suffix array finds the long substrings
shared by distinct pages. Blocks covered by these are boilerplate; the unique runs between them are
the main text. See `html_hosts` for the statistics and `html_article` for the markup heuristics.

A host that fits in one task is processed there. A larger host is split into slices, which are
parsed once and materialized; Spark then aggregates their support counts and joins the result back.
Both paths produce the same output.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from stagewright.functions.literals import column as named
from stagewright.llm.frames import (
    BATCH_BYTES,
    IntermediateStore,
    materialize_parquet,
    materialize_bucketed,
)
from stagewright.llm.html_blocks import Page
from stagewright.llm.html_hosts import (
    AGGREGATION_PASSES,
    SLICE_FIELDS,
    HostProfile,
    HostSlice,
    ParsedPages,
)
from stagewright.operators.joins import lookup
from stagewright.operators.skew import get_shuffle_partitions

_PAGE_OVERHEAD = 256
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
# Slices are shuffled in this many rounds, so only part of their HTML is in shuffle files at a time.
_TURNS = 2

_SLICE_KEYS = ["host", "slice"]
_SLICE_SCHEMA = (
    "host long, slice long, contents array<long>, sources array<long>, pages binary"
)
_SUPPORT_SCHEMA = "host long, slice long, field string, key long, pages long, needed long, margin long"
_TEXT_SCHEMA = "page_id long, url string, text string"

# Takes a slice's `host`, `slice`, `page_id` and `url` columns, its pages, and its host profile.
_SliceProcessor = Callable[[pa.Table, HostSlice, HostProfile], pa.Table]


def extract_main_text(
    pages: DataFrame,
    *,
    min_repeat_tokens: int = 5,
    slice_bytes: int = BATCH_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Extract each page's main text, returning `page_id`, `url` and `text` for every input row.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Each block is kept or dropped as a whole.

    Repeats are counted across all pages of a host; pages whose URL has no host are treated as one
    host. Each task holds about `slice_bytes` of HTML at a time, which does not affect the result.
    `pages` is scanned several times, so materialize it first if it is expensive to compute.

    Outside an article, a whole block or a run of eight tokens (or `min_repeat_tokens`, if greater)
    is a repeat if it occurs on at least two pages, regardless of host size. Shorter runs within a
    block recur by chance, so they must also occur on 1% of the host's pages.

    Null HTML and pages containing only boilerplate produce empty text. Rows with the same content
    count as one page. IDs are only passed through, so they may be null or duplicated. Other columns
    are ignored.
    """
    if min_repeat_tokens < 1 or slice_bytes < 1:
        raise ValueError("min_repeat_tokens and slice_bytes must be positive")
    rows = pages.select(
        named(id_column).cast("long").alias("page_id"),
        named(url_column).cast("string").alias("url"),
        coalesce(named(html_column).cast("string"), lit("")).alias("html"),
    )
    host = regexp_extract(lower(coalesce("url", lit(""))), _HOST_PATTERN, 1)
    rows = rows.withColumn("host", xxhash64(host))
    n_slices = ceil(F.sum(octet_length("html") + _PAGE_OVERHEAD) / slice_bytes)
    large_hosts = materialize_parquet(
        rows.groupBy("host").agg(n_slices.alias("n_slices")).filter("n_slices > 1")
    )

    def extract_host(table: pa.Table) -> pa.Table:
        return _with_texts(
            table, extract_host_texts(table["html"].to_pylist(), min_repeat_tokens)
        )

    if large_hosts.isEmpty():
        return rows.groupBy("host").applyInArrow(extract_host, _TEXT_SCHEMA)
    rows = lookup(rows, large_hosts, ["host"])
    small_host_texts = (
        rows.filter("n_slices IS NULL")
        .groupBy("host")
        .applyInArrow(extract_host, _TEXT_SCHEMA)
    )
    slice_id = pmod(xxhash64("page_id", "url", "html"), "n_slices")
    sliced_rows = rows.filter("n_slices IS NOT NULL").withColumn("slice", slice_id)
    return small_host_texts.union(_LargeHosts(sliced_rows, min_repeat_tokens).texts())


def extract_host_texts(htmls: list[str], min_repeat_tokens: int = 5) -> list[str]:
    """Return the main text of each page. All pages must belong to the same host."""
    parsed = ParsedPages.of(htmls)
    counted_sources = parsed.least_sources()
    pages, host = HostSlice(parsed, counted_sources, min_repeat_tokens), HostProfile(
        len(counted_sources)
    )
    for run_pass in AGGREGATION_PASSES:
        accepted_keys = {
            field: support.carried() for field, support in run_pass(pages, host).items()
        }
        host = replace(host, **accepted_keys)
    return pages.texts(host)


class _LargeHosts:
    """The materialized slices of multi-slice hosts, and the deduplicated pages each slice counts."""

    def __init__(self, rows: DataFrame, depth: int):
        # Each task receives the slices of exactly one bucket and writes one file.
        n_buckets = get_shuffle_partitions(rows)
        rounds = (
            rows.filter(col("slice") % _TURNS == round_id) for round_id in range(_TURNS)
        )
        grouped = (
            df.repartition(n_buckets, *_SLICE_KEYS).groupBy(_SLICE_KEYS)
            for df in rounds
        )
        parsed = [
            slices.applyInArrow(_parse_slice, _SLICE_SCHEMA) for slices in grouped
        ]
        self._slices = materialize_bucketed(parsed, _SLICE_KEYS, n_buckets)
        self._depth = depth
        counted_sources = (
            self._slices.select(*_SLICE_KEYS, inline(arrays_zip("contents", "sources")))
            .groupBy("host", "contents")
            .agg(F.min(struct("sources", "slice")).alias("least"))
            .select("host", "least.*")
            .groupBy(_SLICE_KEYS)
            .agg(collect_list("sources").alias("counted"))
        )
        self._counted = materialize_parquet(
            self._slices.select(_SLICE_KEYS).join(counted_sources, _SLICE_KEYS, "left")
        )

    def texts(self) -> DataFrame:
        n_pages = F.sum(array_size("counted")).alias("n_pages")
        hosts = materialize_parquet(self._counted.groupBy("host").agg(n_pages))
        slices = self._counted
        # A slice emits each key once, so even the most frequent key has at most one row per slice.
        key_window = Window.partitionBy("host", "field", "key")
        totals = {name: F.sum(name).over(key_window) for name in ("pages", "margin")}
        for run_pass, fields in AGGREGATION_PASSES.items():
            with IntermediateStore() as store:
                accepted_keys = store(
                    self._visit(
                        hosts,
                        slices,
                        partial(_count_support, run_pass),
                        _SUPPORT_SCHEMA,
                    )
                    .withColumns(totals)
                    .filter("pages >= needed AND margin >= 0")
                    .select(*_SLICE_KEYS, "field", "key")
                )
                for field in fields:
                    if field in SLICE_FIELDS:
                        slices = _with_accepted_keys(
                            slices, _SLICE_KEYS, accepted_keys, field
                        )
                    else:
                        hosts = _with_accepted_keys(
                            hosts.drop("candidates"), ["host"], accepted_keys, field
                        )
        return self._visit(hosts, slices, _extract_slice_texts, _TEXT_SCHEMA)

    def _visit(
        self,
        hosts: DataFrame,
        slices: DataFrame,
        processor: _SliceProcessor,
        schema: str,
    ) -> DataFrame:
        """Apply `processor` to every slice, shuffling only the metadata, not the bucketed slices."""
        # Slices share many keys, so their compressed size is unreliable for broadcast decisions.
        rows = self._slices.join(
            lookup(slices, hosts, ["host"]).hint("merge"), _SLICE_KEYS
        )
        depth = self._depth

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    fields = {name: value or () for name, value in row.as_py().items()}
                    table, parsed = _deserialize_slice(fields.pop("pages"))
                    pages = HostSlice(
                        parsed, fields.pop("counted"), depth, table["host"][0].as_py()
                    )
                    yield from processor(
                        table, pages, HostProfile(**fields)
                    ).to_batches()

        return rows.drop(*_SLICE_KEYS, "contents", "sources").mapInArrow(
            process_batches, schema
        )


def _with_accepted_keys(
    rows: DataFrame, join_keys: list[str], accepted_keys: DataFrame, field: str
) -> DataFrame:
    """Join each host or slice to the accepted `field` keys it reported, and materialize the result."""
    grouped = accepted_keys.filter(col("field") == field).groupBy(join_keys)
    return materialize_parquet(
        rows.join(grouped.agg(collect_set("key").alias(field)), join_keys, "left")
    )


def _parse_slice(rows: pa.Table) -> pa.Table:
    """Parse a slice into a single row, compressed here so that it also stays small in shuffles."""
    parsed = ParsedPages.of(rows["html"].to_pylist())
    buffer = pa.BufferOutputStream()
    flattened = parsed._replace(pages=[page.flat() for page in parsed.pages])
    with pa.CompressedOutputStream(buffer, "zstd") as stream:
        stream.write(
            pickle.dumps((rows.select([*_SLICE_KEYS, "page_id", "url"]), *flattened))
        )
    return pa.table(
        {name: rows[name][:1] for name in _SLICE_KEYS}
        | {"contents": [parsed.contents], "sources": [parsed.sources]}
        | {"pages": [buffer.getvalue().to_pybytes()]}
    )


def _deserialize_slice(payload: bytes) -> tuple[pa.Table, ParsedPages]:
    with pa.CompressedInputStream(pa.BufferReader(payload), "zstd") as stream:
        rows, *fields, pages = pickle.loads(stream.read())
    return rows, ParsedPages(*fields, [Page.from_flat(*page) for page in pages])


def _count_support(
    ballot: Callable, rows: pa.Table, pages: HostSlice, host: HostProfile
) -> pa.Table:
    tables = []
    for field, support in ballot(pages, host).items():
        n_keys = len(support.key)
        label_columns = {name: pa.repeat(rows[name][0], n_keys) for name in _SLICE_KEYS}
        label_columns["field"] = pa.repeat(field, n_keys)
        support_columns = {
            name: np.full(n_keys, value, np.int64)
            for name, value in support._asdict().items()
        }
        tables.append(pa.table(label_columns | support_columns))
    return pa.concat_tables(tables)


def _extract_slice_texts(
    rows: pa.Table, pages: HostSlice, host: HostProfile
) -> pa.Table:
    return _with_texts(rows, pages.texts(host))


def _with_texts(rows: pa.Table, texts: list[str]) -> pa.Table:
    return rows.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )
