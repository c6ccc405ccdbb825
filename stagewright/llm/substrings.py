"""Remove substrings that also occur in a document with a smaller id, using fixed-block anchors.

1. Index. Split every document into non-overlapping blocks of half a window, so that any window
   contains a complete block.
2. Probe. Look up the block-sized window at every word of every document in that index. A match
   is an anchor: text that is an indexed block and occurs in more than one document.
3. Extend. Extend each match left and right into all possible full windows, and compute the
   minimum document id for each distinct extension. Overlapping extensions that also occur under
   a smaller id form the maximal duplicate spans.

Extensions are grouped by hash instead of joining each match to every document with its block, so
the cost is linear, not quadratic, in the number of documents that share a passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stagewright.functions.literals import column as named
from stagewright.llm.arrays import (
    GroupIndex,
    to_binary_array,
    coverage_mask,
    to_list_array,
    lengths_to_offsets,
    ranges,
    segment_sums,
)
from stagewright.llm.bundles import Bundles, ShardedCounter, get_bundle_id, join_totals
from stagewright.llm.frames import columns_except
from stagewright.llm.words import TokenizedBatch, window_hashes

_REMOVAL_STATS_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>"
_MAX_ID = np.iinfo(np.int64).max

# An anchor's total packs the document count in the low 32 bits and the indexed block count above.
_BLOCK = 1 << 32


def remove_duplicate_substrings(
    documents: DataFrame,
    *,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs under a smaller id.

    Words are split on ASCII whitespace and compared without normalisation, using 64-bit hashes of
    whole windows. Duplicates are detected on the original input; repeats within a document are kept.

    Returns every row with its text deduplicated, plus `n_words` (before removal), `n_removed` and
    `removed_spans` (maximal runs, as zero-based word positions), which overwrite columns of the same
    names. Whitespace between retained words is preserved, and null texts and texts with no removals
    are unchanged. Rows with the same id are not deduplicated against each other. Null ids sort last.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    stats_schema = StructType.fromDDL(_REMOVAL_STATS_SCHEMA)
    passthrough_names = columns_except(documents, [text_column, *stats_schema.names])
    passthrough_columns = [
        named(name).alias(f"c{i}") for i, name in enumerate(passthrough_names)
    ]
    bundles = Bundles(documents, id_column, text_column, passthrough_columns)

    # Short anchor keys allow a few false positives, which the extension step filters out.
    search = _DuplicateSearch(
        window,
        anchors=ShardedCounter("anchors", bundles.n_words, key_bytes=4),
        extensions=ShardedCounter(
            "extensions", bundles.n_words, key_bytes=8, combine=np.minimum
        ),
    )
    anchor_totals = join_totals(
        search.anchors, bundles.packets(search.anchors, search.index_and_probe)
    )
    min_ids = join_totals(
        search.extensions, bundles.with_answers([anchor_totals], search.extend)
    )

    schema = StructType([*bundles.schema.fields[2:], *stats_schema.fields])
    deduplicated = bundles.with_answers([anchor_totals, min_ids], search.cut, schema)
    output_names = [*columns_except(documents, stats_schema.names), *stats_schema.names]
    return deduplicated.toDF(
        text_column, *passthrough_names, *stats_schema.names
    ).select(*map(named, output_names))


class _TokenizedBundle:
    """The tokenized texts of one bundle, with each word's document id."""

    def __init__(self, rows: pa.Table, block_size: int):
        self.words = TokenizedBatch(rows["text"])
        self.hashes = self.words.hashes()
        self.ids = np.repeat(
            rows["doc_id"].fill_null(_MAX_ID).to_numpy(), self.words.counts
        )
        self.probe_starts = self.words.window_starts(block_size)
        self.probes = GroupIndex(
            window_hashes(self.hashes, block_size)[self.probe_starts]
        )


@dataclass(frozen=True)
class _DuplicateSearch:
    window: int
    anchors: ShardedCounter
    extensions: ShardedCounter

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def index_and_probe(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        bundle = _TokenizedBundle(rows, self.block)
        probes = bundle.probes
        ids = bundle.ids[bundle.probe_starts]
        is_block = ranges(0, bundle.words.counts)[bundle.probe_starts] % self.block == 0
        in_multiple_docs = probes.reduce(np.minimum, ids) != probes.reduce(
            np.maximum, ids
        )
        return probes.keys, 1 + in_multiple_docs + _BLOCK * probes.reduce(
            np.logical_or, is_block
        )

    def extend(self, rows: pa.Table, lookup_results: pa.Table) -> pa.Table:
        bundle = _TokenizedBundle(rows, self.block)
        starts, windows = self._extended_hits(bundle, lookup_results)
        min_ids = windows.reduce(np.minimum, bundle.ids[starts])
        return pa.table(
            self.extensions.deal(get_bundle_id(rows), windows.keys, min_ids)
        )

    def cut(self, rows: pa.Table, lookup_results: pa.Table) -> pa.Table:
        bundle = _TokenizedBundle(rows, self.block)
        starts, windows = self._extended_hits(bundle, lookup_results)
        is_duplicate = (
            self.extensions.totals(lookup_results)[windows.index] < bundle.ids[starts]
        )
        return _remove_words(
            rows,
            bundle.words,
            coverage_mask(starts[is_duplicate], self.window, len(bundle.words)),
        )

    def _extended_hits(
        self, bundle: _TokenizedBundle, lookup_results: pa.Table
    ) -> tuple[np.ndarray, GroupIndex]:
        """Return the full windows that start less than one block before an anchor match."""
        totals = self.anchors.totals(lookup_results)
        is_anchor = (totals >= _BLOCK) & (totals % _BLOCK > 1)
        is_hit = np.zeros(len(bundle.words), bool)
        is_hit[bundle.probe_starts] = is_anchor[bundle.probes.index]
        cumulative_hits = lengths_to_offsets(is_hit)
        starts = bundle.words.window_starts(self.window)
        starts = starts[cumulative_hits[starts + self.block] > cumulative_hits[starts]]
        return starts, GroupIndex(window_hashes(bundle.hashes, self.window)[starts])


def _remove_words(
    rows: pa.Table, words: TokenizedBatch, is_removed: np.ndarray
) -> pa.Table:
    """Remove the words flagged by `is_removed` from each text and add the removal statistics."""
    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = is_removed[1:] & is_removed[:-1]
    continues_span[words.offsets] = False
    first_word = np.flatnonzero(is_removed & ~continues_span[:-1])
    last_word = np.flatnonzero(is_removed & ~continues_span[1:])
    row = np.searchsorted(words.offsets, first_word, "right") - 1

    # Remove each span's trailing whitespace, and also its leading whitespace if it ends the text.
    at_text_start = first_word == words.offsets[row]
    at_text_end = last_word + 1 == words.offsets[row + 1]
    previous_end = np.where(
        at_text_start, words.text_bounds[row], words.ends[first_word - 1]
    )
    start_byte = np.where(at_text_end, previous_end, words.starts[first_word])
    end_byte = np.where(
        at_text_end, words.text_bounds[row + 1], words.starts[last_word + ~at_text_end]
    )
    span_offsets = np.searchsorted(first_word, words.offsets)
    bounds = words.text_bounds - lengths_to_offsets(end_byte - start_byte)[span_offsets]
    texts = to_binary_array(
        np.delete(words.data, ranges(start_byte, end_byte - start_byte)), bounds
    )

    spans = pa.StructArray.from_arrays(
        [first_word - words.offsets[row], last_word - first_word + 1],
        ["start", "length"],
    )
    columns = dict(zip(rows.column_names[2:], rows.columns[2:]))
    columns["text"] = pc.if_else(
        rows["text"].is_valid(), texts.cast(rows["text"].type), None
    )
    columns["n_words"] = words.counts
    columns["n_removed"] = segment_sums(is_removed, words.offsets)
    columns["removed_spans"] = to_list_array(spans, span_offsets)
    return pa.table(columns)
