"""Exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

Given the document-by-shingle incidence matrix `A`, `A @ A.T` holds all pairwise overlaps. Nearly
all pairs fall below the threshold, so candidates are pruned using bounds derived from set sizes:

- Identical sets are deduplicated into one row with a copy count.
- Prefix filtering: with columns sorted by ascending frequency, sets of similarity `t` share a
  column among the first `size - ceil(t * size) + 1` of each (Chaudhuri et al., 2006). Rows whose
  prefix columns occur in no other row are dropped, which removes most rows.
- The remaining rows are bucketed by their most shared prefix column (`home` is the bucket key), and
  oversized buckets are split into blocks of bounded size. Two buckets are multiplied only if they
  share a prefix column in rows whose sizes are within a factor of `t`.

Each tile (a pair of blocks) computes the overlaps of the full sets, filters out pairs below the
minimum overlap for their sizes, and returns one row per linked document rather than per pair.

Large clusters of near-duplicates avoid an all-pairs comparison. Linking their rows to the first
block is enough to find the connected component. To count links, each row is compared once with the
cluster's core: rows close enough to it are guaranteed to form a clique, and only the rest need tiles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from stagewright.functions.literals import column as named
from stagewright.llm.arrays import (
    GroupIndex,
    to_binary_array,
    combine_hashes,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    segment_sums,
)
from stagewright.llm.bundles import Bundles, ShardedCounter, get_bundle_id, join_totals
from stagewright.llm.components import connected_components
from stagewright.llm.frames import (
    IntermediateStore,
    checkpoint,
    columns_except,
    materialize_parquet,
)
from stagewright.llm.sparse_product import RowBlock, clique, summarize_edges
from stagewright.llm.words import TokenizedBatch, window_hashes

# A block holds about this many rows or this many shingles, whichever is reached first.
BLOCK_ROWS = 2048
BLOCK_SHINGLES = 1 << 19

_SHINGLE_SET_SCHEMA = (
    "bundle long, row_id long, doc_id long, n_shingles long, "
    "digest binary, leading array<long>, shingles binary"
)


def similarity_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    fingerprints. A text with fewer than `shingle_words` words yields one shingle. A null or blank
    text has no shingles and no links.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    row's connected component) and `n_links` (the number of other rows it links to, including exact
    duplicates). Each row is a separate document regardless of its id; a component with only null
    ids has a null `component_id`. Other columns are ignored.
    """
    bundles = Bundles(documents, id_column, text_column)
    groups = _cluster_documents(bundles, shingle_words, threshold, count_links=True)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate each group from `similarity_groups`, keeping the row with the smallest id unchanged.

    Null ids sort last, and one copy of a repeated row is kept. Rows without words are all kept.
    """
    passthrough_names = columns_except(documents, [text_column])
    passthrough_cols = [
        named(name).alias(f"c{i}") for i, name in enumerate(passthrough_names)
    ]
    bundles = Bundles(documents, id_column, text_column, passthrough_cols)
    duplicates = _cluster_documents(
        bundles, shingle_words, threshold, count_links=False
    ).filter("NOT is_first")

    def remove_duplicates(rows: pa.Table, duplicate_rows: pa.Table) -> pa.Table:
        keep_mask = pc.invert(
            pc.is_in(rows["row_id"], duplicate_rows["row_id"].combine_chunks())
        )
        return rows.filter(keep_mask).drop_columns(["row_id", "doc_id"])

    schema = StructType(bundles.schema.fields[2:])
    rows = bundles.with_answers(
        [duplicates.select("bundle", "row_id")], remove_duplicates, schema
    )
    return rows.toDF(text_column, *passthrough_names).select(
        *map(named, documents.columns)
    )


def _cluster_documents(
    bundles: Bundles, width: int, min_similarity: float, count_links: bool
) -> DataFrame:
    """Return each row's bundle, ids, set size, component, link count and `is_first` flag.

    If `count_links` is false, the link count covers only the links used to find the component.
    """
    if width < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    # Shingles whose truncated keys collide share a frequency, which only affects column order.
    frequencies = ShardedCounter("frequencies", bundles.n_words, key_bytes=4)
    with IntermediateStore() as store:
        packets = bundles.packets(
            frequencies, partial(_count_document_frequencies, width=width)
        )
        describe = partial(
            _describe_sets, tally=frequencies, width=width, threshold=threshold
        )
        totals = join_totals(frequencies, packets, store)
        sets = store(bundles.with_answers([totals], describe, _SHINGLE_SET_SCHEMA))

        distinct_sets = store(
            sets.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("row_id").alias("node"), count("*").alias("copies"))
        )
        rows = sets.withColumnRenamed("row_id", "node").join(
            distinct_sets.drop("digest"), "node"
        )
        similarity_join = _BlockedSimilarityJoin(rows, threshold, store)
        links = (
            similarity_join.all_links()
            if count_links
            else similarity_join.spanning_links()
        )

        components = connected_components(
            links.selectExpr("node AS a", "root AS b"), store
        )
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        labelled = (
            distinct_sets.join(components, "node", "left")
            .join(degrees, "node", "left")
            .selectExpr(
                "digest",
                "coalesce(component, node) AS component",
                "copies - 1 + coalesce(n_links, 0) AS n_links",
            )
        )
        return materialize_parquet(
            _assign_components(sets.drop("leading", "shingles"), store(labelled), store)
        )


def _build_incidence_matrix(
    rows: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a bundle's sorted distinct shingles and COO row and column indices in row-major order."""
    words = TokenizedBatch(pc.ascii_lower(rows["text"]))
    hashes = words.hashes()
    starts = words.window_starts(width)
    shingles = [window_hashes(hashes, width)[starts]]
    doc_indices = [words.text_numbers()[starts]]
    for length in np.unique(words.counts[(words.counts > 0) & (words.counts < width)]):
        short_docs = np.flatnonzero(words.counts == length)
        word_hashes = hashes[
            (words.offsets[short_docs, None] + np.arange(length)).ravel()
        ]
        shingles.append(
            combine_hashes(
                window_hashes(word_hashes, length)[::length], words.counts[short_docs]
            )
        )
        doc_indices.append(short_docs)
    columns = GroupIndex(np.concatenate(shingles))
    entries = np.sort(np.concatenate(doc_indices) << 32 | columns.index)
    entries = entries[run_start_mask(entries)]
    return columns.keys, entries >> 32, entries & 0xFFFFFFFF


def _count_document_frequencies(
    rows: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, col_idx = _build_incidence_matrix(rows, width)
    return shingles, np.bincount(col_idx, minlength=len(shingles))


def _describe_sets(
    rows: pa.Table,
    answers: pa.Table,
    tally: ShardedCounter,
    width: int,
    threshold: Fraction,
) -> pa.Table:
    """Return each row's set size, plus its digest and shared shingles if it passes the prefix filter."""
    keys, row_idx, col_idx = _build_incidence_matrix(rows, width)
    shingles = keys[col_idx]
    frequency = tally.totals(answers)[col_idx]
    sizes = np.bincount(row_idx, minlength=len(rows))
    offsets = lengths_to_offsets(sizes)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.minimum(sizes - min_overlap + 1, sizes)
    n_singletons = segment_sums(frequency == 1, offsets)

    is_candidate = n_singletons < prefix_lengths
    digests = [None] * len(rows)
    in_prefix = np.zeros(len(row_idx), bool)
    for i in np.flatnonzero(is_candidate):
        row_slice = slice(offsets[i], offsets[i + 1])
        frequency_order = np.argsort(frequency[row_slice], kind="stable")
        in_prefix[row_slice][
            frequency_order[n_singletons[i] : prefix_lengths[i]]
        ] = True
        digests[i] = hashlib.blake2b(
            shingles[row_slice].tobytes(), digest_size=16
        ).digest()

    output_mask = is_candidate[row_idx] & (frequency > 1)
    return pa.table(
        {
            "bundle": np.full(len(rows), get_bundle_id(rows)),
            "row_id": rows["row_id"],
            "doc_id": rows["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "leading": to_list_array(
                shingles[in_prefix].view(np.int64),
                lengths_to_offsets(in_prefix)[offsets],
            ),
            "shingles": to_binary_array(
                shingles[output_mask], lengths_to_offsets(output_mask)[offsets]
            ),
        }
    )


class _BlockedSimilarityJoin:
    """Blocked self-join of the distinct sets. Public methods return `node`, `root` and `n_links`."""

    def __init__(self, rows: DataFrame, threshold: Fraction, store: IntermediateStore):
        self._rows = rows
        self._threshold = threshold
        self._store = store
        entries = rows.select("node", "n_shingles", explode("leading").alias("column"))
        column_counts = (
            entries.groupBy("column")
            .agg(count("*").alias("height"))
            .filter("height > 1")
        )
        self._homes = store(
            entries.join(store(column_counts), "column")
            .groupBy("node", "n_shingles")
            .agg(
                F.max(struct("height", "column"))["column"].alias("home"),
                collect_list("column").alias("columns"),
            )
        )

    def all_links(self) -> DataFrame:
        """Count all links. Counts within a clique are derived from its size, without computing tiles."""
        assigned = self._deal(self._homes.withColumn("together", lit(False)))
        oversized = assigned.filter("parts > 1")
        if oversized.isEmpty():
            return self._multiply(assigned, self._open_tiles(assigned))

        clusters = self._deal(self._families(oversized))
        members = self._multiply(clusters, _pair_with_first_block(clusters), clique)
        members = members.toDF("node", "clique", "copies")
        aggregations = [F.min("node").alias("root"), F.sum("copies").alias("size")]
        cliques = self._store(members.groupBy("clique").agg(*aggregations))
        clique_links = members.join(cliques, "clique").selectExpr(
            "node", "root", "size - copies"
        )

        in_clique = isnotnull("clique")
        bucket_key = xxhash64(coalesce("clique", "home"), in_clique)
        labelled = self._homes.join(members, "node", "left")
        assigned = self._deal(
            labelled.withColumns({"home": bucket_key, "together": in_clique})
        )
        return self._multiply(assigned, self._open_tiles(assigned)).union(
            self._store(clique_links)
        )

    def spanning_links(self) -> DataFrame:
        """Return a subset of links that yields the same connected components as `all_links`."""
        assigned = self._deal(self._homes.withColumn("together", lit(False)))
        oversized = assigned.filter("parts > 1")
        if oversized.isEmpty():
            return self._multiply(assigned, self._open_tiles(assigned))

        initial_links = self._multiply(oversized, _pair_with_first_block(oversized))
        components = connected_components(
            initial_links.selectExpr("node AS a", "root AS b"), self._store
        )
        labelled = self._store(self._homes.join(components, "node", "left"))
        sizes = labelled.dropna(subset="component").groupBy("home", "component").count()
        largest = sizes.groupBy("home").agg(max_by("component", "count").alias("top"))
        # Move each oversized bucket's largest component to its own bucket, which needs no internal tiles.
        in_largest = coalesce(col("component") == col("top"), lit(False))
        bucket_cols = {"home": xxhash64("home", in_largest), "together": in_largest}
        with_largest = labelled.join(self._store(largest), "home", "left")
        assigned = self._deal(with_largest.withColumns(bucket_cols))
        return initial_links.union(self._multiply(assigned, self._open_tiles(assigned)))

    def _families(self, oversized: DataFrame) -> DataFrame:
        """Assign rows that share a prefix column with an oversized bucket to the largest such bucket."""
        column = explode("columns").alias("column")
        candidates = oversized.select(column, struct("parts", "home").alias("claim"))
        largest = self._store(
            candidates.groupBy("column").agg(F.max("claim").alias("claim"))
        )
        return self._store(
            self._homes.select("node", "n_shingles", column)
            .join(largest, "column")
            .groupBy("node", "n_shingles")
            .agg(F.max("claim")["home"].alias("home"))
        )

    def _deal(self, bucketed: DataFrame) -> DataFrame:
        """Hash-partition buckets into blocks, adding `parts` (blocks per bucket) and the `block` id."""
        block_fraction = greatest(
            col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_ROWS)
        )
        block_counts = bucketed.groupBy("home").agg(
            ceil(F.sum(block_fraction)).alias("parts")
        )
        with_counts = bucketed.join(
            self._store(block_counts.filter("parts > 1")), "home", "left"
        ).fillna(1, "parts")
        return with_counts.withColumn(
            "block", _block_id("home", pmod(xxhash64("node"), "parts"))
        )

    def _open_tiles(self, assigned: DataFrame) -> DataFrame:
        """Return the distinct (`block`, `other`) pairs that pass the prefix and size filters."""
        size_bounds = self._store(
            assigned.withColumn("column", explode("columns"))
            .groupBy("column", "home", "parts", "together")
            .agg(
                (F.min("n_shingles") * self._threshold.numerator).alias("needs"),
                (F.max("n_shingles") * self._threshold.denominator).alias("offers"),
            )
        )
        left, right = (
            size_bounds.select("column", struct("*").alias(side)) for side in ("a", "b")
        )
        return (
            left.join(right, "column")
            .filter("a.needs <= b.offers AND b.needs <= a.offers")
            .filter("a.home < b.home OR a.home = b.home AND NOT a.together")
            .selectExpr(
                "a.home", "a.parts", "b.home AS other_home", "b.parts AS other_parts"
            )
            .distinct()
            .selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
            .withColumn("first", expr("if(home = other_home, part, 0)"))
            .selectExpr("*", "explode(sequence(first, other_parts - 1)) AS other_part")
            .select(
                _block_id("home", col("part")).alias("block"),
                _block_id("other_home", col("other_part")).alias("other"),
            )
        )

    def _multiply(
        self, assigned: DataFrame, tiles: DataFrame, tile_fn: Callable = summarize_edges
    ) -> DataFrame:
        threshold = self._threshold
        # Near-duplicate blocks compress so well that their Parquet size is not a safe estimate for
        # broadcasts or reader batches. Checkpoint them and use a sort-merge join instead.
        blocks = checkpoint(
            self._rows.join(assigned.select("node", "block"), "node")
            .groupBy("block")
            .agg(
                collect_list(struct("node", "copies", "n_shingles", "shingles")).alias(
                    "rows"
                )
            )
        ).hint("merge")

        def multiply_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = []
                for left_rows, right_rows in zip(batch["rows"], batch["other_rows"]):
                    right = RowBlock(right_rows.values) if right_rows.is_valid else None
                    results.append(
                        tile_fn(RowBlock(left_rows.values), right, threshold)
                    )
                yield pa.record_batch(
                    {
                        name: np.concatenate([tile[name] for tile in results])
                        for name in results[0]
                    }
                )

        # One `block` may appear in most tiles. Join on it last so its skewed partition gets split.
        return self._store(
            tiles.join(blocks.toDF("other", "other_rows"), "other")
            .join(blocks, "block")
            .selectExpr("rows", "if(block = other, NULL, other_rows) AS other_rows")
            .mapInArrow(multiply_tiles, "node long, root long, n_links long")
        )


def _block_id(home: str, part: Column) -> Column:
    return xxhash64(home, part.cast("long"))


def _pair_with_first_block(assigned: DataFrame) -> DataFrame:
    """Return tiles that pair each block with the first block of its bucket."""
    return (
        assigned.select(_block_id("home", lit(0)), "block")
        .toDF("block", "other")
        .distinct()
    )


def _assign_components(
    sets: DataFrame, distinct_sets: DataFrame, store: IntermediateStore
) -> DataFrame:
    """Join components and link counts back to all rows, labelling each component by its smallest id."""
    members = store(sets.join(distinct_sets, "digest"))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest", "row_id")
    representatives = store(
        members.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    base_cols = ["bundle", "row_id", "doc_id", "n_shingles"]
    grouped = members.join(representatives, "component").selectExpr(
        *base_cols,
        "first.doc_id AS component_id",
        "n_links",
        "first.row_id = row_id AS is_first",
    )
    singletons = sets.filter("digest IS NULL").selectExpr(
        *base_cols, "doc_id AS component_id", "0L AS n_links", "true AS is_first"
    )
    return grouped.unionByName(singletons)
