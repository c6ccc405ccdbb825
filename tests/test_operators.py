"""Test operators against plain Python reference results on small datasets."""

from itertools import groupby

import hypothesis
import pytest
from hypothesis import strategies
from pyspark.sql.functions import col, floor, sqrt, when, xxhash64

from stagewright import Cursor, TableSpec
from stagewright.functions.literals import create_local_df
from stagewright.functions.seeded import random_text
from stagewright.operators import constraints, merge, reconcile
from stagewright.operators.generate import assign_parents, sample_from_distribution
from stagewright.operators.history import SnapshotSeries, extend_history
from stagewright.operators.numbering import cumulative_counts, number_rows
from stagewright.operators.profile import find_frequent_values, profile_columns
from stagewright.operators.sampling import KeySample
from stagewright.plans.history import merge_snapshots
from tests.support import assert_rows_equal, day

PAIR_SCHEMA = "id int, left string, right string"
TEXT_STRATEGY = strategies.sampled_from([None, "a"])
SNAPSHOT_STRATEGY = strategies.dictionaries(
    strategies.integers(0, 5), strategies.tuples(TEXT_STRATEGY, TEXT_STRATEGY)
)
BATCH_STRATEGY = strategies.lists(SNAPSHOT_STRATEGY, min_size=1, max_size=3)


def compute_reference_history(snapshots: list[dict]) -> list[tuple]:
    versions = []
    for key in set().union(*snapshots):
        for values, group in groupby(
            range(len(snapshots)), lambda i: snapshots[i].get(key)
        ):
            indices = list(group)
            if values is not None:
                valid_to = (
                    day(indices[-1] + 1) if indices[-1] + 1 < len(snapshots) else None
                )
                versions.append((key, *values, day(indices[0]), valid_to))
    return versions


@hypothesis.settings(max_examples=15, deadline=None, derandomize=True, database=None)
@hypothesis.given(batches=strategies.lists(BATCH_STRATEGY, min_size=1, max_size=3))
def test_history_is_independent_of_snapshot_batching(spark, batches):
    history_df, merged_snapshots = None, []
    for batch in batches:
        series = None
        for snapshot in batch:
            df = create_local_df(
                spark, [(key, *values) for key, values in snapshot.items()], PAIR_SCHEMA
            )
            next_series = SnapshotSeries.single(df, day(len(merged_snapshots)))
            series = series.then(next_series) if series else next_series
            merged_snapshots.append(snapshot)
        extended_df = extend_history(history_df, series, ["id"])
        history_df = create_local_df(spark, extended_df.collect(), extended_df.schema)
    assert_rows_equal(history_df, compute_reference_history(merged_snapshots))


def test_history_compares_nested_values_by_content(frame):
    schema = "id int, nested struct<tags: map<string, array<double>>>"
    tag_maps = [
        {"a": [float("nan")], "b": []},
        {"b": [], "a": [float("nan")]},
        {"a": None, "b": []},
    ]
    initial, unchanged, changed = (
        SnapshotSeries.single(frame([(1, {"tags": tags})], schema), day(n))
        for n, tags in enumerate(tag_maps)
    )
    history_df = extend_history(None, initial.then(unchanged).then(changed), ["id"])
    assert_rows_equal(
        history_df.select("valid_from", "valid_to"), [(day(0), day(2)), (day(2), None)]
    )


def test_history_rejects_snapshot_with_conflicting_duplicate_keys(frame):
    snapshot = SnapshotSeries.single(
        frame([(1, "a", None), (1, None, "a")], PAIR_SCHEMA), day(0)
    )
    with pytest.raises(Exception, match="one key twice"):
        extend_history(None, snapshot, ["id"]).collect()


def test_merge_snapshots_ignores_stale_and_unchanged_snapshots(dataset, frame):
    def make_snapshots(*rows):
        return frame(rows, "id int, text string, snapshot_at timestamp_ntz")

    rows = [(1, "a", day(0)), (1, "b", day(1)), (1, "b", day(2))]
    for batch in (rows, rows[-1:], rows[:1], rows, [(1, "a", day(3))]):
        merge_snapshots(dataset, "history", make_snapshots(*batch), ["id"])
    expected = [
        (1, "a", day(0), day(1)),
        (1, "b", day(1), day(3)),
        (1, "a", day(3), None),
    ]
    assert_rows_equal(dataset.read("history"), expected)


def test_deduplicate_batch_orders_by_cursor_then_content(frame):
    table = TableSpec("items", ("id", "part"), Cursor("n"))
    rows = [
        (1, 1, 2, None),
        (1, 1, 1, {"z": 1}),
        (1, 2, 1, {"a": 1}),
        (1, 2, 1, {"b": 1}),
    ]
    schema = "id int, part int, n int, tags map<string,int>"
    for ordered_rows in (rows, rows[::-1]):
        assert_rows_equal(
            merge.deduplicate_batch(frame(ordered_rows, schema), table),
            [rows[0], rows[3]],
        )


def test_update_sets_only_given_columns_including_nulls_and_never_inserts(frame):
    target_df = frame([(1, "a", "b"), (2, "c", "d")], PAIR_SCHEMA)
    changes_df = frame([(1, None), (3, "new")], "id int, left string")
    assert_rows_equal(
        merge.update_by_key(target_df, changes_df, ["id"]),
        [(1, None, "b"), (2, "c", "d")],
    )


def test_replace_where_keeps_rows_with_null_predicate(frame):
    target_df = frame(
        [(1, "in", ""), (2, None, ""), (3, "out", "moved"), (4, "out", "")], PAIR_SCHEMA
    )
    batch_df = frame([(3, "in", "")], PAIR_SCHEMA)
    replaced_df = merge.replace_where(target_df, batch_df, ["id"], col("left") == "in")
    assert_rows_equal(replaced_df, [(2, None, ""), (3, "in", ""), (4, "out", "")])


def test_key_violations_distinguish_exact_duplicates_from_conflicting_rows(frame):
    rows = [(1, "a", None), (1, None, "a"), (1, None, "a"), (2, "", ""), (None, "", "")]
    assert_rows_equal(
        constraints.summarize_key_violations(frame(rows, PAIR_SCHEMA), ["id"]),
        [(1, 3, 2), (None, 1, 1)],
    )


@pytest.mark.parametrize(
    ("copy", "schema", "same"),
    [
        ([(2, None, "a"), (1, "a", None), (1, "a", None)], PAIR_SCHEMA, True),
        ([(2, None, "a"), (2, None, "a"), (1, "a", None)], PAIR_SCHEMA, False),
        ([(2, "a", None), (1, "a", None), (1, "a", None)], PAIR_SCHEMA, False),
        (
            [(2, None, "a"), (1, "a", None), (1, "a", None)],
            PAIR_SCHEMA.replace("int", "long"),
            False,
        ),
    ],
)
def test_compare_content_requires_matching_types_and_row_multiplicity(
    frame, copy, schema, same
):
    source_df = frame([(1, "a", None), (1, "a", None), (2, None, "a")], PAIR_SCHEMA)
    assert_rows_equal(
        reconcile.compare_content(source_df, frame(copy, schema)), [(3, 3, 3, same)]
    )


def test_profile_counts_code_points_and_supports_dotted_names_and_maps(frame):
    rows = [("", {"a": 1}), ("\U0001f600é", {"a": 1}), (None, None)]
    assert_rows_equal(
        profile_columns(frame(rows, "`a.b` string, m map<string,int>")),
        [
            ("a.b", 1, "string", 3, 1, 2, 0, 2),
            ("m", 2, "map<string,int>", 3, 1, 1, None, None),
        ],
    )


def test_frequent_values_are_found_with_and_without_skew(spark):
    id_col, total = col("id"), 600_000
    df = spark.range(total).select(
        when(id_col % 2 == 0, -1)
        .when(id_col % 3 == 0, -2)
        .otherwise(id_col)
        .alias("skewed"),
        id_col.alias("flat"),
    )
    frequent_values = find_frequent_values(df, ["skewed", "flat"], top=2).collect()
    expected = [("skewed", 1, -1), ("skewed", 2, -2), ("flat", 1, 0), ("flat", 2, 1)]
    assert [row[:3] for row in frequent_values] == expected
    counts = [row.estimated_rows for row in frequent_values]
    assert counts == pytest.approx([total / 2, total / 6, 1, 1], abs=0.0003 * total)
    assert {row.total_rows for row in frequent_values} == {total}


@pytest.fixture
def many_ranges(settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.usefixtures("many_ranges")
def test_rows_are_numbered_in_order_across_range_partitions(spark):
    df = spark.range(5000).select(xxhash64("id").cast("string").alias("text"))
    numbered_df, total = number_rows(df, ["text"], "n", first=2**40)
    assert total == 5000
    assert_rows_equal(
        numbered_df,
        [(row.text, n) for n, row in enumerate(sorted(df.collect()), 2**40)],
    )


@pytest.mark.usefixtures("many_ranges")
def test_counts_accumulate_across_range_partitions(spark):
    counts_df, total = cumulative_counts(spark.range(10_000), floor(sqrt("id")))
    assert total == 10_000
    assert_rows_equal(
        counts_df, [(root, 2 * root + 1, (root + 1) ** 2) for root in range(100)]
    )


@pytest.mark.parametrize("size", [0, 1, 40, 999, 1000, 5000])
def test_sample_size_is_exact_for_numbered_keys_and_predicate(spark, size):
    key_cols = ["text", "part"]
    df = spark.range(1000).selectExpr("string(id div 2) AS text", "id % 2 AS part")
    sample = KeySample.of(df, key_cols, size, "seed")
    assert_rows_equal(
        sample.numbered().select("pick_no"), [(n + 1,) for n in range(min(size, 1000))]
    )
    assert_rows_equal(df.filter(sample.predicate()), sample.numbered().select(key_cols))


def test_sample_is_exact_when_population_is_overestimated(spark):
    df = spark.range(1000)
    sample = KeySample.of(df, ["id"], 300, "seed", population=10**6)
    assert_rows_equal(
        sample.numbered(), KeySample.of(df, ["id"], 300, "seed").numbered()
    )


def test_random_text_has_requested_length_without_padding(spark):
    lengths_df = spark.range(300).union(spark.range(30_000, 30_001))
    texts_df = lengths_df.select("id", random_text(col("id"), "seed", col("id")))
    for length, text in texts_df.collect():
        assert len(text) == length and not text.endswith("AAA")


def test_sampling_is_weighted_by_count_when_values_share_buckets(spark, frame):
    counts = [
        ("rare", 1, 1),
        ("third", 10**9, 10**9 + 1),
        ("rest", 2 * 10**9, 3 * 10**9 + 1),
    ]
    distribution_df = frame(counts, "value string, row_count long, rows_through long")
    sampled_df = sample_from_distribution(
        spark.range(300_000), "kind", distribution_df, "seed", col("id")
    )
    sampled_counts = dict(sampled_df.groupBy("kind").count().collect())
    assert sum(sampled_counts.values()) == 300_000
    assert sampled_counts["third"] == pytest.approx(100_000, abs=1500)


def test_assign_parents_rejects_empty_parent_table(spark):
    with pytest.raises(ValueError, match="no parent"):
        assign_parents(spark.range(1), "parent", spark.range(0), "seed", col("id"))
