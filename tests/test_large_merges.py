"""Test merge results and shuffle behavior for batches too large to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from stagewright import TableSpec
from stagewright.jobs import writes
from stagewright.operators import joins, merge
from tests.support import assert_rows_equal, day, get_physical_plan

ITEMS = TableSpec("items", key=("id",))

pytestmark = pytest.mark.usefixtures("no_broadcast")


def make_ranked_df(spark, start: int, end: int, rank: int):
    return spark.range(start, end, 1, 4).withColumn("rank", lit(rank))


@pytest.fixture(autouse=True)
def large_tables(monkeypatch) -> None:
    """Treat every stored table as larger than one range partition."""
    monkeypatch.setattr("stagewright.stores.dataset.RANGE_BYTES", 0)


@pytest.fixture
def shuffles_by_write(monkeypatch) -> list[list[str]]:
    """Record the shuffle types in the physical plan of each write to the `items` table."""
    shuffles = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, *args, **options):
        if "/items/" in path:
            shuffles.append(
                re.findall(r"- Exchange (\w+)", get_physical_plan(writer._df))
            )
        original_parquet(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return shuffles


def test_upsert_shuffles_target_rows_once(spark, dataset, shuffles_by_write):
    dataset.replace("items", make_ranked_df(spark, 0, 100, rank=0))
    dataset.publish(
        dataset.draft_upsert("items", make_ranked_df(spark, 40, 120, rank=1), ["id"])
    )
    assert_rows_equal(
        dataset.read("items"), [(key, int(key >= 40)) for key in range(120)]
    )
    assert shuffles_by_write[-1] == ["rangepartitioning"]


def test_large_merge_writes_files_with_disjoint_key_ranges(spark, dataset, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    dataset.replace("items", make_ranked_df(spark, 0, 800, rank=0).repartition(8))
    dataset.publish(
        dataset.draft_upsert("items", make_ranked_df(spark, 0, 60, rank=1), ["id"])
    )
    keys_by_file_df = (
        dataset.read("items").groupBy("_metadata.file_path").agg(collect_list("id"))
    )
    key_ranges = sorted(keys for _, keys in keys_by_file_df.collect())
    assert len(key_ranges) == 8
    assert [key for keys in key_ranges for key in keys] == list(range(800))


@pytest.mark.parametrize("end", [120, 0], ids=["refilled", "emptied"])
def test_replace_where_shuffles_target_rows_once(spark, stage, shuffles_by_write, end):
    with stage.begin("full") as load:
        load.append(ITEMS, make_ranked_df(spark, 0, 100, rank=0))
    with stage.begin("full") as load:
        row_count = load.replace_where(
            ITEMS, make_ranked_df(spark, 0, end, rank=1), col("id") >= 40
        )
    expected = [(key, 0) for key in range(40)] + [(key, 1) for key in range(40, end)]
    assert_rows_equal(stage.rows(ITEMS).drop("load_id"), expected)
    assert row_count == len(expected) - 40
    assert shuffles_by_write[-1] == ["rangepartitioning"]


@pytest.mark.parametrize("hot", [4, 5, None], ids=["replaced", "kept", "null"])
def test_range_upsert_avoids_skew_and_matches_join_result(spark, frame, settings, hot):
    settings("spark.sql.shuffle.partitions", 16)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    is_hot, row_id = col("id") % 3 == 0, col("id")
    target_df = spark.range(0, 18_000, 1, 16).select(
        when(is_hot, hot).otherwise(row_id % 500).alias("order"),
        when(is_hot, 1).otherwise(nullif(row_id % 7, lit(0))).alias("line"),
    )
    rows = [
        (order, line, "new")
        for order in (None, *range(0, 600, 2))
        for line in (None, 1)
    ]
    updates_df = frame(rows, "order int, line long, added string")
    key_columns = ["order", "line"]
    merged_df = merge.upsert(target_df, updates_df, key_columns, in_ranges=True)
    unmatched_df = target_df.join(updates_df, key_columns, "left_anti")
    assert_rows_equal(
        merged_df, unmatched_df.unionByName(updates_df, allowMissingColumns=True)
    )
    partition_sizes = [
        size for _, size in merged_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_range_upsert_sorts_rows_and_scales_partitions_with_input_size(
    spark, monkeypatch
):
    target_df = make_ranked_df(spark, 0, 2000, rank=0)
    updates_df = make_ranked_df(spark, 1500, 2500, rank=1)
    monkeypatch.setattr(
        merge,
        "RANGE_BYTES",
        joins.estimate_input_bytes(target_df.union(updates_df)) // 20,
    )
    merged_df = merge.upsert(target_df, updates_df, ["id"], in_ranges=True)
    assert merged_df.rdd.getNumPartitions() == 20
    assert merged_df.collect() == [(key, int(key >= 1500)) for key in range(2500)]


def test_affected_file_scan_has_no_path_column(spark, dataset, tmp_path):
    df = make_ranked_df(spark, 0, 100, rank=0)
    folder = str(tmp_path / "a földer+1")
    scanned_types = set()
    df.write.parquet(folder)
    dataset.attach("items", folder, df.schema)
    original_files = set(dataset.read("items").inputFiles())

    def find_affected_rows(stored_df):
        scanned_types.update(dtype for _, dtype in stored_df.dtypes)
        return stored_df.filter("id = 30")

    dataset.publish(
        dataset.draft_change(
            "items",
            find_affected_rows,
            lambda affected_df: affected_df.filter("id != 30"),
        )
    )
    assert_rows_equal(dataset.read("items"), df.filter("id != 30"))
    assert len(original_files - set(dataset.read("items").inputFiles())) == 1
    assert scanned_types == {"bigint", "int"}


def test_composite_key_upsert_looks_up_only_candidate_rows(
    spark, frame, tmp_path, monkeypatch
):
    unchanged = [(1, 1, day(0)), (1, 1, day(0)), (1, 2, None), (2, None, day(0))]
    discarded = [(2, 1, day(0)), (2, 1, None), (2, 1, day(5)), (2, None, day(6))]
    updated, inserted = (2, 1, day(6)), (3, 1, day(5))
    schema = "l_orderkey long, l_linenumber int, l_shipdate timestamp_ntz"
    items_df = frame([*unchanged, *discarded, updated, inserted], schema)
    items_df.write.parquet(str(tmp_path / "lineitem.parquet"))
    lookup_rows = []

    def lookup_spy(df, *args):
        lookup_rows.extend(df.collect())
        return joins.lookup(df, *args)

    monkeypatch.setattr(writes, "lookup", lookup_spy)
    expected = [
        *((*row, "kept") for row in unchanged),
        (*updated, "updated"),
        (*inserted, "inserted"),
    ]
    assert_rows_equal(
        writes.upsert_composite_key(spark, str(tmp_path), day(5)), expected
    )
    assert_rows_equal(lookup_rows, [updated, inserted])
