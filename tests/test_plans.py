"""Test the physical plan properties that scalability depends on: shuffles, broadcasts and pruning."""

import re

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType

from stagewright import Cursor, Field, TableSpec, publish_actual_views
from stagewright.jobs import audits, history, records, reports, steps, views
from stagewright.operators import merge
from stagewright.operators.actuals import get_latest_per_key
from tests.support import assert_rows_equal, get_data_folder, day, get_physical_plan

DATA_FOLDER = get_data_folder("sf0.001")
ITEMS = TableSpec("items", key=("id",))


def count_shuffles(df) -> int:
    return len(re.findall(r"- Exchange ", get_physical_plan(df)))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (steps.join_completed_loads, 0),
        (views.actual_fact_rows, 1),
        (audits.stale_actual_rows, 1),
        (audits.reconcile_rows, 6),
        (history.fact_version_history, 1),
        (history.snapshot_change_feed, 1),
        (records.infer_resource_schema, 2),
        (reports.approx_load_lag_quantiles, 1),
    ],
)
def test_jobs_avoid_unnecessary_shuffles(spark, job, expected):
    result_df = job(spark, DATA_FOLDER)
    assert count_shuffles(result_df) == expected
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian|Python", get_physical_plan(result_df)
    )


def test_view_broadcasts_ledger_only_within_threshold(spark, settings):
    published_df = views.create_actual_views(spark, DATA_FOLDER)
    assert count_shuffles(published_df) == 3
    settings("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "Broadcast" not in get_physical_plan(published_df.select("*"))


def test_latest_per_key_applies_partial_window_limit_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(steps.latest_per_key(spark, DATA_FOLDER)),
    )


@pytest.mark.parametrize(
    "job", [audits.check_foreign_keys, audits.reconcile_counts, reports.count_tables]
)
def test_key_checks_prune_text_columns(spark, settings, job):
    settings("spark.sql.maxMetadataStringLength", 1000)
    read_schemas = re.findall(
        r"ReadSchema: (\S+)", get_physical_plan(job(spark, DATA_FOLDER))
    )
    assert read_schemas and not any(
        "comments" in schema or "dict_value" in schema for schema in read_schemas
    )


def test_merging_small_batch_does_not_shuffle_large_target(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", 1000)
    target_df = spark.range(2000).withColumn("rank", lit(1))
    batch_df = spark.range(1998, 2001).withColumn(
        "rank", (col("id") % 2 * 2).cast("int")
    )
    assert count_shuffles(merge.upsert(target_df, batch_df, ["id"])) == 0
    assert count_shuffles(merge.update_by_key(target_df, batch_df, ["id"])) == 0
    merged_df = merge.merge_batch(
        target_df, batch_df, ["id"], lambda df: get_latest_per_key(df, ["id"], ["rank"])
    )
    assert re.search(r"BroadcastHashJoin .* LeftAnti", get_physical_plan(merged_df))
    assert_rows_equal(
        merged_df, [(key, 1) for key in range(1999)] + [(1999, 2), (2000, 0)]
    )


def test_view_and_upsert_do_not_shuffle_bucketed_table(spark, stage, settings):
    table = TableSpec("items", key=("id",), fields=(Field("id", LongType()),))
    stage.declare(table, buckets=4)
    for write_mode in ("append", "append", "upsert", "append"):
        with stage.begin("full") as load:
            getattr(load, write_mode)(
                table, spark.range(500 if write_mode == "upsert" else 1000)
            )
    [view] = publish_actual_views(stage, [table])
    assert count_shuffles(stage.store.read(view)) == 0
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        count_shuffles(merge.upsert(stage.committed(table), spark.range(10), ["id"]))
        == 1
    )
    assert_rows_equal(stage.store.read(view), [(key, load.id) for key in range(1000)])
    assert stage.rows(table).count() == 2500
    assert stage.store.tables() == ["items", "stage_loads"]


def test_key_filter_on_view_is_pushed_down_to_file_scan(spark, stage, settings):
    settings("spark.sql.maxMetadataStringLength", 1000)
    with stage.begin("full") as load:
        load.append(ITEMS, spark.range(10))
    [view] = publish_actual_views(stage, [ITEMS])
    assert "EqualTo(id,7)" in get_physical_plan(stage.store.read(view).filter("id = 7"))


def test_cursor_prunes_earlier_source_partitions(spark, frame, stage, tmp_path):
    table = TableSpec("items", ("id",), Cursor("modified", day_column="day"))
    df = frame(
        [(1, day(0.5)), (2, day(1.5)), (3, day(1.75))],
        "id long, modified timestamp_ntz",
    )
    df = df.withColumn("day", col("modified").cast("date"))
    df.write.partitionBy("day").parquet(str(tmp_path / "items"))
    with stage.begin("incremental") as load:
        load.append(table, df.filter("id < 3"))
    pending_df = stage.position(table).pending(
        spark.read.parquet(str(tmp_path / "items"))
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2024-01-02", get_physical_plan(pending_df)
    )
    assert_rows_equal(pending_df.select("id"), [(3,)])
