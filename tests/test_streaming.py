"""Test that sinks match batch results despite out-of-order data, redelivery and replay after a crash."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, input_file_name, lit, month

from stagewright import TableSpec
from stagewright.jobs import expected_sql
from stagewright.jobs.export import REQUESTS, Export
from stagewright.operators.schema import conform_to_schema
from stagewright.star import FACTS
from stagewright.streaming import monitors, sinks
from stagewright.streaming.inbox import (
    split_into_random_deliveries,
    read_inbox,
    replay,
)
from tests.support import assert_matches_sql, assert_rows_equal, get_data_folder, day


@pytest.fixture
def export(spark, awkward_folder) -> Export:
    return Export(spark, awkward_folder)


@pytest.fixture
def rough_ride(spark, tmp_path, monkeypatch):
    """Return a runner that streams one delivery per micro-batch, failing and restarting after the second."""
    applied_batch_ids = []

    def each_batch(stream, apply):
        def apply_then_fail_once(batch_df, batch_id):
            apply(batch_df)
            applied_batch_ids.append(batch_id)
            if applied_batch_ids == [0, 1]:
                raise RuntimeError("died before the checkpoint")

        return stream.writeStream.foreachBatch(apply_then_fail_once)

    for module in (sinks, monitors):
        monkeypatch.setattr(module, "each_batch", each_batch)

    def run_with_restart(deliveries, sink):
        for delivery_df in deliveries:
            delivery_df.coalesce(1).write.mode("append").parquet(
                str(tmp_path / "inbox")
            )

        def run_query():
            stream = read_inbox(spark, str(tmp_path / "inbox"), deliveries[0].schema, 1)
            writer = sink(stream).option(
                "checkpointLocation", str(tmp_path / "checkpoint")
            )
            writer.trigger(availableNow=True).start().awaitTermination()

        with pytest.raises(Exception, match="died before the checkpoint"):
            run_query()
        run_query()
        assert applied_batch_ids == [0, 1, *range(1, len(deliveries))]

    return run_with_restart


def make_out_of_order_batches_with_duplicates(df, time_col: str):
    is_recent = month(time_col).eqNullSafe(3)
    return [df.filter(is_recent), df.filter(~is_recent), df.sample(0.5, seed=0)]


@pytest.fixture
def requests(export):
    return make_out_of_order_batches_with_duplicates(
        export.read(REQUESTS), "changed_at"
    )


def assert_matches_job_sql(export, df, job_name):
    assert_matches_sql(df, expected_sql(job_name), export.folder)


def test_appends_exactly_once_and_records_no_load_for_empty_batches(
    export, stage, requests, rough_ride
):
    table = TableSpec("landed", key=("change_id",))
    rough_ride(requests, lambda stream: sinks.append_exactly_once(stream, stage, table))
    assert_matches_job_sql(
        export, stage.committed(table).drop("load_id"), "stream_append_load"
    )
    assert stage.ledger.read().count() == 2


def test_late_updates_do_not_overwrite_newer_ones(export, requests, rough_ride):
    target = sinks.build_update_target(export.source_copy([FACTS]), FACTS)
    rough_ride(requests, lambda stream: sinks.apply_updates(stream, target))
    assert_matches_job_sql(
        export, target.read().select(*FACTS.columns, "change_id"), "stream_upsert"
    )


def test_redelivered_requests_are_counted_once(export, stage, requests, rough_ride):
    rough_ride(requests, lambda stream: monitors.count_requests(stream, stage))
    assert_matches_job_sql(
        export, monitors.read_hourly_counts(stage), "stream_change_counts"
    )


def test_foreign_key_violations_are_reported_once_despite_redelivery(
    export, stage, requests, rough_ride
):
    source = export.source()
    rough_ride(
        requests,
        lambda stream: monitors.monitor_foreign_keys(stream, FACTS, source, stage),
    )
    assert_matches_job_sql(
        export, monitors.read_missing_parents(stage), "stream_parent_check"
    )


def test_late_redelivery_reads_only_files_in_its_key_range(spark, stage):
    table = TableSpec("landed", key=("id",))
    for start in (-1000, 0, 1000):
        sinks.load_new_rows(stage, table, spark.range(start, start + 1000))
    out_of_range_files_df = (
        stage.rows(table).filter("id >= 0").select(input_file_name()).distinct()
    )
    # Corrupt the files that should be skipped, so that opening any of them fails the test.
    for (file_uri,) in out_of_range_files_df.collect():
        Path(file_uri.removeprefix("file://")).write_bytes(b"no longer Parquet")
    batch_df = spark.range(2000, 2100).union(spark.range(-900, -899))
    assert sinks.insert_new_rows(stage.begin("stream"), table, batch_df) == 100


def test_duplicate_rows_are_split_across_deliveries(spark):
    requests_df = Export(spark, get_data_folder("sf0.01")).read(REQUESTS)
    first_ids, *later_ids = (
        [row.change_id for row in d.collect()]
        for d in split_into_random_deliveries(requests_df)
    )
    assert len(first_ids) + sum(map(len, later_ids)) == requests_df.count() and set(
        first_ids
    ) & set(later_ids[0])


def test_small_update_rewrites_one_file_and_is_immediately_visible_in_catalog(
    spark, stage, no_broadcast
):
    store = stage.store
    timestamp = lit(day(1).isoformat()).cast("timestamp_ntz")
    initial_df = conform_to_schema(spark.range(0, 200_000, 1, 8), FACTS.schema)
    changes_df = initial_df.filter("id < 10").withColumn("comments", lit("new"))
    for load_id in ("first", "second"):
        stage.ledger.record(load_id, "full", day(1))

    def replay_and_verify(batch_df, sink):
        files_before = set(store.read(FACTS.name).inputFiles())
        replay([batch_df], sink)
        stored_df = spark.newSession().table(store.qualified(FACTS.name))
        assert_rows_equal(
            stored_df.groupBy("comments").count(), [(None, 199_990), ("new", 10)]
        )
        assert len(files_before - set(stored_df.inputFiles())) == 1

    store.replace(FACTS.name, initial_df)
    request_cols = {
        "op": lit("update"),
        "change_id": col("id"),
        "changed_at": timestamp,
    }
    update_target = sinks.build_update_target(store, FACTS)
    replay_and_verify(
        changes_df.withColumns(request_cols),
        lambda stream: sinks.apply_updates(stream, update_target),
    )

    store.replace(
        FACTS.name,
        initial_df.withColumns({"load_id": lit("first"), "loaded_at": timestamp}),
    )
    current_table = sinks.build_current_table(store, FACTS, stage.ledger.read())
    staged_df = changes_df.withColumn("load_id", lit("second"))
    replay_and_verify(
        staged_df, lambda stream: sinks.upsert_stream(stream, current_table)
    )


def test_replica_handles_out_of_order_deletes_and_restores(dataset, frame, rough_ride):
    table = TableSpec("items", key=("id",))
    schema = "id long, text string"
    initial_df = frame([(1, "kept"), (2, "deleted"), (3, "restored")], schema)
    latest_changes = [(2, None, day(3), True), (3, "back", day(3), False)]
    older_changes = [
        (2, "too late", day(2), False),
        (3, None, day(2), True),
        (4, "new", day(2), False),
    ]
    change_schema = f"{schema}, changed_at timestamp_ntz, is_deleted boolean"
    rough_ride(
        [
            frame(rows, change_schema)
            for rows in (latest_changes, older_changes, older_changes + latest_changes)
        ],
        lambda stream: sinks.upsert_stream(
            stream, sinks.build_replica(dataset, table, initial_df)
        ),
    )
    assert_rows_equal(
        dataset.read("items"),
        [(1, "kept", None, False), *latest_changes, older_changes[2]],
    )
    assert_rows_equal(dataset.read("items_live").select("id"), [(1,), (3,), (4,)])
