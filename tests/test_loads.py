"""Test loads on small handwritten datasets: cursors, merges, schema evolution and crash recovery."""

from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from itertools import count
from operator import methodcaller
from pathlib import Path
from threading import Event

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc, input_file_name, raise_error

from stagewright import (
    Cursor,
    FrameSource,
    Stage,
    TableSpec,
    append_table_by_table,
    run_load,
)
from stagewright.plans.catch_up import catch_up
from stagewright.plans.follow import follow_source, build_replication_lag_report
from stagewright.plans.maintenance import (
    convert_to_scd2,
    collapse_to_current,
    compact_history,
    quarantine_unfinished_loads,
)
from stagewright.plans.stage import Load
from stagewright.plans.views import publish_live_view, publish_open_view
from stagewright.stores.dataset import Dataset
from tests.support import assert_rows_equal, day

ITEMS = TableSpec("items", key=("id",), cursor=Cursor("modified"))
ITEMS_WITHOUT_CURSOR = replace(ITEMS, cursor=None)
SCHEMA = "id long, text string, modified timestamp_ntz"
MICROSECOND = timedelta(microseconds=1)


class SimulatedCrash(BaseException):
    """Simulated process crash that bypasses cleanup in `except Exception` handlers."""


def simulate_crash(*_args, **_kwargs):
    raise SimulatedCrash


@pytest.fixture
def load(spark, frame, stage):
    """Provide `load(rows, ...)`, which runs a load and returns the number of rows loaded.

    Each call reopens the stage to simulate a new process.
    """

    def load_rows(
        rows, mode="incremental", strategy="append", table=ITEMS, schema=SCHEMA, at=None
    ):
        source = FrameSource(spark, {"items": frame(rows, schema)})
        reopened = Stage(stage.store.reopened())
        return run_load(
            source, reopened, mode, strategy, tables=[table], at=at
        ).row_counts["items"]

    return load_rows


def texts(rows):
    return rows.select("id", "text")


@pytest.mark.parametrize("strategy", ["append", "merge"])
def test_rows_at_watermark_are_loaded_exactly_once(load, stage, strategy):
    first_batch = [(1, "a", day(1)), (2, "b", day(2)), (3, "never stamped", None)]
    assert load(first_batch, strategy=strategy) == 2
    second_batch = first_batch + [
        (4, "tie", day(2)),
        (5, "just too late", day(2) - MICROSECOND),
    ]
    assert load(second_batch, strategy=strategy) == 1
    assert load(second_batch, strategy=strategy) == 0
    assert (
        load(second_batch[1:] + [(1, "c", day(2) + MICROSECOND)], strategy=strategy)
        == 1
    )
    assert_rows_equal(texts(stage.actual(ITEMS)), [(1, "c"), (2, "b"), (4, "tie")])


def test_initial_load_overwrites_table_and_resets_cursor(load, stage):
    rows = [(1, "a", day(1)), (2, "b", day(2)), (3, "c", None)]
    assert [load(rows), load(rows)] == [2, 0]
    assert [load(rows, "initial"), load(rows, "initial", "merge")] == [3, 3]
    assert stage.rows(ITEMS).count() == 3
    assert stage.position(ITEMS).mark is None
    assert load(rows) == 2


def test_keyless_table_deduplicates_on_all_columns(load):
    table = TableSpec("items", cursor=Cursor("n"))
    schema = "tags map<string,int>, text string, n int"
    rows = [({"a": 1, "b": 2}, None, 5)]
    assert load(rows, table=table, schema=schema) == 1
    rows = [({"b": 2, "a": 1}, None, 5), ({"a": 1}, None, 5)]
    assert [load(rows, table=table, schema=schema) for _ in range(2)] == [1, 0]


def test_lookback_loads_late_rows_once_and_preserves_watermark(load, stage):
    rows = [(1, "a", day(8)), (2, "b", day(10))]
    assert [load(rows), load(rows)] == [2, 0]
    lookback_table = replace(ITEMS, cursor=Cursor("modified", timedelta(days=3)))
    rows += [(3, "late", day(7)), (4, "too late", day(7) - MICROSECOND)]
    assert [load(rows, table=lookback_table), load(rows, table=lookback_table)] == [
        1,
        0,
    ]
    assert stage.position(lookback_table).mark == day(10)


def test_cursor_reset_persists_after_later_load_is_rolled_back(load, stage):
    load([(1, "stamped by a wrong clock", day(900))])
    stage.reset_cursors()
    assert [load([(1, "a", day(1))]), load([(1, "b", day(2))])] == [1, 1]
    assert stage.position(ITEMS).mark == day(2)
    stage.ledger.withdraw_newest(1)
    assert stage.position(ITEMS).mark == day(1)
    assert_rows_equal(texts(stage.actual(ITEMS)), [(1, "a")])
    assert stage.rows(ITEMS).count() == 3


def test_merge_load_cannot_be_rolled_back(load, stage):
    load([(1, "a", day(1))], strategy="merge")
    with pytest.raises(ValueError, match="cannot be withdrawn"):
        stage.ledger.withdraw_newest(1)
    assert stage.committed(ITEMS).count() == 1


def backfill(stage, rows):
    with stage.begin("full") as active_load:
        active_load.replace_where(ITEMS, rows, col("id") < 10)


@pytest.mark.parametrize(
    "rewrite",
    [
        lambda stage, _rows: collapse_to_current(stage, ITEMS),
        lambda stage, _rows: compact_history(stage, ITEMS, day(100_000)),
        backfill,
    ],
    ids=["collapse", "compact", "backfill"],
)
def test_table_rewrite_preserves_cursor(load, stage, frame, rewrite):
    rows = [(1, "a", day(1))]
    load(rows)
    with stage.begin("full") as full_load:
        full_load.append(ITEMS, frame(rows, SCHEMA))
    for _ in range(2):
        rewrite(stage, frame(rows, SCHEMA))
        assert_rows_equal(texts(stage.rows(ITEMS)), [(1, "a")])
    assert load(rows) == 0


@pytest.mark.parametrize(
    ("strategy", "step"),
    [
        ("append", "stagewright.plans.ledger.Ledger.record"),
        ("merge", "stagewright.stores.dataset.Dataset.draft_upsert"),
        ("merge", "stagewright.plans.ledger.Ledger.record"),
    ],
)
def test_crash_before_ledger_commit_preserves_committed_state(
    load, stage, strategy, step
):
    load([(1, "old", day(1)), (2, "kept", day(1))], strategy=strategy)
    assert stage.position(ITEMS).mark == day(1)
    updated_rows = [(1, "new", day(2)), (2, "kept", day(1))]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(step, simulate_crash)
        load(updated_rows, strategy=strategy)
    assert_rows_equal(texts(stage.committed(ITEMS)), [(1, "old"), (2, "kept")])
    assert stage.position(ITEMS).mark == day(1)
    assert load(updated_rows, strategy=strategy) == 1
    assert_rows_equal(texts(stage.actual(ITEMS)), [(1, "new"), (2, "kept")])
    assert stage.committed(ITEMS).count() == (3 if strategy == "append" else 2)


def test_recovery_completes_interrupted_publish(spark, frame, stage):
    tables = [
        ITEMS,
        replace(ITEMS, name="more"),
        replace(ITEMS_WITHOUT_CURSOR, name="plain"),
    ]

    def load_tables(text: str, *args: str):
        df = frame([(1, text, day(1))], SCHEMA)
        source = FrameSource(spark, {table.name: df for table in tables})
        return run_load(source, Stage(stage.store.reopened()), *args, tables=tables)

    def inject_crash(method, should_count):
        def wrapper(self, first_arg, *args):
            if should_count(first_arg) and next(change_counter) == crash_index:
                simulate_crash()
            return method(self, first_arg, *args)

        return wrapper

    for crash_index in count():
        load_tables("merged", "incremental", "merge")
        assert stage.position(ITEMS).mark == day(1)
        change_counter = count()
        with pytest.MonkeyPatch.context() as patch, suppress(SimulatedCrash):
            is_ddl = methodcaller("startswith", ("ALTER", "CREATE", "DROP"))
            patch.setattr(SparkSession, "sql", inject_crash(SparkSession.sql, is_ddl))
            patch.setattr(
                Dataset, "_set_columns", inject_crash(Dataset._set_columns, bool)
            )
            load_tables("fresh", "initial")
            break
        for table in tables:
            assert [row.text for row in stage.actual(table).collect()] in (
                ["merged"],
                ["fresh"],
            )

        assert stage.position(ITEMS).mark is None
        entry = stage.ledger.read().orderBy(desc("inserted_at")).first()
        assert (entry.load_mode, entry.status, entry.row_count) == ("initial", 0, 3)
        for table in tables:
            assert_rows_equal(stage.rows(table), [(1, "fresh", day(1), entry.load_id)])
    assert crash_index == 5


def test_incremental_load_reads_only_previous_load_files(load, stage):
    load([(0, "", day(0))], "initial")
    for i in range(1, 4):
        older_files = stage.rows(ITEMS).inputFiles()
        assert load([(i, "", day(i))]) == 1
    # Corrupt the older files so that the load fails if it opens any of them.
    for file_uri in older_files:
        Path(file_uri.removeprefix("file://")).write_bytes(b"no longer Parquet")
    assert load([(3, "", day(3)), (4, "", day(4))]) == 1


def make_failing_source(spark, frame):
    valid_df = frame([(1, "a", day(1))], SCHEMA)
    failing_df = valid_df.withColumn("text", raise_error("unreadable").cast("string"))
    return FrameSource(
        spark, {"first": valid_df, "broken": failing_df, "last": valid_df}
    )


def test_single_table_failure_fails_entire_load(spark, frame, stage):
    with pytest.raises(Exception, match="unreadable"):
        run_load(make_failing_source(spark, frame), stage, "incremental")
    assert stage.rows(TableSpec("first")).count() == 1
    assert stage.committed(TableSpec("first")).count() == 0
    assert_rows_equal(stage.ledger.read().select("status"), [(1,)])


def test_per_table_append_reports_error_and_continues(spark, frame, stage):
    tables = [replace(ITEMS, name=name) for name in ("first", "broken", "last")]
    reports = append_table_by_table(make_failing_source(spark, frame), stage, tables)
    assert [report.error is None for report in reports.values()] == [True, False, True]
    assert "unreadable" in str(reports["broken"].error)
    entries = stage.ledger.read().orderBy("inserted_at").collect()
    assert [entry.status for entry in entries] == [0, 1, 0]
    assert stage.committed(tables[-1]).count() == 1
    assert stage.position(tables[-1]).mark is None


@pytest.mark.parametrize(
    "arguments",
    [
        {"mode": "weekly"},
        {"strategy": "replace"},
        {"mode": "initial", "strategy": "replace"},
        {"strategy": "merge", "table": TableSpec("items")},
    ],
)
def test_rejects_invalid_arguments_before_writing(load, stage, arguments):
    with pytest.raises(ValueError):
        load([(1, "a", day(1))], **arguments)
    assert stage.store.tables() == []


def test_rejects_unknown_table_name(spark, frame, stage):
    with pytest.raises(ValueError, match="frist"):
        run_load(make_failing_source(spark, frame), stage, include=["frist", "last"])


def test_current_rows_and_history_require_key(load, stage, frame):
    keyless_table = TableSpec("items")
    load([(1, "a", None)], table=keyless_table)
    with pytest.raises(ValueError, match="without a key"):
        stage.actual(keyless_table)
    with pytest.raises(ValueError, match="no key"):
        stage.begin("full").keep_history(keyless_table, frame([], SCHEMA))


def test_new_load_is_latest_despite_clock_skew(load, stage):
    load([(1, "first", None)], table=ITEMS_WITHOUT_CURSOR, at=day(5))
    load([(1, "second", None)], table=ITEMS_WITHOUT_CURSOR, at=day(1))
    assert_rows_equal(texts(stage.actual(ITEMS)), [(1, "second")])


def test_ledger_compacts_small_files(stage, monkeypatch):
    monkeypatch.setattr("stagewright.plans.ledger._MAX_FILES", 3)
    for i in range(5):
        stage.ledger.record(str(i), "full", day(i))
    assert len(stage.ledger.read().inputFiles()) == 2
    assert_rows_equal(stage.ledger.completed(), [(str(i), day(i)) for i in range(5)])


@pytest.mark.parametrize("strategy", ["append", "merge"])
def test_schema_evolution_allows_added_missing_reordered_and_narrower_columns(
    load, stage, strategy
):
    load([(1, "a", day(1))], strategy=strategy)
    schema = "modified timestamp_ntz, tags array<string>, id int"
    load([(day(2), ["x"], 2)], strategy=strategy, schema=schema)
    assert dict(stage.rows(ITEMS).dtypes)["id"] == "bigint"
    current_df = stage.actual(ITEMS).select("id", "text", "tags")
    assert_rows_equal(current_df, [(1, "a", None), (2, None, ["x"])])
    with pytest.raises(TypeError, match="text is stored as string but arrives as int"):
        load(
            [(3, 3, day(3))], strategy=strategy, schema=SCHEMA.replace("string", "int")
        )


def test_rejects_reserved_load_id_column_in_source(load):
    with pytest.raises(ValueError, match="reserved"):
        load([(1, "mine")], "initial", schema="id long, Load_Id string")


def test_rejects_reserved_scd2_column_in_source(load):
    with pytest.raises(ValueError, match="reserved"):
        load(
            [(1, 2)],
            strategy="merge",
            table=ITEMS_WITHOUT_CURSOR,
            schema="id long, valid_to int",
        )


def test_load_writes_each_table_once_and_commits_once(stage, frame):
    df = frame([(1, "a", None)], SCHEMA)
    with stage.begin("full") as full_load:
        full_load.append(ITEMS, df)
        with pytest.raises(ValueError, match="no more"):
            full_load.upsert(ITEMS, df)
    with pytest.raises(ValueError, match="no more"):
        full_load.append(TableSpec("other"), df)
    with pytest.raises(ValueError, match="ended already"):
        full_load.commit()


def test_repair_loads_missed_changes_without_advancing_cursor(load, stage, frame):
    load([(1, "right", day(1)), (2, "stale", day(2)), (3, "deleted", day(1))])
    rows = [
        (1, "right", day(1)),
        (2, "unstamped", day(2)),
        (4, "new", None),
        (5, "due", day(3)),
    ]
    for expected_count in (3, 0):
        with stage.begin("full") as active_load:
            assert active_load.repair(ITEMS, frame(rows, SCHEMA)) == expected_count
    current_df = stage.actual(ITEMS).select("id", "text", "modified")
    assert_rows_equal(current_df, [*rows, (3, "deleted", day(1))])
    assert stage.position(ITEMS).mark == day(2)


def test_upsert_rejects_null_keys(load, stage):
    with pytest.raises(Exception, match="null in its key"):
        load([(None, "a", day(1))], strategy="merge")
    assert not stage.has(ITEMS)


def test_scd2_history_includes_snapshots_appended_before_and_between_merges(
    load, stage
):
    runs = [
        ("append", "a"),
        ("append", "a"),
        ("merge", "b"),
        ("append", "c"),
        ("merge", "a"),
    ]
    for i, (strategy, text) in enumerate(runs):
        rows = [(1, text, None)] + [(2, "deleted later", None)] * (i < 3)
        load(rows, strategy=strategy, table=ITEMS_WITHOUT_CURSOR, at=day(i))
    assert_rows_equal(
        stage.committed(ITEMS).select("id", "text", "valid_from", "valid_to"),
        [
            (1, "a", day(0), day(2)),
            (1, "b", day(2), day(3)),
            (1, "c", day(3), day(4)),
            (1, "a", day(4), None),
            (2, "deleted later", day(0), day(3)),
        ],
    )
    assert_rows_equal(texts(stage.actual(ITEMS)), [(1, "a"), (2, "deleted later")])
    assert_rows_equal(
        texts(stage.store.read(publish_open_view(stage, ITEMS))), [(1, "a")]
    )


def test_merge_after_scd2_conversion_continues_versioning_and_preserves_closed_files(
    load, stage
):
    snapshots = [{1: "a", 2: "x"}, {1: "b"}, {1: "b", 2: "x", 3: "p"}, {1: "a", 2: "x"}]
    closed_files = set()
    for i, snapshot in enumerate(snapshots):
        if i == 2:
            convert_to_scd2(stage, ITEMS_WITHOUT_CURSOR)
        if i >= 2:
            closed_df = stage.rows(ITEMS).filter("valid_to IS NOT NULL")
            closed_files |= {
                row[0] for row in closed_df.select(input_file_name()).collect()
            }
        rows = [(*entry, None) for entry in snapshot.items()]
        load(
            rows,
            strategy="append" if i < 2 else "merge",
            table=ITEMS_WITHOUT_CURSOR,
            at=day(i),
        )
    assert closed_files and closed_files <= set(stage.rows(ITEMS).inputFiles())
    assert_rows_equal(
        stage.rows(ITEMS).select(
            "id", "version_no", "text", "valid_from", "valid_to", "closed_by"
        ),
        [
            (1, 1, "a", day(0), day(1), "changed"),
            (1, 2, "b", day(1), day(3), "changed"),
            (1, 3, "a", day(3), None, None),
            (2, 1, "x", day(0), day(1), "deleted"),
            (2, 2, "x", day(2), None, None),
            (3, 1, "p", day(2), day(3), "deleted"),
        ],
    )


def test_sync_soft_deletes_restores_keys_and_is_idempotent(stage, frame):
    def sync(rows):
        with stage.begin("full") as active_load:
            return active_load.synchronize(ITEMS, frame(rows, SCHEMA))

    original_rows = [(1, "a", None), (2, "b", None), (3, None, None)]
    assert sync(original_rows) == 3
    live_view = publish_live_view(stage, ITEMS)
    updated_rows = [(1, "A", None), (3, None, None)]
    assert sync(updated_rows) == 2
    rows_before_rerun = stage.rows(ITEMS).collect()
    assert sync(updated_rows) == 0
    assert_rows_equal(stage.rows(ITEMS), rows_before_rerun)
    assert_rows_equal(texts(stage.store.read(live_view)), [(1, "A"), (3, None)])
    assert sync(original_rows) == 2
    changes_df = stage.rows(ITEMS).select("id", "last_change")
    assert_rows_equal(changes_df, [(1, "updated"), (2, "inserted"), (3, "inserted")])


def test_quarantine_is_idempotent_after_crash(load, stage, frame):
    load([(1, "kept", day(1))])
    stage.begin("full").append(ITEMS, frame([(2, "orphan", None)] * 2, SCHEMA))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Stage, "committed", simulate_crash)
        quarantine_unfinished_loads(stage, ITEMS)
    for _ in range(2):
        quarantine_unfinished_loads(stage, ITEMS)
        assert_rows_equal(texts(stage.rows(ITEMS)), [(1, "kept")])
        assert_rows_equal(
            texts(stage.store.read("items_quarantine")), [(2, "orphan")] * 2
        )


def test_catch_up_resumes_from_last_committed_load(stage, frame):
    day_offsets = [1, 2, 2, 2, 3, 4, 5, None]
    source_df = frame(
        [(key, "", n and day(n)) for key, n in enumerate(day_offsets)], SCHEMA
    )
    interrupted_run = catch_up(source_df, stage, ITEMS, batch_rows=2)
    assert next(interrupted_run).row_counts == {"items": 4}
    interrupted_run.close()
    resumed_run = catch_up(
        source_df, Stage(stage.store.reopened()), ITEMS, batch_rows=2
    )
    assert [batch.row_counts["items"] for batch in resumed_run] == [2, 1]
    assert_rows_equal(stage.committed(ITEMS).select("id"), [(key,) for key in range(7)])
    assert list(catch_up(source_df, stage, ITEMS, batch_rows=2)) == []


def test_follow_source_runs_final_load_after_stop_signal(dataset, stage, frame):
    dataset.replace("items", frame([(1, "a", day(1))], SCHEMA))
    stop_event = Event()
    reports = follow_source(dataset, stage, [ITEMS], stop_event, pause_seconds=0)
    assert next(reports).row_counts == {"items": 1}
    dataset.replace("items", frame([(1, "b", day(2)), (2, "tie", day(1))], SCHEMA))
    assert_rows_equal(
        build_replication_lag_report(dataset, stage, [ITEMS], day(0)),
        [("items", 2, 0, False)],
    )
    stop_event.set()
    assert [report.row_counts for report in reports] == [{"items": 2}]
    assert_rows_equal(
        build_replication_lag_report(dataset, stage, [ITEMS], day(0)),
        [("items", 2, 2, True)],
    )


@pytest.mark.parametrize("strategy", ["append", "merge"])
def test_concurrent_source_write_is_captured_by_next_load(
    dataset, stage, frame, monkeypatch, strategy
):
    dataset.replace("items", frame([(1, "a", day(1))], SCHEMA))
    stop_event = Event()
    original_pending = Load.pending

    def read_pending_then_append(load, table, rows):
        pending_df = original_pending(load, table, rows)
        if not stop_event.is_set():
            dataset.append(
                "items", frame([(2, "tie", day(1)), (3, "new", day(2))], SCHEMA)
            )
            stop_event.set()
        return pending_df

    monkeypatch.setattr(Load, "pending", read_pending_then_append)
    reports = list(
        follow_source(dataset, stage, [ITEMS], stop_event, strategy, pause_seconds=0)
    )
    assert (
        len(reports) == 2 and sum(report.row_counts["items"] for report in reports) == 3
    )
    assert_rows_equal(stage.committed(ITEMS).drop("load_id"), dataset.read("items"))
