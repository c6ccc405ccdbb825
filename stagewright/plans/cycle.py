"""Load a series of source snapshots into a stage, validating it after each load."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stagewright.functions.literals import timestamp_ntz_literal
from stagewright.operators.constraints import find_violating_keys
from stagewright.operators.schema import union_with_label
from stagewright.plans.loading import run_load
from stagewright.plans.maintenance import collapse_to_current
from stagewright.plans.stage import Stage
from stagewright.plans.views import publish_actual_views
from stagewright.sources.frames import FrameSource
from stagewright.spec import INCREMENTAL, INITIAL, SNAPSHOT_AT, TableSpec


class StageMismatchError(RuntimeError):
    """Raised when the staged data does not match the expected result of its loads."""


def check_equal(description: str, expected: object, actual: object) -> None:
    if actual != expected:
        raise StageMismatchError(f"{description}: expected {expected}, found {actual}")


def _sizes(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    counts = {name: df.groupBy().count() for name, df in dfs.items()}
    return dict(union_with_label(counts).collect()) if counts else {}


def _group_tables_by_run(
    snapshots: Mapping[TableSpec, DataFrame],
) -> dict[tuple[int, datetime], list[TableSpec]]:
    """Group tables by run number and snapshot time. A table's n-th snapshot belongs to run n."""
    labelled_df = union_with_label(
        {t.name: df.select(SNAPSHOT_AT) for t, df in snapshots.items()}
    )
    snapshot_times = sorted(labelled_df.distinct().collect())
    tables_by_run = defaultdict(list)
    for table in snapshots:
        for run in enumerate(
            (time for name, time in snapshot_times if name == table.name), 1
        ):
            tables_by_run[run].append(table)
    return dict(sorted(tables_by_run.items()))


def _check_keys_are_unique(stage: Stage, tables: Sequence[TableSpec]) -> None:
    upserted_tables = [table for table in tables if table.cursor]
    duplicate_counts = _sizes(
        {
            t.name: find_violating_keys(stage.committed(t), t.key)
            for t in upserted_tables
        }
    )
    check_equal(
        "Repeated keys after a merge",
        dict.fromkeys(duplicate_counts, 0),
        duplicate_counts,
    )


def _check_row_counts(
    stage: Stage, tables: Sequence[TableSpec], expected_counts: Mapping[str, int]
) -> None:
    actual_counts = _sizes({table.name: stage.committed(table) for table in tables})
    check_equal(
        "Committed rows",
        {name: expected_counts[name] for name in actual_counts},
        actual_counts,
    )


def load_snapshots(
    snapshots: Mapping[TableSpec, DataFrame], stage: Stage, strategy: str
) -> dict[str, int]:
    """Rebuild a stage from archived snapshots and return a mapping of load ID to run number.

    Rows with the same `snapshot_at` form a full table snapshot. The stage is cleared, the first
    snapshot is loaded in full, and each later one is loaded incrementally as of its snapshot time.
    """
    stage.store.clear()
    scd2_tables = {
        table for table in snapshots if strategy == "merge" and not table.cursor
    }
    run_numbers, expected_counts = {}, Counter()
    for (run_no, snapshot_time), tables in _group_tables_by_run(snapshots).items():
        is_current = col(SNAPSHOT_AT) == timestamp_ntz_literal(snapshot_time)
        snapshot_dfs = {
            t.name: snapshots[t].filter(is_current).drop(SNAPSHOT_AT) for t in tables
        }
        source = FrameSource(stage.spark, snapshot_dfs)
        mode = INITIAL if run_no == 1 else INCREMENTAL
        report = run_load(
            source, stage, mode, strategy, tables=tables, at=snapshot_time
        )
        run_numbers[report.load_id] = run_no
        if mode == INITIAL:
            for table in scd2_tables.intersection(tables):
                collapse_to_current(stage, table)
            publish_actual_views(stage, tables)
            expected_counts.update(_sizes(snapshot_dfs))
            _check_row_counts(stage, tables, expected_counts)
        elif strategy == "append":
            expected_counts.update(report.row_counts)
            _check_row_counts(stage, tables, expected_counts)
        else:
            _check_keys_are_unique(stage, tables)
    publish_actual_views(
        stage, [table for table in snapshots if table.name not in expected_counts]
    )
    return run_numbers
