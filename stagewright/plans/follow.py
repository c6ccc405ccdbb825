"""Continuously replicate a source that is receiving concurrent writes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stagewright.functions.literals import timestamp_ntz_literal
from stagewright.operators.reconcile import count_matching_rows
from stagewright.operators.schema import union_with_label
from stagewright.plans.loading import LoadReport, run_load
from stagewright.plans.stage import Stage
from stagewright.sources.base import Source
from stagewright.spec import INCREMENTAL, TableSpec


def follow_source(
    source: Source,
    stage: Stage,
    tables: Sequence[TableSpec],
    stop_event: Event,
    strategy: str = "append",
    pause_seconds: float = 60,
) -> Iterator[LoadReport]:
    """Run incremental loads until `stop_event` is set, yielding a report for each.

    Writers do not need to pause. Each load reads a source row once and advances the cursor based
    on the stored rows, so a change missed by one load is picked up by the next. A final load starts
    after `stop_event` is set to capture everything written up to that point.

    Configure a cursor lookback if writers commit out of timestamp order, or if the source is a
    database read over multiple connections, which see it at slightly different times.
    """
    while True:
        is_final_load = stop_event.is_set()
        source.refresh()
        yield run_load(source, stage, INCREMENTAL, strategy, tables=tables)
        if is_final_load:
            return
        stop_event.wait(pause_seconds)


def build_replication_lag_report(
    source: Source, stage: Stage, tables: Sequence[TableSpec], since: datetime
) -> DataFrame:
    """Report, per table, how many source rows should be replicated and how many of them are staged.

    Expected rows are those with a cursor value after `since`, or all rows if there is no cursor.
    """
    counts = {}
    for table in tables:
        expected_df = source.read(table.name)
        if table.cursor:
            expected_df = expected_df.filter(
                table.cursor.value > timestamp_ntz_literal(since)
            )
        counts[table.name] = count_matching_rows(
            expected_df, stage.actual(table), table.key
        )
    return union_with_label(counts).withColumn(
        "caught_up", col("due_rows") == col("staged_rows")
    )
