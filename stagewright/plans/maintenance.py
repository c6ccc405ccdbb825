"""Stage maintenance operations that run between loads and leave the ledger and cursors unchanged."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stagewright.operators.actuals import compact_rows, with_load_time
from stagewright.operators.history import SnapshotSeries, build_history
from stagewright.operators.joins import lookup
from stagewright.operators.schema import union_by_name
from stagewright.plans.stage import Stage
from stagewright.spec import LOADED_AT, LOAD_ID, VALID_TO, TableSpec, quarantine_name
from stagewright.stores.base import DEFAULT_LAYOUT, Layout, RowCounter


def _rewrite_table(
    stage: Stage,
    table: TableSpec,
    build_df: Callable[[], DataFrame],
    layout: Layout = DEFAULT_LAYOUT,
) -> None:
    # Recover any interrupted load and save the cursor first, since the rewrite may drop the only
    # rows that its position can be derived from.
    stage.position(table)
    stage.store.publish(
        stage.store.draft(stage.stored_name(table), build_df(), layout=layout)
    )


def compact_history(stage: Stage, table: TableSpec, cutoff: datetime) -> None:
    """Remove duplicates, rows from incomplete loads, and versions superseded as of `cutoff`."""

    def build_compacted_df() -> DataFrame:
        return compact_rows(
            stage.rows(table), stage.ledger.completed(), table.key, cutoff
        )

    _rewrite_table(stage, table, build_compacted_df)


def collapse_to_current(stage: Stage, table: TableSpec) -> None:
    """Keep only the current row per key, to migrate a table from the append strategy to merge.

    A table without a cursor becomes an SCD Type 2 table with each row open from its load time.
    """
    _rewrite_table(stage, table, lambda: stage.collapsed(table), Layout(table.key))


def convert_to_scd2(stage: Stage, table: TableSpec) -> None:
    """Rewrite a table that holds one full snapshot per load as SCD Type 2 history."""

    def build_scd2_df() -> DataFrame:
        snapshots_df = with_load_time(stage.rows(table), stage.ledger.completed())
        series = SnapshotSeries.of(
            snapshots_df, LOADED_AT, [LOAD_ID]
        ).without_hot_repeats(table.key)
        return build_history(series, table.key)

    _rewrite_table(stage, table, build_scd2_df, Layout(apart=col(VALID_TO).isNull()))


def quarantine_unfinished_loads(stage: Stage, table: TableSpec) -> None:
    """Move rows from failed, withdrawn and unrecorded loads to the quarantine table.

    The quarantine table is written first, replacing any rows it already holds for the same loads,
    so an interrupted run neither loses nor duplicates rows.
    """
    stage.recover()
    store = stage.store
    name = stage.stored_name(table)
    stored_df = stage.rows(table)
    quarantine_df = stored_df.join(stage.ledger.completed(), LOAD_ID, "left_anti").to(
        stored_df.schema
    )
    if store.has(quarantine_name(name)):
        if quarantine_df.isEmpty():
            return
        existing_df = store.read(quarantine_name(name))
        existing_df = lookup(
            existing_df,
            quarantine_df.select(LOAD_ID).distinct(),
            [LOAD_ID],
            "left_anti",
        )
        quarantine_df = union_by_name([quarantine_df, existing_df])
    counter = RowCounter(lit(True))
    store.replace(quarantine_name(name), quarantine_df, counter)
    if counter.count:
        store.replace(name, stage.committed(table))
