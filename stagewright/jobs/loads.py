"""Standard star schema loads: full, incremental by cursor, and over a series of snapshots."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stagewright.functions.literals import create_local_df
from stagewright.jobs.export import (
    Export,
    create_empty_stage,
    loaded_by,
    run_number,
    union_star_tables,
)
from stagewright.plans.catch_up import catch_up
from stagewright.plans.cycle import load_snapshots
from stagewright.plans.inventory import count_table_rows
from stagewright.plans.loading import run_load
from stagewright.plans.stage import Stage
from stagewright.plans.views import current_view_name
from stagewright.spec import INCREMENTAL, LOAD_ID, VALID_FROM, VALID_TO, Cursor
from stagewright.star import CURSOR_TABLES, FACTS, TABLES


def _with_load_status(df: DataFrame, stage: Stage) -> DataFrame:
    return stage.ledger.annotate(df, col("status").alias("load_status"))


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Reinitialize an existing stage with a full load of the source and return all staged rows."""
    export = Export(spark, folder)
    stage = export.stage_copy()
    run_load(export.source(), stage, tables=TABLES)
    return _with_load_status(
        union_star_tables({t: stage.rows(t) for t in TABLES}, LOAD_ID), stage
    )


def incremental_append_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append and return the rows past each watermark, or all rows for a table without a cursor."""
    export = Export(spark, folder)
    stage = export.stage_copy()
    report = run_load(export.source(), stage, INCREMENTAL, tables=TABLES)
    appended = {table: stage.rows_of(table, report.load_id) for table in TABLES}
    return _with_load_status(union_star_tables(appended, LOAD_ID), stage)


def incremental_merge_load(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse the stage to its current rows, merge in the source and return all staged rows.

    Tables with a cursor are upserted. The table without one keeps SCD Type 2 history, effective
    one day after the latest ledger entry, when the next nightly load is due.
    """
    export = Export(spark, folder)
    stage = export.stage_copy()
    next_load_at = export.ledger.agg(
        F.max("inserted_at") + lit(timedelta(days=1))
    ).first()[0]
    source = export.source()
    report = run_load(
        source,
        stage,
        INCREMENTAL,
        "merge",
        tables=TABLES,
        at=next_load_at,
        collapse=True,
    )
    merged = {table: stage.rows(table) for table in TABLES}
    return union_star_tables(merged, VALID_FROM, VALID_TO, loaded_by(report.load_id))


def load_entry_point(spark: SparkSession, folder: str) -> DataFrame:
    """Call `run_load` in each mode and with an invalid strategy; count staged rows after each."""
    call_args = [
        (),
        ("incremental",),
        ("initial", "merge"),
        ("incremental", "merge"),
        ("incremental", "replace"),
    ]
    source = Export(spark, folder).source()
    stage = create_empty_stage(spark)
    results = []
    for call_no, args in enumerate(call_args, 1):
        try:
            applied = run_load(source, stage, *args, tables=TABLES).applied
        except ValueError:
            applied = None
        for name, row_count in count_table_rows(stage.store, source.tables()).items():
            results.append((call_no, name, applied is not None, applied, row_count))
    schema = "call_no int, table_name string, accepted boolean, applied string, stage_rows bigint"
    return create_local_df(spark, results, schema)


def reset_cursor_and_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reset the cursors and run two incremental loads.

    The first run loads every row with a non-null cursor value; the second loads nothing.
    Returns the appended rows; `staged_before` flags those whose key and `modified` timestamp
    were already staged.
    """
    export = Export(spark, folder)
    source = export.source(CURSOR_TABLES)
    stage = export.stage_copy(CURSOR_TABLES)
    before_reset = {table: stage.committed(table) for table in CURSOR_TABLES}
    stage.reset_cursors()
    load_ids = [
        run_load(source, stage, INCREMENTAL, tables=TABLES).load_id for _ in range(2)
    ]
    appended = {}
    for table in CURSOR_TABLES:
        join_keys = [*table.key, "modified"]
        existing_df = (
            before_reset[table].select(*join_keys, lit(True).alias("known")).distinct()
        )
        appended[table] = stage.rows_of(table, *load_ids).join(
            existing_df, join_keys, "left"
        )
    return union_star_tables(
        appended, run_number(load_ids), col("known").isNotNull().alias("staged_before")
    )


def incremental_with_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Append using a cursor that falls back to `created`, so never-updated rows are also loaded."""
    cursor = Cursor("coalesce(modified, created)")
    tables = [replace(table, cursor=cursor) for table in CURSOR_TABLES]
    export = Export(spark, folder)
    stage = export.stage_copy(tables)
    report = run_load(export.source(tables), stage, INCREMENTAL, tables=tables)
    appended = {table: stage.rows_of(table, report.load_id) for table in tables}
    return union_star_tables(appended, cursor.value.alias("cursor_at"))


def incremental_with_lookback(
    spark: SparkSession, folder: str, lookback: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Append facts using a lookback window; `is_late` flags late commits below the watermark."""
    fact_spec = replace(FACTS, cursor=Cursor("modified", lookback))
    export = Export(spark, folder)
    stage = export.stage_copy([fact_spec])
    position = stage.position(fact_spec)
    with stage.begin(INCREMENTAL) as load:
        load.append(fact_spec, position.pending(export.read(fact_spec.name)))
    is_late = (fact_spec.cursor.value < position.mark_literal).eqNullSafe(True)
    return stage.rows_of(fact_spec, load.id).select(
        *fact_spec.columns, is_late.alias("is_late")
    )


def catch_up_in_batches(
    spark: SparkSession, folder: str, max_batches: int = 10
) -> DataFrame:
    """Backfill facts with a cursor value in at most `max_batches` loads and summarize each load."""
    facts_df = Export(spark, folder).read(FACTS.name)
    stage = create_empty_stage(spark)
    stage.declare(FACTS)
    pending_count = stage.position(FACTS).pending(facts_df).count()
    batch_size = max(math.ceil(pending_count / max_batches), 1)
    progress = []
    for batch_no, load in enumerate(catch_up(facts_df, stage, FACTS, batch_size), 1):
        pending_count -= load.row_counts[FACTS.name]
        progress.append((load.id, batch_no, pending_count))
    progress_df = create_local_df(
        spark, progress, "load_id string, round_no int, rows_left bigint"
    )
    return (
        stage.committed(FACTS)
        .groupBy(LOAD_ID)
        .agg(
            count("*").alias("row_count"),
            F.min("modified").alias("first_modified"),
            F.max("modified").alias("last_modified"),
        )
        .join(progress_df, LOAD_ID)
        .select("round_no", "row_count", "first_modified", "last_modified", "rows_left")
    )


def _load_snapshots_into_stage(
    spark: SparkSession, folder: str, strategy: str
) -> tuple[Stage, dict]:
    export = Export(spark, folder)
    stage = create_empty_stage(spark)
    for table in TABLES:
        stage.declare(table, with_history=strategy == "merge" and not table.cursor)
    return stage, load_snapshots(
        {table: export.snapshots(table) for table in TABLES}, stage, strategy
    )


def append_load_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run an append load per source snapshot; return all versions, flagging the current ones."""
    stage, runs = _load_snapshots_into_stage(spark, folder, "append")
    versions = {}
    for table in TABLES:
        current_df = stage.store.read(current_view_name(table))
        current_df = current_df.select(*table.key, col(LOAD_ID).alias("shown_load"))
        versions[table] = stage.rows(table).join(current_df, list(table.key))
    is_current = col(LOAD_ID) == col("shown_load")
    return union_star_tables(versions, run_number(runs), is_current.alias("is_actual"))


def merge_load_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run a merge load per source snapshot; return the final staged rows with their run numbers."""
    stage, runs = _load_snapshots_into_stage(spark, folder, "merge")
    merged = {table: stage.rows(table) for table in TABLES}
    return union_star_tables(merged, VALID_FROM, VALID_TO, run_number(runs))
