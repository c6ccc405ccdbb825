"""Stage maintenance jobs: repair, backfill, compaction and cleanup."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from stagewright.functions.literals import create_local_df, timestamp_ntz_literal
from stagewright.jobs.export import Export, loaded_by, union_star_tables
from stagewright.operators.merge import LAST_CHANGE
from stagewright.operators.schema import union_with_label
from stagewright.plans import maintenance
from stagewright.plans.inventory import count_relation_rows
from stagewright.plans.views import publish_actual_views, publish_live_view
from stagewright.session import run_in_parallel
from stagewright.spec import FULL, LOAD_ID, quarantine_name
from stagewright.star import CURSOR_TABLES, FACTS, TABLES
from stagewright.stores.dataset import Dataset


def full_sync_with_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the current facts with the source using soft deletes and return each row's outcome."""
    export = Export(spark, folder)
    stage = export.stage_copy([FACTS])
    with stage.begin(FULL) as load:
        load.synchronize(FACTS, export.read(FACTS.name))
    publish_live_view(stage, FACTS)
    outcome = when(col(LOAD_ID) == load.id, col(LAST_CHANGE)).otherwise("kept")
    return stage.rows(FACTS).select(
        *FACTS.columns, outcome.alias("outcome"), loaded_by(load.id)
    )


def repair_missed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Append and return inserts and updates the cursors missed, without rewriting existing rows."""
    export = Export(spark, folder)
    stage = export.stage_copy(CURSOR_TABLES)
    with stage.begin(FULL) as load:
        run_in_parallel(
            spark,
            lambda table: load.repair(table, export.read(table.name)),
            CURSOR_TABLES,
        )
    return union_star_tables(
        {table: stage.rows_of(table, load.id) for table in CURSOR_TABLES}
    )


def replace_created_range(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2024, 2, 1),
    end: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Backfill the current facts created in `[start, end)` from the source; return all facts."""
    export = Export(spark, folder)
    stage = export.stage_copy([FACTS])
    in_range = (col("created") >= timestamp_ntz_literal(start)) & (
        col("created") < timestamp_ntz_literal(end)
    )
    with stage.begin(FULL, collapse=True) as load:
        load.replace_where(FACTS, export.read(FACTS.name), in_range)
    return stage.rows(FACTS).select(*FACTS.columns, loaded_by(load.id))


def compact_stage_history(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2024, 2, 15)
) -> DataFrame:
    """Drop fact versions already superseded at the cutoff and return the remaining versions."""
    stage = Export(spark, folder).stage_copy([FACTS])
    maintenance.compact_history(stage, FACTS, cutoff)
    return stage.rows(FACTS)


def purge_unfinished_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows from failed or interrupted loads and report row counts per table and load."""
    export = Export(spark, folder)
    stage = export.stage_copy()
    run_in_parallel(
        spark,
        lambda table: maintenance.quarantine_unfinished_loads(stage, table),
        TABLES,
    )
    summaries = {}
    for table in TABLES:
        name = stage.stored_name(table)
        dfs_by_label = {
            "rows_before": export.staged(table),
            "rows_kept": stage.rows(table),
            "rows_quarantined": stage.store.read(quarantine_name(name)),
        }
        counts = [
            count_if(col("place") == label).alias(label) for label in dfs_by_label
        ]
        summaries[name] = (
            union_with_label(dfs_by_label, "place").groupBy(LOAD_ID).agg(*counts)
        )
    return union_with_label(summaries)


def _clear_and_report(dataset: Dataset) -> DataFrame:
    row_counts = count_relation_rows(dataset).collect()
    before_clear = [
        (name, count, dataset.read(name).dtypes) for name, _, count in row_counts
    ]
    dataset.clear()
    schema_checks = [
        (name, count, dataset.read(name).dtypes == dtypes)
        for name, count, dtypes in before_clear
    ]
    schema = "relation_name string, rows_before bigint, schema_kept boolean"
    return (
        count_relation_rows(dataset)
        .withColumnRenamed("row_count", "rows_after")
        .join(create_local_df(dataset.spark, schema_checks, schema), "relation_name")
        .select("relation_name", "is_view", "rows_before", "rows_after", "schema_kept")
    )


def clear_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate all staging tables and the ledger; count table and view rows before and after."""
    stage = Export(spark, folder).stage_copy()
    publish_actual_views(stage, TABLES)
    return _clear_and_report(stage.store)


def clear_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate all source tables and report their row counts before and after."""
    return _clear_and_report(Export(spark, folder).source_copy())
