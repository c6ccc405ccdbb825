"""Recovery drills that fail, interrupt or roll back loads on a copy of the stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from stagewright.files import materialize
from stagewright.jobs.export import Export, loaded_by, union_star_tables
from stagewright.operators.actuals import get_current_rows
from stagewright.operators.joins import prefilter_if_small_batch
from stagewright.operators.schema import union_with_label
from stagewright.plans.cycle import check_equal
from stagewright.plans.loading import LoadReport, append_table_by_table, run_load
from stagewright.plans.stage import Load, Stage
from stagewright.session import run_in_parallel
from stagewright.spec import INCREMENTAL, LOAD_ID, TableSpec
from stagewright.star import DICT2, FACTS, TABLES


def table_by_table_append_load(
    spark: SparkSession, folder: str, failing_table: TableSpec = DICT2
) -> DataFrame:
    """Append each table as a separate load, injecting a failure after `failing_table` is written.

    For each table, reports the committed row counts before and after, and the number of keys whose
    current row comes from the new load.
    """

    def inject_failure(table: TableSpec, _load: Load) -> None:
        if table == failing_table:
            raise RuntimeError("failed on purpose, as a drill")

    export = Export(spark, folder)
    stage = export.stage_copy()
    committed_before = {table: stage.committed(table) for table in TABLES}
    reports = append_table_by_table(export.source(), stage, TABLES, inject_failure)
    summary_dfs = {}
    for table in TABLES:
        report = reports[table.name]
        metric_dfs = {
            "rows_before": committed_before[table],
            "rows_after": stage.committed(table),
            "keys_refreshed": stage.actual(table).filter(
                col(LOAD_ID) == report.load_id
            ),
        }
        summary_dfs[table.name] = union_with_label(metric_dfs, "counted").agg(
            lit(report.error is None).alias("succeeded"),
            *(
                count_if(col("counted") == metric).alias(metric)
                for metric in metric_dfs
            ),
        )
    return union_with_label(summary_dfs)


def _restart_load(
    export: Export, interrupted_stage: Stage, strategy: str
) -> LoadReport:
    """Simulate a process restart by reopening the stage from storage and loading the facts."""
    stage = Stage(interrupted_stage.store.reopened(), interrupted_stage.prefix)
    return run_load(export.source([FACTS]), stage, INCREMENTAL, strategy, tables=TABLES)


def restart_append_load(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt an append between its data write and ledger commit, restart it, then rerun it.

    Returns the committed facts, with the number of stored `copies` of each version.
    """
    export = Export(spark, folder)
    stage = export.stage_copy([FACTS])
    interrupted_load = stage.begin(INCREMENTAL)
    row_count = interrupted_load.append(
        FACTS, interrupted_load.pending(FACTS, export.read(FACTS.name))
    )
    restart = _restart_load(export, stage, "append")
    rerun = _restart_load(export, stage, "append")
    check_equal("Rows taken by the restart", row_count, restart.row_counts[FACTS.name])
    check_equal("Rows taken by a further run", 0, rerun.row_counts[FACTS.name])
    load_label = loaded_by(interrupted_load.id, restart.load_id, rerun.load_id)
    return (
        stage.committed(FACTS)
        .groupBy(*FACTS.columns, load_label)
        .agg(count("*").alias("copies"))
    )


def restart_merge_load(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt an upsert before it is published, verify no changes are visible, and restart it.

    Returns the distinct committed rows of the fact table after the restart.
    """
    export = Export(spark, folder)
    stage = export.stage_copy([FACTS])

    def get_visible_state() -> tuple:
        return sorted(stage.rows(FACTS).inputFiles()), stage.position(FACTS).mark

    state_before = get_visible_state()
    interrupted_load = stage.begin(INCREMENTAL)
    interrupted_load.upsert(
        FACTS, interrupted_load.pending(FACTS, export.read(FACTS.name))
    )
    check_equal("Files and cursor after the stop", state_before, get_visible_state())
    restart = _restart_load(export, stage, "merge")
    return (
        stage.committed(FACTS)
        .select(*FACTS.columns, loaded_by(restart.load_id))
        .distinct()
    )


def rollback_recent_loads(
    spark: SparkSession, folder: str, load_count: int = 2
) -> DataFrame:
    """Roll back the latest loads in the ledger and return the current rows for the affected keys.

    Views and cursors are both derived from the ledger, so they revert without rewriting stage rows.
    """
    export = Export(spark, folder)
    stage = export.stage_copy()
    rolled_back_ids = stage.ledger.withdraw_newest(load_count)

    def get_restored_rows(table: TableSpec) -> DataFrame:
        affected_df = get_current_rows(
            stage.rows_of(table, *rolled_back_ids), export.loads, table.key
        )
        affected_df = materialize(
            affected_df.select(*table.key, col(LOAD_ID).alias("withdrawn_load_id"))
        )
        versions_df = prefilter_if_small_batch(
            stage.rows(table), affected_df, table.key
        )
        current_df = get_current_rows(versions_df, stage.ledger.completed(), table.key)
        return affected_df.join(current_df, list(table.key), "left")

    restored_dfs = dict(zip(TABLES, run_in_parallel(spark, get_restored_rows, TABLES)))
    return union_star_tables(
        restored_dfs, "withdrawn_load_id", col(LOAD_ID).alias("restored_load_id")
    )
