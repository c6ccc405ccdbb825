"""Jobs for each write policy, including loads of keyless and bucketed tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stagewright.functions.literals import create_local_df
from stagewright.jobs.export import Export, create_empty_stage, loaded_by, run_number
from stagewright.operators.schema import union_with_label
from stagewright.plans.cycle import load_snapshots
from stagewright.plans.loading import append_table_by_table, load_resources, run_load
from stagewright.sources.folder import FolderSource
from stagewright.sources.resources import table_resource
from stagewright.spec import (
    INCREMENTAL,
    INITIAL,
    LOAD_ID,
    SNAPSHOT_AT,
    Cursor,
    TableSpec,
)
from stagewright.star import DICT1, DICT2, FACTS, TABLES

EVENTS = TableSpec("events", cursor=Cursor("ts"))


def load_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the full event log twice; with no cursor filter, each run adds a complete copy."""
    stage = create_empty_stage(spark)
    resources = [table_resource(FolderSource(spark, folder), EVENTS)]
    load_ids = [load_resources(stage, resources).load_id for _ in range(2)]
    return stage.rows(EVENTS).select("*", run_number(load_ids)).drop(LOAD_ID)


def load_incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append events by timestamp cursor twice; the second run adds no rows, even without a key."""
    stage = create_empty_stage(spark)
    resources = [table_resource(FolderSource(spark, folder), EVENTS)]
    load_ids = [load_resources(stage, resources, INCREMENTAL).load_id for _ in range(2)]
    return stage.rows(EVENTS).select("*", run_number(load_ids)).drop(LOAD_ID)


def load_snapshot_append(spark: SparkSession, folder: str) -> DataFrame:
    """Load `DICT2` incrementally and return the row count of each staged snapshot.

    The table has no cursor, so the load appends a full snapshot.
    """
    export = Export(spark, folder)
    stage = export.stage_copy([DICT2])
    report = load_resources(
        stage, [table_resource(export.source(), DICT2)], INCREMENTAL
    )
    grouped_by_load = stage.committed(DICT2).groupBy(loaded_by(report.load_id))
    return grouped_by_load.agg(count("*").alias("row_count"))


def load_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite all staged fact versions with the source rows and return the table."""
    export = Export(spark, folder)
    stage = export.stage_copy([FACTS])
    report = load_resources(stage, [table_resource(export.source(), FACTS, "replace")])
    return stage.rows(FACTS).select(*FACTS.columns, loaded_by(report.load_id))


def load_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Fully refresh the fact table and return each table's row count and watermark.

    The fact table's watermark is reset; the other tables are unchanged.
    """
    export = Export(spark, folder)
    stage = export.stage_copy()
    run_load(export.source(), stage, tables=TABLES, include=[FACTS.name])
    summaries = {
        table.name: stage.committed(table).agg(
            count("*").alias("row_count"),
            stage.position(table).mark_literal.alias("mark"),
        )
        for table in TABLES
    }
    return union_with_label(summaries).withColumn(
        "mark", col("mark").cast("timestamp_ntz")
    )


def merge_upsert(
    spark: SparkSession, folder: str, num_buckets: int | None = None
) -> DataFrame:
    """Load a bucketed fact table, then upsert the latest snapshot's rows with a cursor value."""
    export = Export(spark, folder)
    stage = create_empty_stage(spark)
    stage.declare(FACTS, buckets=num_buckets or spark.sparkContext.defaultParallelism)
    initial_report = run_load(
        export.source(), stage, tables=TABLES, include=[FACTS.name]
    )
    snapshots_df = export.snapshots(FACTS)
    latest_snapshot_at = snapshots_df.agg(F.max(SNAPSHOT_AT)).scalar()
    latest_df = snapshots_df.filter(col(SNAPSHOT_AT) == latest_snapshot_at).drop(
        SNAPSHOT_AT
    )
    with stage.begin(INCREMENTAL) as load:
        load.upsert(FACTS, load.pending(FACTS, latest_df))
    return stage.rows(FACTS).select(
        *FACTS.columns, run_number([initial_report.load_id, load.id])
    )


def merge_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build SCD Type 2 history for `DICT1` with one load per snapshot, ignoring its cursor."""
    table = replace(DICT1, cursor=None)
    stage = create_empty_stage(spark)
    stage.declare(table, with_history=True)
    load_snapshots({table: Export(spark, folder).snapshots(table)}, stage, "merge")
    return stage.rows(table).drop(LOAD_ID)


def load_multi_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace one dimension, append the other and merge the facts in a single load."""
    export = Export(spark, folder)
    stage = export.stage_copy()
    policies = {DICT1: "replace", DICT2: "append", FACTS: "merge"}
    resources = [
        table_resource(export.source(), *table_policy)
        for table_policy in policies.items()
    ]
    rows_written = load_resources(stage, resources, INCREMENTAL).row_counts
    summaries = {
        table.name: stage.committed(table).agg(
            lit(policy).alias("policy"),
            lit(rows_written[table.name]).cast("bigint").alias("rows_written"),
            count("*").alias("rows_after"),
        )
        for table, policy in policies.items()
    }
    return union_with_label(summaries)


def load_isolated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Append each table independently, continuing when one is missing from the source."""
    tables = [DICT1, TableSpec("dict3_data"), DICT2, FACTS]
    reports = append_table_by_table(
        Export(spark, folder).source_copy(), create_empty_stage(spark), tables
    )
    results = [
        (name, report.error is None, report.row_counts.get(name, 0))
        for name, report in reports.items()
    ]
    return create_local_df(
        spark, results, "table_name string, succeeded boolean, rows_written bigint"
    )


def load_into_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Load into declared tables in a new dataset and show that table comments are preserved."""
    stage = create_empty_stage(spark, "declared")
    for table in TABLES:
        stage.declare(table)
    run_load(Export(spark, folder).source(), stage, tables=TABLES)
    summaries = {
        name: df.agg(
            lit(spark.catalog.getTable(stage.store.qualified(name)).description).alias(
                "comment"
            ),
            count("*").alias("row_count"),
        )
        for name, df in stage.store.scan([table.name for table in TABLES]).items()
    }
    return union_with_label(summaries)


def load_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Load the facts in full, then incrementally; return each staged row with its load mode."""
    source = Export(spark, folder).source()
    stage = create_empty_stage(spark)
    for mode in (INITIAL, INCREMENTAL):
        run_load(source, stage, mode, tables=TABLES, include=[FACTS.name])
    lineage_df = stage.ledger.annotate(stage.rows(FACTS), "load_mode")
    return lineage_df.select(*FACTS.columns, "load_mode")


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Run an initial load followed by an incremental load and return their ledger entries."""
    source = Export(spark, folder).source()
    stage = create_empty_stage(spark)
    load_ids = [
        run_load(source, stage, mode, tables=TABLES).load_id
        for mode in (INITIAL, INCREMENTAL)
    ]
    return stage.ledger.read().select(
        run_number(load_ids), "load_mode", "status", "row_count"
    )
