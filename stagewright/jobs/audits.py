"""Audit jobs that reconcile the stage with the source and validate the source's constraints."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from stagewright.jobs.export import REQUESTS, STAGE_PREFIX, Export
from stagewright.operators import constraints, parents, reconcile
from stagewright.operators.actuals import get_current_rows, find_stale_rows
from stagewright.operators.schema import union_by_name, union_with_label
from stagewright.session import run_in_parallel
from stagewright.spec import LOAD_ID, TableSpec
from stagewright.star import CURSOR_TABLES, FACTS, TABLES


def _audit_tables(
    spark: SparkSession,
    tables: Sequence[TableSpec],
    audit_fn: Callable[[TableSpec], DataFrame],
) -> DataFrame:
    audit_dfs = run_in_parallel(spark, audit_fn, tables)
    return union_with_label(
        {t.name: df.withColumnRenamed(*t.key, "id") for t, df in zip(tables, audit_dfs)}
    )


def _read_source_and_actual(
    export: Export, table: TableSpec
) -> tuple[DataFrame, DataFrame]:
    return export.read(table.name), get_current_rows(
        export.staged(table), export.loads, table.key
    )


def cursor_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Report each cursor's high-water mark and its pending and unreachable source row counts."""
    export = Export(spark, folder)

    def get_backlog(table: TableSpec) -> DataFrame:
        return (
            export.position(table).backlog(export.read(table.name)).drop("pending_late")
        )

    return _audit_tables(spark, CURSOR_TABLES, get_backlog)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and current-state row counts per table, and count superseded versions."""
    export = Export(spark, folder)

    def compare(table: TableSpec) -> DataFrame:
        input_dfs = export.read(table.name), export.staged(table)
        return reconcile.compare_counts(*input_dfs, export.loads, table.key)

    return _audit_tables(spark, TABLES, compare)


def reconcile_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return every key whose row differs between a source table and its current-state view."""
    export = Export(spark, folder)

    def compare(table: TableSpec) -> DataFrame:
        return reconcile.compare_rows(
            *_read_source_and_actual(export, table), table.key
        )

    return _audit_tables(spark, TABLES, compare)


def reconcile_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compare source and staged facts by creation date to find the ranges to backfill."""
    source_df, current_df = _read_source_and_actual(Export(spark, folder), FACTS)
    daily_df = reconcile.compare_by_day(source_df, current_df, FACTS.key, "created")
    return daily_df.withColumnRenamed("day", "created_day")


def sampled_reconciliation(
    spark: SparkSession, folder: str, sample_size: int = 10_000, seed: int = 0
) -> DataFrame:
    """Sample each source table to estimate the fraction missing or mismatched in the stage."""
    export = Export(spark, folder)

    def compare(table: TableSpec) -> DataFrame:
        input_dfs = export.read(table.name), export.staged(table)
        table_seed = f"{seed}:{table.name}"
        return reconcile.compare_sample(
            *input_dfs, export.loads, table.key, sample_size, table_seed
        )

    return _audit_tables(spark, TABLES, compare)


def missed_changes_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the keys that will remain out of sync after the next incremental load, and why."""
    export = Export(spark, folder)

    def audit_table(table: TableSpec) -> DataFrame:
        return reconcile.find_missed_changes(
            *_read_source_and_actual(export, table), export.position(table)
        )

    column_mapping = {
        "source_cursor": "source_modified",
        "stage_cursor": "stage_modified",
    }
    return _audit_tables(spark, CURSOR_TABLES, audit_table).withColumnsRenamed(
        column_mapping
    )


def stale_actual_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find facts whose current row is not the latest version.

    This can happen after a slow full load or a late commit.
    """
    export = Export(spark, folder)
    return find_stale_rows(
        export.staged(FACTS), export.loads, FACTS.key, FACTS.cursor.value
    ).select(
        "id",
        col("actual.load_id").alias("actual_load_id"),
        col("actual.cursor").alias("actual_modified"),
        col("newest.load_id").alias("newest_load_id"),
        col("newest.cursor").alias("newest_modified"),
    )


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find null or duplicate primary keys within each load and among the update requests."""
    export = Export(spark, folder)
    updates_df = export.read(REQUESTS).filter(col(constraints.OPERATION) == "update")
    batches = {
        STAGE_PREFIX + table.name: (export.staged(table), *table.key)
        for table in TABLES
    }
    batches[REQUESTS] = (updates_df.withColumn(LOAD_ID, lit("updates")), *FACTS.key)

    def find_key_violations(table_name: str) -> DataFrame:
        df, key = batches[table_name]
        return constraints.summarize_key_violations(df, [LOAD_ID, key]).select(
            lit(table_name).alias("table_name"),
            col(LOAD_ID).alias("batch_name"),
            coalesce(col(key).cast("string"), lit("null")).alias("key_value"),
            "row_count",
            "variant_count",
        )

    return union_by_name(run_in_parallel(spark, find_key_violations, batches))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in the required columns of insert and update requests."""
    return constraints.count_required_nulls(Export(spark, folder).read(REQUESTS), FACTS)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report current facts whose parent was never staged, and whether it is still in the source."""
    export = Export(spark, folder)
    source_parent_dfs = {
        fk.parent.name: export.read(fk.parent.name) for fk in FACTS.foreign_keys
    }
    return parents.broken_links(
        export.staged_star(), export.loads, FACTS, source_parent_dfs
    )


def late_parent_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find dimension rows that were staged after the facts referencing them, or never staged."""
    export = Export(spark, folder)
    return parents.find_late_arriving_parents(export.staged_star(), export.loads, FACTS)
