"""Operational reports on the source and stage: row counts, data profiles and trends."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stagewright.jobs.export import STAGE_PREFIX, Export
from stagewright.operators import monitoring
from stagewright.operators.profile import find_frequent_values, profile_columns
from stagewright.operators.schema import union_by_name, union_with_label
from stagewright.plans.inventory import count_relation_rows, count_rows_with_cursor
from stagewright.plans.views import publish_actual_views
from stagewright.spec import TableSpec
from stagewright.star import CURSOR_TABLES, DICT1, DICT2, FACTS, TABLES


def _get_staged_tables(
    export: Export, tables: Sequence[TableSpec] = TABLES
) -> monitoring.StagedTables:
    """Return the staged DataFrames, keyed by specs that use the physical table names."""
    return {replace(t, name=STAGE_PREFIX + t.name): export.staged(t) for t in tables}


def count_tables(
    spark: SparkSession,
    folder: str,
    include: Collection[str] = (),
    include_views: bool = True,
) -> DataFrame:
    """Count the rows in each table and view in the source and stage."""
    export = Export(spark, folder)
    stage = export.stage_copy()
    publish_actual_views(stage, TABLES)
    datasets = {"source": export.source_copy(), "stage": stage.store}
    counts = {
        name: count_relation_rows(d, include, include_views)
        for name, d in datasets.items()
    }
    counts_df = union_with_label(counts, "dataset")
    return counts_df.select("relation_name", "dataset", "is_view", "row_count")


def count_modified(
    spark: SparkSession, folder: str, include: Collection[str] = ()
) -> DataFrame:
    """Count rows updated at least once in each source and staging table with a `modified` column."""
    export = Export(spark, folder)
    stage = export.copy("stage", [STAGE_PREFIX + table.name for table in TABLES])
    return union_by_name(
        count_rows_with_cursor(dataset, include)
        for dataset in (export.source_copy(), stage)
    )


def profile_source_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every source column to assess its suitability as a key or cursor."""
    tables = Export(spark, folder).source().scan()
    return union_with_label({name: profile_columns(df) for name, df in tables.items()})


def load_ledger_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each load's status and rows written per table, including loads not in the ledger."""
    export = Export(spark, folder)
    staged_tables = {table: export.staged(table) for table in TABLES}
    count_aliases = {DICT1: "dict1_rows", DICT2: "dict2_rows", FACTS: "fact_rows"}
    report_df = monitoring.build_ledger_report(
        staged_tables, export.ledger, count_aliases, watched=FACTS
    )
    return report_df.withColumnRenamed("max_cursor", "max_modified")


def approx_view_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of keys loaded and the size of the current view per table and day."""
    export = Export(spark, folder)
    return monitoring.estimate_view_growth(_get_staged_tables(export), export.loads)


def approx_load_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p90 and p99 incremental load lag in seconds per table and day."""
    export = Export(spark, folder)
    staged_tables = _get_staged_tables(export, CURSOR_TABLES)
    return monitoring.compute_lag_quantiles(
        staged_tables, export.incremental_loads, (50, 90, 99)
    )


def approx_hot_parents(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """Find the most frequent foreign key values in the staged facts to anticipate join skew."""
    fk_columns = [fk.column for fk in FACTS.foreign_keys]
    hot_keys_df = find_frequent_values(
        Export(spark, folder).staged(FACTS), fk_columns, top_n
    )
    return hot_keys_df.withColumnsRenamed(
        {"column_name": "parent_column", "value": "parent_id"}
    )


def load_volume_anomalies(
    spark: SparkSession, folder: str, tolerance: float = 5
) -> DataFrame:
    """Count keys per incremental load and table, flagging outliers for each table."""
    export = Export(spark, folder)
    return monitoring.detect_volume_anomalies(
        _get_staged_tables(export), export.incremental_loads, tolerance
    )


def stage_growth_forecast(
    spark: SparkSession, folder: str, horizon_days: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Forecast each staging table's size from its historical growth, to help plan compactions."""
    export = Export(spark, folder)
    return monitoring.forecast_growth(
        _get_staged_tables(export), export.loads, horizon_days
    )
