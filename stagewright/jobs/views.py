"""Jobs that query the current rows of the staging tables and join facts to their parent tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from stagewright.jobs.export import Export, union_star_tables
from stagewright.operators import parents
from stagewright.operators.actuals import (
    get_current_rows,
    get_current_rows_with_load_count,
    completed_loads,
)
from stagewright.plans.views import current_view_name, publish_actual_views
from stagewright.spec import LOADED_AT, LOAD_ID, TableSpec
from stagewright.star import FACTS, TABLES
from stagewright.stores.dataset import Dataset


def _parent_value_columns() -> dict[str, Column]:
    dict_value = col("dict_value")
    return {
        "dict1_id": dict_value.alias("dict1_value"),
        "dict2_id": dict_value.alias("dict2_value"),
    }


def actual_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact's current version, its load time and the number of loads with that fact."""
    export = Export(spark, folder)
    return get_current_rows_with_load_count(
        export.staged(FACTS), export.loads, FACTS.key
    )


def create_actual_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three current-state views and return the union of their rows."""
    stage = Export(spark, folder).stage_copy()
    publish_actual_views(stage, TABLES)
    views = [TableSpec(current_view_name(table), table.key) for table in TABLES]
    union_df = union_star_tables(
        {view: stage.store.read(view.name) for view in views}, LOAD_ID
    )
    return union_df.withColumnRenamed("table_name", "view_name")


def actual_as_of(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2024, 2, 15)
) -> DataFrame:
    """Return a snapshot of the three current-state views at `as_of`, unaffected by later loads."""
    export = Export(spark, folder)
    loads = completed_loads(export.ledger, until=as_of)
    snapshots = {
        table: get_current_rows(export.staged(table), loads, table.key)
        for table in TABLES
    }
    return union_star_tables(snapshots, LOAD_ID, LOADED_AT)


def actual_star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Write a denormalised mart table of current facts joined to both parents' current values."""
    export = Export(spark, folder)
    marts = Dataset.scratch(spark, "marts")
    wide_df = parents.star_join(
        export.staged_star(), export.loads, FACTS, _parent_value_columns()
    )
    marts.replace("wide_facts", wide_df)
    return marts.read("wide_facts")


def actual_parent_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise current facts per dictionary entry to identify hot, unused and missing keys."""
    export = Export(spark, folder)
    changed_at = coalesce("modified", "created")
    return parents.summarize_parent_usage(
        export.staged_star(), export.loads, FACTS, "dict_value", changed_at
    )


def point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each staged fact version to its parents' values as of that version's load time."""
    export = Export(spark, folder)
    joined_df = parents.point_in_time_join(
        export.staged_star(), export.loads, FACTS, _parent_value_columns()
    )
    return joined_df.select(
        "id", LOAD_ID, LOADED_AT, "dict1_id", "dict1_value", "dict2_id", "dict2_value"
    )
