"""Build version histories and change feeds from appended versions and full snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stagewright.jobs.export import Export
from stagewright.operators import history
from stagewright.plans.history import merge_snapshots
from stagewright.plans.maintenance import convert_to_scd2
from stagewright.plans.views import publish_open_view
from stagewright.spec import LOAD_ID, VALID_FROM, VALID_TO
from stagewright.star import DICT2, FACTS
from stagewright.stores.dataset import Dataset


def fact_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return numbered versions of each staged fact with validity ranges, skipping unchanged ones."""
    export = Export(spark, folder)
    return history.build_version_history(export.staged(FACTS), export.loads, FACTS.key)


def column_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count inserts, per-column changes, timestamp-only updates and unchanged facts per load."""
    export = Export(spark, folder)
    count_aliases = {
        "dict1_id": "dict1_changed",
        "dict2_id": "dict2_changed",
        "comments": "comments_changed",
    }
    staged_df = export.staged(FACTS)
    return history.count_changes_per_load(
        staged_df, export.loads, FACTS.key, count_aliases, "modified"
    )


def scd2_fact_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Store SCD Type 2 history from fact snapshots, which capture changes a cursor misses."""
    store = Dataset.scratch(spark, "history")
    merge_snapshots(
        store, FACTS.name, Export(spark, folder).snapshots(FACTS), FACTS.key
    )
    return store.read(FACTS.name)


def scd2_adopt_appended(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the appended snapshots of `DICT2`, which has no cursor, to SCD Type 2 history."""
    stage = Export(spark, folder).stage_copy([DICT2])
    convert_to_scd2(stage, DICT2)
    publish_open_view(stage, DICT2)
    return stage.rows(DICT2).select(
        "dict_id",
        "version_no",
        "dict_value",
        LOAD_ID,
        VALID_FROM,
        VALID_TO,
        "closed_by",
    )


def snapshot_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive fact snapshots."""
    snapshots = history.SnapshotSeries.of(Export(spark, folder).snapshots(FACTS))
    return history.build_change_feed(snapshots, FACTS.key, "modified")


def lookback_coverage(
    spark: SparkSession, folder: str, hours: Sequence[int] = (0, 1, 6, 24, 72, 168)
) -> DataFrame:
    """Compare lookback windows by how many updates between fact snapshots each would capture."""
    snapshots = history.SnapshotSeries.of(Export(spark, folder).snapshots(FACTS))
    return history.compute_lookback_coverage(snapshots, FACTS.key, "modified", hours)
