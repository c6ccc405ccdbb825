"""Replay exported tables through the streaming sinks in batches, restarting after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagewright.jobs.export import REQUESTS, Export, create_empty_stage
from stagewright.operators.constraints import REQUEST_ID
from stagewright.spec import TableSpec
from stagewright.star import DICT1, DICT2, FACTS
from stagewright.stores.dataset import Dataset
from stagewright.streaming import monitors, sinks
from stagewright.streaming.inbox import (
    split_into_random_deliveries,
    split_into_snapshot_deliveries,
    replay,
)


def _request_deliveries(export: Export) -> list[DataFrame]:
    return split_into_random_deliveries(export.read(REQUESTS))


def stream_append_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append write requests to a staging table exactly once and return the committed rows."""
    stage = create_empty_stage(spark)
    target_table = TableSpec(REQUESTS, key=(REQUEST_ID,))
    deliveries = _request_deliveries(Export(spark, folder))
    replay(
        deliveries,
        lambda stream: sinks.append_exactly_once(stream, stage, target_table),
    )
    return stage.committed(target_table)


def stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply streaming update requests and return each fact with the ID of the applied request."""
    export = Export(spark, folder)
    target_table = sinks.build_update_target(export.source_copy([FACTS]), FACTS)
    replay(
        _request_deliveries(export),
        lambda stream: sinks.apply_updates(stream, target_table),
    )
    return target_table.read().select(*FACTS.columns, REQUEST_ID)


def stream_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain SCD Type 2 history for `DICT2`, which has no cursor, from a stream of snapshots."""
    store = Dataset.scratch(spark, "history")
    deliveries = split_into_snapshot_deliveries(Export(spark, folder).snapshots(DICT2))
    replay(deliveries, lambda stream: sinks.keep_history(stream, store, DICT2))
    return store.read(DICT2.name)


def stream_actual_view(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the current facts as staged rows arrive, for use in place of the view."""
    export = Export(spark, folder)
    target_table = sinks.build_current_table(
        Dataset.scratch(spark, "marts"), FACTS, export.ledger
    )
    deliveries = split_into_random_deliveries(export.staged(FACTS))
    replay(deliveries, lambda stream: sinks.upsert_stream(stream, target_table))
    return target_table.read()


def stream_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Track the volume and lateness of write requests per hour of transaction time."""
    stage = create_empty_stage(spark, "monitor")
    deliveries = _request_deliveries(Export(spark, folder))
    replay(deliveries, lambda stream: monitors.count_requests(stream, stage))
    return monitors.read_hourly_counts(stage)


def stream_parent_check(spark: SparkSession, folder: str) -> DataFrame:
    """Track foreign key values in write requests that are missing from the dimension tables."""
    export = Export(spark, folder)
    stage = create_empty_stage(spark, "monitor")
    source = export.source_copy([DICT1, DICT2])
    deliveries = _request_deliveries(export)
    replay(
        deliveries,
        lambda stream: monitors.monitor_foreign_keys(stream, FACTS, source, stage),
    )
    return monitors.read_missing_parents(stage)
