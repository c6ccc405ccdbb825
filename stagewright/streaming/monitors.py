"""Incremental reports on a stream of write requests. Redelivered requests are counted once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from stagewright.files import CheckpointStore
from stagewright.functions.literals import column
from stagewright.functions.times import start_of_hour, whole_seconds_between
from stagewright.operators.constraints import (
    CHANGED_AT,
    OPERATION,
    RECEIVED_AT,
    REQUEST_ID,
    select_parent_keys,
)
from stagewright.operators.joins import lookup
from stagewright.operators.parents import PARENT_COLUMNS
from stagewright.operators.schema import union_with_label
from stagewright.plans.stage import Stage
from stagewright.sources.base import Source
from stagewright.spec import STREAM, TableSpec
from stagewright.streaming.sinks import insert_new_rows, load_new_rows, each_batch

COUNTED_REQUESTS = TableSpec("counted_requests", key=(REQUEST_ID,))
HOURLY_SUBTOTALS = TableSpec("hourly_subtotals")
FOREIGN_KEY_VIOLATIONS = TableSpec("broken_links", key=(REQUEST_ID, "parent_column"))


def _compute_hourly_subtotals(
    requests_df: DataFrame, late_threshold: timedelta
) -> DataFrame:
    operation = col(OPERATION)
    changed_at = col(CHANGED_AT)
    received_at = col(RECEIVED_AT)
    op_class = when(operation.isin("insert", "update"), operation).otherwise("other")
    hour_start = start_of_hour(changed_at)
    return requests_df.groupBy(
        hour_start.alias("hour_start"), op_class.alias("op_class")
    ).agg(
        count("*").alias("request_count"),
        count_if(received_at - changed_at > lit(late_threshold)).alias("late_count"),
        F.max(whole_seconds_between(changed_at, received_at)).alias(
            "max_delay_seconds"
        ),
    )


def count_requests(
    requests_df: DataFrame, stage: Stage, late_threshold: timedelta = timedelta(hours=1)
) -> DataStreamWriter:
    """Write each batch's new requests and their hourly subtotals in a single load.

    Spark's built-in streaming deduplication would keep every ID in executor state indefinitely,
    since late requests must not be dropped by a watermark. It would also shuffle all duplicates of
    a request to one task.
    """

    def process_batch(batch: DataFrame) -> None:
        load = stage.begin(STREAM)
        inserted_count = insert_new_rows(load, COUNTED_REQUESTS, batch)
        inserted_df = stage.rows_of(COUNTED_REQUESTS, load.id)
        load.append(
            HOURLY_SUBTOTALS, _compute_hourly_subtotals(inserted_df, late_threshold)
        )
        if inserted_count:
            load.commit()

    return each_batch(
        requests_df.select(REQUEST_ID, OPERATION, CHANGED_AT, RECEIVED_AT),
        process_batch,
    )


def read_hourly_counts(stage: Stage) -> DataFrame:
    """Aggregate the `count_requests` subtotals into volume and lateness per event-time hour."""
    return (
        stage.committed(HOURLY_SUBTOTALS)
        .groupBy("hour_start", "op_class")
        .agg(
            F.sum("request_count").alias("request_count"),
            F.sum("late_count").alias("late_count"),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )
    )


def monitor_foreign_keys(
    requests_df: DataFrame, table: TableSpec, source: Source, stage: Stage
) -> DataStreamWriter:
    """Record requests that reference a parent missing from the source when their batch runs.

    Only violations are stored, so storage does not grow with the number of valid requests.
    """

    def process_batch(batch: DataFrame) -> None:
        source.refresh()
        violations = {}
        for fk in table.foreign_keys:
            references_df = batch.select(REQUEST_ID, RECEIVED_AT, fk.column).dropna(
                subset=fk.column
            )
            parent_keys_df = select_parent_keys(fk, source.read(fk.parent.name))
            violations[fk.column] = lookup(
                references_df, parent_keys_df, [fk.column], "left_anti"
            ).select(REQUEST_ID, column(fk.column).alias("parent_id"), RECEIVED_AT)
        with CheckpointStore() as checkpoint:
            load_new_rows(
                stage,
                FOREIGN_KEY_VIOLATIONS,
                checkpoint(union_with_label(violations, "parent_column")),
            )

    return each_batch(requests_df, process_batch)


def read_missing_parents(stage: Stage) -> DataFrame:
    """Aggregate the violations recorded by `monitor_foreign_keys` per missing parent."""
    return (
        stage.committed(FOREIGN_KEY_VIOLATIONS)
        .groupBy(*PARENT_COLUMNS)
        .agg(
            count("*").alias("request_count"),
            F.min(RECEIVED_AT).alias("first_received"),
            F.max(RECEIVED_AT).alias("last_received"),
        )
    )
