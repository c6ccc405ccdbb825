"""Streaming sinks that keep a stored table up to date.

Each returns a stream writer; the caller sets its checkpoint location and trigger. Spark delivers
batches at least once, so these sinks are idempotent. They keep their state in the target table, so
they need no watermark and never drop late rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from stagewright.functions.compare import any_null
from stagewright.functions.literals import columns
from stagewright.operators.actuals import (
    get_current_rows,
    completed_loads,
    get_latest_per_key,
    filter_by_loads,
)
from stagewright.operators.constraints import CHANGED_AT, OPERATION, REQUEST_ID
from stagewright.operators.joins import prefilter_if_small_batch
from stagewright.operators.key_ranges import KeyRanges
from stagewright.plans.history import merge_snapshots
from stagewright.plans.stage import Load, Stage
from stagewright.spec import LOADED_AT, STREAM, TableSpec
from stagewright.stores.base import Layout, Store
from stagewright.stores.dataset import Dataset
from stagewright.streaming.current_table import CurrentTable

ADDED_BY_STREAM = "added_by_stream"
IS_DELETED = "is_deleted"


def each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    return stream_df.writeStream.foreachBatch(
        lambda batch, _batch_id: process_batch(batch)
    )


def insert_new_rows(load: Load, table: TableSpec, batch: DataFrame) -> int:
    """Append the distinct batch rows whose keys are in no completed load, and return their count.

    Rows sharing a key are assumed to be exact duplicates. Data is partitioned by key range and
    only ranges overlapping the batch are read, so with increasing keys the cost per batch does not
    grow with the table.
    """
    stage = load.stage
    new_df = batch.distinct()
    ranges = KeyRanges.of(batch, table.key)
    if stage.has(table):
        in_range_df = stage.store.read_ranges(stage.stored_name(table), ranges)
        stored_keys_df = filter_by_loads(in_range_df, stage.ledger.completed()).select(
            columns(table.key)
        )
        new_df = new_df.join(
            prefilter_if_small_batch(stored_keys_df, batch, table.key),
            list(table.key),
            "left_anti",
        )
    return load.append(table, new_df, ranges)


def load_new_rows(stage: Stage, table: TableSpec, batch: DataFrame) -> None:
    """Run `insert_new_rows` in a new load, committing it only if rows were inserted."""
    load = stage.begin(STREAM)
    if insert_new_rows(load, table, batch):
        load.commit()


def append_exactly_once(
    stream_df: DataFrame, stage: Stage, table: TableSpec
) -> DataStreamWriter:
    """Append each key's row exactly once. Each batch that adds rows is one load in the ledger."""
    return each_batch(stream_df, lambda batch: load_new_rows(stage, table, batch))


def build_current_table(
    store: Store, table: TableSpec, ledger_df: DataFrame
) -> CurrentTable:
    """Build a table of the current row per key from staged rows of loads already in `ledger_df`."""
    loads = completed_loads(ledger_df)

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_current_rows(df.drop(LOADED_AT), loads, table.key)

    return CurrentTable(store, table, deduplicate)


def upsert_stream(stream_df: DataFrame, target: CurrentTable) -> DataStreamWriter:
    """Upsert each micro-batch into the target table."""
    return each_batch(stream_df, target.add)


def build_replica(
    dataset: Dataset, table: TableSpec, initial_df: DataFrame
) -> CurrentTable:
    """Build a table replica to which `upsert_stream` applies full-row writes and deletes.

    Each change has the table's columns plus `changed_at` and `is_deleted`. The latest change per
    key is kept, and deletes take precedence on ties. Deleted keys keep a tombstone row so that a
    late write cannot restore them; the `<table>_live` view filters out tombstones. An existing
    replica is resumed without being reinitialized.
    """
    deduplicate = partial(
        get_latest_per_key, key=table.key, order=[CHANGED_AT, IS_DELETED]
    )
    if not dataset.has(table.name):
        cdc_defaults = {
            CHANGED_AT: lit(None).cast("timestamp_ntz"),
            IS_DELETED: lit(False),
        }
        replica_df = initial_df.withColumns(cdc_defaults)
        dataset.publish(dataset.draft(table.name, replica_df, layout=Layout(table.key)))
    live_sql = f"SELECT * FROM {dataset.qualified(table.name)} WHERE NOT {IS_DELETED}"
    dataset.create_view(
        f"{table.name}_live", live_sql, f"The live rows of {table.name}"
    )
    return CurrentTable(dataset, table, deduplicate)


def build_update_target(store: Store, table: TableSpec) -> CurrentTable:
    """Build the target table for `apply_updates`.

    The latest request per key is applied unless the stored row is newer, and its `change_id` is
    stored with the row. For columns that updates do not set, rows from the original table keep
    their values, while rows inserted by the stream take them from the latest request.
    """
    update_columns = [*table.supplied_columns, table.cursor.expression, REQUEST_ID]
    recency = struct(table.cursor.expression, REQUEST_ID)
    original_first = struct(col(ADDED_BY_STREAM).isNull(), recency)

    def merge_versions(df: DataFrame) -> DataFrame:
        other_columns = [
            name for name in df.columns if name not in (*table.key, *update_columns)
        ]
        merged_df = df.groupBy(columns(table.key)).agg(
            max_by(struct(*columns(update_columns)), recency).alias("_written"),
            max_by(struct(*columns(other_columns)), original_first).alias("_others"),
        )
        return merged_df.select(*columns(table.key), "_written.*", "_others.*")

    return CurrentTable(store, table, merge_versions)


def apply_updates(requests_df: DataFrame, target: CurrentTable) -> DataStreamWriter:
    """Upsert update requests with non-null keys into a table from `build_update_target`."""
    table = target.table
    updates_df = requests_df.filter((col(OPERATION) == "update") & ~any_null(table.key))
    timestamped_df = updates_df.withColumn(table.cursor.expression, col(CHANGED_AT))
    upserts_df = timestamped_df.select(
        *table.columns, REQUEST_ID, lit(True).alias(ADDED_BY_STREAM)
    )
    return upsert_stream(upserts_df, target)


def keep_history(
    stream_df: DataFrame, store: Store, table: TableSpec
) -> DataStreamWriter:
    """Maintain SCD Type 2 history from a stream of full snapshots.

    Snapshots must arrive in `snapshot_at` order and must not be split across batches.
    """
    return each_batch(
        stream_df, lambda batch: merge_snapshots(store, table.name, batch, table.key)
    )
