"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, last, struct

from stagewright.functions.compare import all_of
from stagewright.functions.literals import column, columns
from stagewright.operators.key_ranges import KeyRanges
from stagewright.operators.skew import SALT, HotKeys, salt_hot_keys
from stagewright.spec import VALID_FROM, VALID_TO


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of a DataFrame's inputs. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(int(str(size)) for size in sizes)


def is_small(rows: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether `estimate_input_bytes(rows)` is at most `max_bytes`.

    `max_bytes` defaults to Spark's broadcast threshold. Input size bounds a DataFrame that only
    applies filters, aggregations or lookups, whereas Spark estimates the size of a join as the
    product of its sides.
    """
    if max_bytes is None:
        max_bytes = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_input_bytes(rows) <= max_bytes


def broadcast_if_small(rows: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if `rows` is small; otherwise let Spark choose the join strategy."""
    return broadcast(rows) if is_small(rows, max_bytes) else rows


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter the table to the batch's keys. Large tables are first pruned by key range."""
    if not is_small(table):
        table = table.filter(KeyRanges.of(batch, key).condition)
    return lookup(table, batch.select(columns(key)).distinct(), key, "left_semi")


def prefilter_if_small_batch(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter a large table to the batch's keys if the batch is small; otherwise return it as is.

    Use before a join that preserves the batch's rows to avoid shuffling the whole table.
    """
    if is_small(table) or not is_small(batch):
        return table
    return table.join(
        broadcast(batch.select(columns(key)).distinct()), list(key), "left_semi"
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows`, which may be heavily skewed, to `lookup_df`, which must have unique keys.

    `how` is 'left', 'inner', 'left_semi' or 'left_anti'. A small lookup table is broadcast;
    otherwise hot keys are salted with `salt_hot_keys`.
    """
    if is_small(lookup_df):
        return rows.join(broadcast(lookup_df), list(key), how)
    rows, lookup_df, salted_key = salt_hot_keys(rows, lookup_df, key, hot)
    return rows.join(lookup_df, salted_key, how).drop(SALT)


def lookup_as_of(
    rows: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    time_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each row to the version of its key that was valid at `time_col` (an as-of join).

    A key's `[valid_from, valid_to)` intervals must be contiguous. `versions` is broadcast if small.
    Otherwise both sides are unioned, ordered by time within each salted key and forward-filled, so
    the cost scales with the sum of the row and version counts rather than their product.
    """
    start = col(VALID_FROM)
    end = col(VALID_TO)
    event_time = column(time_col)
    value_cols = [
        name for name in versions.columns if name not in (*key, VALID_FROM, VALID_TO)
    ]
    versions = versions.filter(~start.eqNullSafe(end))
    if is_small(versions):
        intervals = versions.withColumnsRenamed(
            {key_col: f"_{key_col}" for key_col in key}
        )
        same_key = all_of(column(key_col) == column(f"_{key_col}") for key_col in key)
        join_condition = (
            same_key & (start <= event_time) & (end.isNull() | (event_time < end))
        )
        joined = rows.join(broadcast(intervals), join_condition, "left")
        return joined.select(columns(rows.columns + value_cols))

    new_values = struct(*columns(value_cols)).alias("_new")
    events = versions.select(*columns(key), start.alias(time_col), new_values)
    probe_df, events, salted_key = salt_hot_keys(rows, events, key, hot)
    is_probe = col("_new").isNull()
    fill_window = (
        Window.partitionBy(*columns(salted_key))
        .orderBy(event_time, is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        probe_df.unionByName(events, allowMissingColumns=True)
        .withColumn("_current", last("_new", ignorenulls=True).over(fill_window))
        .filter(is_probe)
        .select(*columns(rows.columns), "_current.*")
    )


def join_old_and_new(
    old: DataFrame, new: DataFrame, key: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join on `key`, packing each side's non-key columns into the structs `old` and `new`.

    A struct is null if the key is missing from that side. Keys must be unique on each side.
    """

    def pack_values(rows: DataFrame, alias: str) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in key]
        return rows.select(*columns(key), struct(*columns(value_cols)).alias(alias))

    return pack_values(old, "old").join(pack_values(new, "new"), list(key), how)
