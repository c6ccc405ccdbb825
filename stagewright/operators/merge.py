"""Merge a batch into a table, or into the subset of a table that contains the batch's keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from stagewright.functions.compare import (
    any_null,
    to_comparable_columns,
    all_fields_equal,
)
from stagewright.functions.literals import column, columns
from stagewright.operators.actuals import get_latest_per_key
from stagewright.operators.joins import (
    broadcast_if_small,
    estimate_input_bytes,
    is_small,
    lookup,
    prefilter_if_small_batch,
    join_old_and_new,
)
from stagewright.operators.schema import union_by_name
from stagewright.operators.skew import SALT, salt_hot_keys, get_shuffle_partitions
from stagewright.spec import LOAD_ID, TableSpec

LAST_CHANGE = "last_change"
DELETED = "deleted"

# On-disk bytes sorted per task. The rows are several times larger in memory.
RANGE_BYTES = 32 * 2**20
# The size Spark reports for an input with no size statistics.
_UNKNOWN_BYTES = 2**63 - 1


def deduplicate_batch(
    batch: DataFrame, table: TableSpec, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the highest cursor per key, breaking ties by `tie_break`, then by content.

    Comparing row content makes the result deterministic. A null in any key column raises an error.
    """
    error_message = lit(f"A batch for {table.name} has a null in its key")
    validated_df = batch.filter(
        assert_true(~any_null(table.key), error_message).isNull()
    )
    cursor_cols = [table.cursor.value] if table.cursor else []
    content_cols = to_comparable_columns(batch.schema)
    return get_latest_per_key(
        validated_df, table.key, [*cursor_cols, *columns(tie_break), *content_cols]
    )


def upsert(
    target: DataFrame,
    winners: DataFrame,
    key: Sequence[str],
    unique: bool = False,
    in_ranges: bool = False,
) -> DataFrame:
    """Upsert the deduplicated batch `winners` into `target`.

    Each batch row replaces all target rows with its key, or is inserted if none match. Nulls
    overwrite existing values. Only the batch's keys are joined to the target, so a small batch does
    not shuffle it. Set `unique` if the target's keys are unique, to skip hot key detection.

    With `in_ranges`, the result is range-partitioned and sorted by key. That shuffle also
    co-locates each batch row with the rows it replaces, so a large batch needs no further shuffle.
    Replaced rows count towards partition sizing, so a partition with many of them ends up smaller.
    """
    if in_ranges:
        return _upsert_in_ranges(target, winners, key)
    batch_keys = winners.select(columns(key))
    if unique:
        unmatched_df = target.join(
            broadcast_if_small(batch_keys), list(key), "left_anti"
        )
    else:
        unmatched_df = lookup(target, batch_keys, key, "left_anti")
    return union_by_name([unmatched_df.select(columns(target.columns)), winners])


def _upsert_in_ranges(
    target: DataFrame, winners: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert using range partitioning, salting hot keys across several partitions.

    A hot key's batch row is replicated for each salt value, and only one copy is kept.
    """
    sizes = [
        size
        for size in map(estimate_input_bytes, (target, winners))
        if size < _UNKNOWN_BYTES
    ]
    num_partitions = sum(sizes) // RANGE_BYTES
    partition_args = (
        [num_partitions] if num_partitions > get_shuffle_partitions(target) else []
    )

    target, winners, salted_key = salt_hot_keys(target, winners, key)
    key_cols = columns(salted_key)
    is_batch_row = col("_wins")
    is_first_copy = col(SALT) == 0 if SALT in salted_key else lit(True)
    is_unmatched = F.max(is_batch_row).over(
        Window.partitionBy(*key_cols)
    ).isNull() | any_null(key)
    return (
        union_by_name([target, winners.withColumn("_wins", lit(True))])
        .repartitionByRange(*partition_args, *key_cols)
        .withColumn("_stays", when(is_batch_row, is_first_copy).otherwise(is_unmatched))
        .filter("_stays")
        .sortWithinPartitions(*columns(key))
        .drop("_wins", "_stays", *salted_key[len(key) :])
    )


def label_changes(
    winners: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add `last_change`: 'updated' if the row's key exists in the target, otherwise 'inserted'."""
    existing_keys = prefilter_if_small_batch(
        target.select(columns(key)), winners, key
    ).distinct()
    existing_keys = existing_keys.withColumn(LAST_CHANGE, lit("updated"))
    return winners.join(existing_keys, list(key), "left").fillna(
        {LAST_CHANGE: "inserted"}
    )


def merge_batch(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    settle: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge a batch into a target with unique keys, using `settle` to reduce to one row per key.

    If `settle` selects by row values alone, the merge is idempotent and independent of batch order.
    With a small batch, the unmatched rows of a large target are not shuffled.
    """
    if is_small(target) or not is_small(batch):
        return settle(union_by_name([target, batch]))
    batch_keys = broadcast(batch.select(columns(key)).distinct())
    matched_df, unmatched_df = (
        target.join(batch_keys, list(key), how) for how in ("left_semi", "left_anti")
    )
    return union_by_name([unmatched_df, settle(union_by_name([matched_df, batch]))])


def update_by_key(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Update matching rows with the columns of `changes` (one row per key). Never inserts."""
    update_cols = [name for name in changes.columns if name not in key]
    packed = changes.select(
        *columns(key), struct(*columns(update_cols)).alias("_change")
    )
    change = col("_change")
    update_exprs = {
        name: when(change.isNotNull(), change[name]).otherwise(
            column(name) if name in target.columns else None
        )
        for name in update_cols
    }
    joined = target.join(broadcast_if_small(packed), list(key), "left")
    return (
        joined.select(*columns(target.columns), change)
        .withColumns(update_exprs)
        .drop("_change")
    )


def replace_where(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    within: Column,
    unique: bool = False,
    in_ranges: bool = False,
) -> DataFrame:
    """Delete the target rows matching the `within` predicate, then upsert the batch."""
    return upsert(
        target.filter(~within.eqNullSafe(True)), batch, key, unique, in_ranges
    )


def synchronize(
    target: DataFrame, source: DataFrame, key: Sequence[str], load_id: str
) -> DataFrame:
    """Synchronize a target that has unique keys with a full snapshot of the source.

    Changed rows get the given `load_id` and a `last_change` of 'inserted', 'updated' or 'deleted'.
    Deletes are soft: the row keeps its last values. All other rows are left unchanged.
    """
    value_fields = [field for field in source.schema if field.name not in key]
    aligned_target = union_by_name(
        [target, source.limit(0).withColumn(LAST_CHANGE, lit(""))]
    )
    old, new = col("old"), col("new")
    was_absent = old.isNull() | old[LAST_CHANGE].eqNullSafe(DELETED)
    change_type = (
        when(new.isNull(), when(~was_absent, DELETED))
        .when(was_absent, "inserted")
        .when(~all_fields_equal(old, new, value_fields), "updated")
    )
    merged_cols = {
        name: old[name] for name in aligned_target.columns if name not in key
    }
    for field in value_fields:
        merged_cols[field.name] = when(new.isNull(), old[field.name]).otherwise(
            new[field.name]
        )
    merged_cols[LAST_CHANGE] = coalesce("_change", old[LAST_CHANGE])
    merged_cols[LOAD_ID] = when(col("_change").isNull(), old[LOAD_ID]).otherwise(
        load_id
    )
    return (
        join_old_and_new(aligned_target, source, key)
        .withColumn("_change", change_type)
        .select(
            *columns(key), *(expr.alias(name) for name, expr in merged_cols.items())
        )
    )
