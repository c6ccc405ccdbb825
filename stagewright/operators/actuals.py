"""Use the load ledger to filter staged rows and resolve the current version of each key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    desc,
    max_by,
    row_number,
    size,
    struct,
    when,
)

from stagewright.functions.literals import (
    columns,
    quote_identifier,
    timestamp_ntz_literal,
)
from stagewright.operators.joins import broadcast_if_small
from stagewright.spec import COMPLETED, LOADED_AT, LOAD_ID

# Loads are ordered by completion time, with the load id as a tiebreaker.
RECENCY_COLUMNS = (LOADED_AT, LOAD_ID)

# Ledger size depends on the number of loads, not their row counts; this fits about a million loads.
LEDGER_BROADCAST_BYTES = 32 * 2**20


def completed_loads(
    ledger: DataFrame, mode: str | None = None, until: datetime | None = None
) -> DataFrame:
    """Return the `load_id` and `loaded_at` of completed loads, for joining to staged rows."""
    loads = ledger.filter(F.col("status") == COMPLETED)
    if mode is not None:
        loads = loads.filter(F.col("load_mode") == mode)
    if until is not None:
        loads = loads.filter(F.col("inserted_at") <= timestamp_ntz_literal(until))
    loads = loads.select(LOAD_ID, F.col("inserted_at").alias(LOADED_AT))
    return broadcast_if_small(loads, LEDGER_BROADCAST_BYTES)


def filter_by_loads(staged: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the staged rows written by the given loads, including duplicates."""
    return staged.join(loads, LOAD_ID, "left_semi").select(columns(staged.columns))


def with_load_time(staged: DataFrame, loads: DataFrame) -> DataFrame:
    """Filter like `filter_by_loads` and add each row's `loaded_at`."""
    return staged.join(loads, LOAD_ID).select(*columns(staged.columns), LOADED_AT)


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest `order` for each key, ranking nulls lowest.

    Spark also applies the limit before the shuffle, so a hot key shuffles one row per input task.
    """
    if not key:
        raise ValueError("Rows without a key have no latest version")
    window = Window.partitionBy(*columns(key)).orderBy(*(desc(col) for col in order))
    ranked = rows.withColumn("_rank", row_number().over(window))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def get_current_rows(
    staged: DataFrame, loads: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each key's full row from the latest of `loads` that contains it, with `loaded_at`.

    Versions are ordered by load, not by row timestamp. A key deleted at the source keeps its last row.
    """
    return get_latest_per_key(with_load_time(staged, loads), key, RECENCY_COLUMNS)


def build_current_rows_sql(
    staged_table: str, ledger_table: str, key: Sequence[str]
) -> str:
    """Build view SQL for `get_current_rows` over two quoted table names, without `loaded_at`.

    The ledger can grow after the view is created, so the broadcast decision is left to Spark.
    """
    partition_by = ", ".join(quote_identifier("staged", name) for name in key)
    return f"""
        SELECT * EXCEPT (_rank) FROM (
            SELECT staged.*, row_number() OVER (
                PARTITION BY {partition_by} ORDER BY loads.inserted_at DESC, staged.{LOAD_ID} DESC
            ) AS _rank
            FROM {staged_table} AS staged JOIN {ledger_table} AS loads ON staged.{LOAD_ID} = loads.{LOAD_ID}
            WHERE loads.status = {COMPLETED}
        ) WHERE _rank = 1
    """


def get_current_rows_with_load_count(
    staged: DataFrame, loads: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute `get_current_rows` and the number of loads containing each key in a single shuffle.

    The set of load ids per key is bounded by the ledger size, regardless of duplicate rows.
    """
    rows = with_load_time(staged, loads)
    values = struct(*columns(name for name in rows.columns if name not in key))
    return (
        rows.groupBy(*columns(key))
        .agg(
            max_by(values, struct(*RECENCY_COLUMNS)).alias("_row"),
            size(collect_set(LOAD_ID)).cast("bigint").alias("load_count"),
        )
        .select(*columns(key), "_row.*", "load_count")
    )


def find_stale_rows(
    staged: DataFrame, loads: DataFrame, key: Sequence[str], cursor: Column
) -> DataFrame:
    """Find keys whose current row has a lower cursor value than a version it superseded.

    The `actual` (current) and `newest` (highest cursor) structs hold each `load_id` and `cursor`.
    """
    rows = with_load_time(staged, loads).withColumn("cursor", cursor)
    return (
        rows.groupBy(*columns(key))
        .agg(
            F.max(struct(*RECENCY_COLUMNS, "cursor")).alias("actual"),
            F.max(struct("cursor", *RECENCY_COLUMNS)).alias("newest"),
        )
        .filter(~F.col("actual.cursor").eqNullSafe(F.col("newest.cursor")))
    )


def compact_rows(
    staged: DataFrame, loads: DataFrame, key: Sequence[str], cutoff: datetime
) -> DataFrame:
    """Keep only the rows needed to reproduce the current rows as of `cutoff` or any later time."""
    post_cutoff_load_id = when(
        F.col(LOADED_AT) > timestamp_ntz_literal(cutoff), F.col(LOAD_ID)
    )
    rows = with_load_time(staged, loads).withColumn("_later_load", post_cutoff_load_id)
    return get_latest_per_key(rows, [*key, "_later_load"], RECENCY_COLUMNS).select(
        columns(staged.columns)
    )
