"""Select the source rows that are pending for the next incremental load."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, struct, when

from stagewright.functions.compare import to_comparable_columns
from stagewright.functions.literals import (
    column,
    columns,
    typed_literal,
    timestamp_ntz_literal,
)
from stagewright.operators.actuals import RECENCY_COLUMNS, completed_loads
from stagewright.operators.joins import broadcast_if_small
from stagewright.operators.schema import union_by_name
from stagewright.spec import (
    COMPLETED,
    CURSOR_RESET,
    INCREMENTAL,
    LOADED_AT,
    LOAD_ID,
    TableSpec,
)

CURSOR = "_cursor"
IDENTITY = "_identity"

_BACKLOG_COUNTS = (
    "keys_at_mark",
    "pending_above",
    "pending_ties",
    "pending_late",
    "null_cursor_rows",
)


def get_cursor_loads(
    ledger: DataFrame,
) -> tuple[DataFrame, tuple[str, datetime] | None]:
    """Return completed incremental loads since the last reset, and the latest one's id and end time."""
    sort_key = struct(F.col("inserted_at").alias(LOADED_AT), LOAD_ID)
    latest_per_mode = (
        F.max(when(F.col("load_mode") == m, sort_key))
        for m in (INCREMENTAL, CURSOR_RESET)
    )
    last_load, last_reset = (
        ledger.filter(F.col("status") == COMPLETED)
        .coalesce(1)
        .agg(*latest_per_mode)
        .first()
    )
    loads = completed_loads(ledger, INCREMENTAL)
    if last_reset:
        start = struct(
            timestamp_ntz_literal(last_reset[0]).alias(LOADED_AT),
            lit(last_reset[1]).alias(LOAD_ID),
        )
        loads = loads.filter(struct(*RECENCY_COLUMNS) > start)
    return loads, (
        (last_load[LOAD_ID], last_load[LOADED_AT])
        if last_load and last_load > (last_reset or ())
        else None
    )


def get_cursor_loads_since(ledger: DataFrame, since: datetime) -> dict[str, datetime]:
    """Map `get_cursor_loads` ids to end times, oldest first, excluding loads before `since`."""
    is_cursor_entry = (F.col("status") == COMPLETED) & F.col("load_mode").isin(
        INCREMENTAL, CURSOR_RESET
    )
    recent = ledger.filter(
        is_cursor_entry & (F.col("inserted_at") >= timestamp_ntz_literal(since))
    )
    entries = recent.select("inserted_at", LOAD_ID, "load_mode").collect()
    loads = {}
    for loaded_at, load_id, mode in sorted(entries):
        if mode == CURSOR_RESET:
            loads.clear()
        else:
            loads[load_id] = loaded_at
    return loads


def _identity(df: DataFrame, table: TableSpec) -> Column:
    """Build a row identity struct from the key, or from all data columns if there is no key."""
    names = table.key or sorted(set(df.columns) - {LOAD_ID})
    comparable_columns = to_comparable_columns(df.schema[name] for name in names)
    return struct(*(col.alias(name) for col, name in zip(comparable_columns, names)))


def select_cursor_pairs(df: DataFrame, table: TableSpec) -> DataFrame:
    """Select each row's identity and cursor value."""
    return df.select(
        _identity(df, table).alias(IDENTITY), table.cursor.value.alias(CURSOR)
    )


@dataclass(frozen=True)
class CursorPosition:
    """The incremental load state of a table.

    `mark` is the high-water mark: the greatest cursor value loaded, or None. All rows in a
    transaction share one value, and a load may have read only some of the rows at the mark. The next
    load therefore reads from the mark inclusive and skips `seen`, the (identity, cursor) pairs
    already loaded. These can cover much of the table, so they stay in a distributed DataFrame.
    """

    table: TableSpec
    mark: Any = None
    seen: DataFrame | None = None

    @classmethod
    def after(cls, table: TableSpec, loaded_pairs: DataFrame) -> CursorPosition:
        """Return the position after loading the given `select_cursor_pairs` output."""
        mark = loaded_pairs.agg(F.max(CURSOR)).first()[0]
        if mark is None:
            return cls(table)
        lower_bound = cls(table, mark, loaded_pairs).floor
        return cls(
            table, mark, loaded_pairs.filter(F.col(CURSOR) >= lower_bound).distinct()
        )

    @property
    def mark_literal(self) -> Column:
        if self.mark is None:
            return lit(None)
        return typed_literal(self.mark, self.seen.schema[CURSOR].dataType)

    @property
    def floor(self) -> Column:
        """The inclusive lower bound on cursor values for the next load."""
        lookback = self.table.cursor.lookback
        return self.mark_literal - lit(lookback) if lookback else self.mark_literal

    def pending(self, source: DataFrame) -> DataFrame:
        """Return the rows for the next load. The cursor filter is pushed down to the source."""
        cursor = self.table.cursor.value
        if self.mark is None:
            return source.filter(cursor.isNotNull())
        if self.table.cursor.day_column:
            source = source.filter(
                column(self.table.cursor.day_column) >= self.floor.cast("date")
            )
        return (
            source.filter(cursor >= self.floor)
            .withColumns({IDENTITY: _identity(source, self.table), CURSOR: cursor})
            .join(broadcast_if_small(self.seen), [IDENTITY, CURSOR], "left_anti")
            .select(columns(source.columns))
        )

    def backlog(self, source: DataFrame) -> DataFrame:
        """Return one row with the mark and counts of keys loaded at it, pending rows and null cursors."""
        cursor = self.table.cursor.value
        mark = self.mark_literal
        pending_kind = when(cursor == mark, "pending_ties").when(
            cursor < mark, "pending_late"
        )
        labelled_dfs = [
            self.pending(source).select(
                pending_kind.otherwise("pending_above").alias("kind")
            ),
            source.filter(cursor.isNull()).select(
                lit("null_cursor_rows").alias("kind")
            ),
        ]
        if self.mark is not None:
            loaded_at_mark = self.seen.filter(F.col(CURSOR) == mark)
            labelled_dfs.append(
                loaded_at_mark.select(lit("keys_at_mark").alias("kind"))
            )
        return union_by_name(labelled_dfs).agg(
            mark.cast(source.select(cursor).schema[0].dataType).alias("mark"),
            *(count_if(F.col("kind") == kind).alias(kind) for kind in _BACKLOG_COUNTS),
        )
