"""Persistence of cursor positions between runs.

The rows staged by completed incremental loads are the source of truth for a cursor, so no failure
can move it ahead of the data. A *bookmark* is a small table that summarizes those rows up to a given
load. With it, computing the position reads only the later loads, and the position is preserved when
a merge or compaction removes rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from stagewright.functions.literals import columns, timestamp_ntz_literal
from stagewright.operators.actuals import filter_by_loads
from stagewright.operators.cursor import (
    CURSOR,
    IDENTITY,
    CursorPosition,
    get_cursor_loads,
    get_cursor_loads_since,
    select_cursor_pairs,
)
from stagewright.operators.schema import union_by_name
from stagewright.spec import TableSpec
from stagewright.stores.base import Store

_THROUGH = "_through_load"
_THROUGH_AT = "_through_at"
_DEFINITION = "_definition"
_HEADER = (_THROUGH, _THROUGH_AT, _DEFINITION)


def bookmark_name(stored_name: str) -> str:
    return f"{stored_name}__cursor"


class Bookmark:
    """The persisted cursor position of the table stored as `stored_name`."""

    def __init__(self, store: Store, stored_name: str, table: TableSpec):
        self._store = store
        self._stored_name = stored_name
        self._name = bookmark_name(stored_name)
        self._table = table

    def advance(self, ledger_df: DataFrame) -> CursorPosition:
        """Advance the bookmark to the ledger's latest load and return the resulting position."""
        new_loads = self._loads_since_saved(ledger_df)
        if new_loads is None:
            loads_df, last_load = get_cursor_loads(ledger_df)
            if last_load is None:
                return CursorPosition(self._table)
            saved_dfs = []
            new_rows_df = filter_by_loads(self._store.read(self._stored_name), loads_df)
        elif new_loads:
            saved_dfs = [self._pairs()]
            new_rows_df = self._store.read_loads(self._stored_name, new_loads)
            last_load = new_loads.popitem()
        else:
            return CursorPosition.after(self._table, self._pairs())
        position = CursorPosition.after(
            self._table,
            union_by_name([*saved_dfs, select_cursor_pairs(new_rows_df, self._table)]),
        )
        if position.mark is None:
            return position
        last_load_id, ended_at = last_load
        header = dict(
            zip(
                _HEADER,
                (
                    lit(last_load_id),
                    timestamp_ntz_literal(ended_at),
                    lit(self._definition),
                ),
            )
        )
        pairs_df = position.seen.select(f"{IDENTITY}.*", CURSOR)
        self._store.replace(self._name, pairs_df.withColumns(header))
        return CursorPosition(self._table, position.mark, self._pairs())

    @property
    def _definition(self) -> str:
        cursor = self._table.cursor
        return f"{cursor.expression} by ({', '.join(self._table.key)}) lookback {cursor.lookback}"

    def _loads_since_saved(self, ledger_df: DataFrame) -> dict[str, datetime] | None:
        """Return the loads not yet covered by the bookmark, or None if there is no valid bookmark.

        A bookmark is ignored if its load was rolled back or reset, or if the cursor definition changed.
        """
        saved_row = (
            self._store.read(self._name).first()
            if self._store.has(self._name)
            else None
        )
        if saved_row and saved_row[_DEFINITION] == self._definition:
            bookmarked_load = saved_row[_THROUGH], saved_row[_THROUGH_AT]
            recent_loads = list(
                get_cursor_loads_since(ledger_df, saved_row[_THROUGH_AT]).items()
            )
            if bookmarked_load in recent_loads:
                return dict(recent_loads[recent_loads.index(bookmarked_load) + 1 :])
        return None

    def _pairs(self) -> DataFrame:
        saved_df = self._store.read(self._name)
        identity_columns = (
            name for name in saved_df.columns if name not in (CURSOR, *_HEADER)
        )
        return saved_df.select(
            struct(*columns(identity_columns)).alias(IDENTITY), CURSOR
        )
