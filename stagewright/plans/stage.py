"""The staging area and the transactional loads that write to it."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stagewright.files import CheckpointStore
from stagewright.functions.times import utc_now
from stagewright.operators import merge
from stagewright.operators.actuals import (
    get_current_rows,
    filter_by_loads,
    with_load_time,
)
from stagewright.operators.cursor import CursorPosition
from stagewright.operators.history import (
    CLOSED_BY,
    VERSION_NO,
    SnapshotSeries,
    compute_next_versions,
)
from stagewright.operators.joins import filter_by_batch_keys
from stagewright.operators.key_ranges import KeyRanges
from stagewright.operators.reconcile import find_rows_to_repair
from stagewright.operators.schema import cast_to_stored_types
from stagewright.plans.bookmarks import Bookmark, bookmark_name
from stagewright.plans.history import draft_versions
from stagewright.plans.ledger import LEDGER, Ledger
from stagewright.spec import (
    CURSOR_RESET,
    FAILED,
    INCREMENTAL,
    LOADED_AT,
    LOAD_ID,
    SNAPSHOT_AT,
    VALID_FROM,
    VALID_TO,
    TableSpec,
)
from stagewright.stores.base import Bucketing, Draft, Layout, RowCounter, Store

logger = logging.getLogger(__name__)


def new_load_id() -> str:
    """Generate a unique, time-sortable ID. Reusing an ID would expose rows from a failed attempt."""
    return f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _check_reserved_columns(rows: DataFrame, *reserved_names: str) -> None:
    if conflicting_columns := [
        name for name in rows.columns if name.lower() in reserved_names
    ]:
        raise ValueError(
            f"The columns {conflicting_columns} have reserved names; rename them first"
        )


def _serialize_drafts(drafts: Sequence[Draft], afresh: Collection[str]) -> str | None:
    """Serialize drafts to JSON for the ledger, flagging tables in `afresh` for a cursor reset."""
    entries = [
        {
            **vars(draft),
            "schema": draft.schema.jsonValue(),
            "afresh": draft.table in afresh,
        }
        for draft in drafts
    ]
    return json.dumps(entries) if entries else None


def _deserialize_drafts(drafts_json: str | None) -> Iterator[tuple[Draft, bool]]:
    for entry in json.loads(drafts_json or "[]"):
        reset_cursor = entry.pop("afresh")
        schema = StructType.fromJson(entry.pop("schema"))
        yield Draft(**entry, schema=schema), reset_cursor


class Stage:
    """A staging area holding copies of source tables and the load ledger.

    Each row is tagged with its load ID. Tables are stored as `prefix` followed by the source name.
    """

    def __init__(self, store: Store, prefix: str = ""):
        self.store = store
        self.spark = store.spark
        self.prefix = prefix
        self.ledger = Ledger(store)
        self._recovering = Lock()
        self._recovered: str | None = None

    def stored_name(self, table: TableSpec) -> str:
        return self.prefix + table.name

    def has(self, table: TableSpec) -> bool:
        """Return whether the table exists and has a load ID column."""
        return (
            self.store.has(self.stored_name(table))
            and LOAD_ID in self.rows(table).columns
        )

    def declare(
        self, table: TableSpec, with_history: bool = False, buckets: int | None = None
    ) -> None:
        """Create a table from its spec so that it can be queried before its first load.

        With `buckets`, the table is bucketed by key: each load shuffles the rows it writes, so
        current-state views never need to shuffle the stored rows.
        """
        schema = table.schema.add(LOAD_ID, "string")
        if with_history:
            schema = schema.add(VALID_FROM, "timestamp_ntz").add(
                VALID_TO, "timestamp_ntz"
            )
        bucketing = Bucketing(buckets, table.key) if buckets else None
        self.store.declare(self.stored_name(table), schema, table.comment, bucketing)
        if not self.ledger.exists():
            self.store.declare(self.ledger.name, LEDGER.schema, LEDGER.comment)

    def rows(self, table: TableSpec) -> DataFrame:
        """Return all stored rows, including those from incomplete loads."""
        return self.store.read(self.stored_name(table))

    def rows_of(self, table: TableSpec, *load_ids: str) -> DataFrame:
        """Return the rows with the given load IDs, skipping files appended by other loads."""
        return self.store.read_loads(self.stored_name(table), load_ids)

    def committed(self, table: TableSpec) -> DataFrame:
        """Return the rows from completed loads."""
        return filter_by_loads(self.rows(table), self.ledger.completed())

    def actual(self, table: TableSpec, as_of: datetime | None = None) -> DataFrame:
        """Return each key's row from its latest completed load, optionally as of an earlier time."""
        return get_current_rows(
            self.rows(table), self.ledger.completed(as_of), table.key
        )

    def collapsed(self, table: TableSpec) -> DataFrame:
        """Return the current rows in the schema used by the merge strategy.

        For a table without a cursor, the rows are returned as open SCD Type 2 versions.
        """
        current_df = self.actual(table)
        if not table.cursor:
            null_timestamp = lit(None).cast("timestamp_ntz")
            current_df = current_df.withColumns(
                {VALID_FROM: col(LOADED_AT), VALID_TO: null_timestamp}
            )
        return current_df.drop(LOADED_AT)

    def position(self, table: TableSpec) -> CursorPosition:
        """Return the table's cursor position, saving it as a side effect."""
        return self.begin(INCREMENTAL).position(table)

    def reset_cursors(self) -> None:
        """Reset all cursors and record the reset in the ledger, keeping all rows and loads."""
        self.begin(CURSOR_RESET).commit()

    def begin(
        self, mode: str, at: datetime | None = None, collapse: bool = False
    ) -> Load:
        """Start a load. `at` overrides the current time when backfilling historical snapshots.

        With `collapse`, merges use the `collapsed` rows as their target, which migrates a table
        from the append strategy to merge in the same write.
        """
        self.recover()
        return Load(self, mode, at, collapse)

    def recover(self) -> None:
        """Publish the pending drafts of a load that crashed after writing its ledger entry.

        All writers call this first.
        """
        with self._recovering:
            drafts_json = self.ledger.newest_drafts()
            if drafts_json == self._recovered:
                return
            for draft, reset_cursor in _deserialize_drafts(drafts_json):
                if self.store.awaits(draft):
                    logger.warning(
                        "Publishing %s for a load that did not finish", draft.table
                    )
                    self.publish(draft, reset_cursor)
            self._recovered = drafts_json

    def publish(self, draft: Draft, afresh: bool) -> None:
        """Publish a load's draft. If `afresh` is set, drop the table's saved cursor first."""
        if afresh:
            self.store.drop_table(bookmark_name(draft.table))
        self.store.publish(draft)


class Load:
    """A set of table writes that share one load ID and become visible on `commit`.

    Appended rows are stored immediately but stay uncommitted until the ledger records the load.
    Rewritten tables remain drafts until just after that. If a job crashes before writing its ledger
    entry, nothing becomes visible and the next run reprocesses the same rows. If it crashes
    afterwards, the next run first publishes any pending drafts listed in the entry.

    As a context manager, a load commits on success and is recorded as failed on error.
    """

    def __init__(
        self,
        stage: Stage,
        mode: str,
        at: datetime | None = None,
        collapse: bool = False,
    ):
        self.stage = stage
        self.mode = mode
        self.id = new_load_id()
        self.row_counts: dict[str, int] = {}
        self._at = at
        self._collapse = collapse
        self._is_recorded = False
        self._positions: dict[TableSpec, CursorPosition] = {}
        self._drafts: list[Draft] = []
        self._afresh: set[str] = set()

    def position(self, table: TableSpec) -> CursorPosition:
        """Save and return the cursor position from before this load.

        Rewrites call this first because they may drop the rows the position is derived from.
        """
        if table not in self._positions:
            stage = self.stage
            position = CursorPosition(table)
            if table.cursor and stage.has(table):
                bookmark = Bookmark(stage.store, stage.stored_name(table), table)
                position = bookmark.advance(stage.ledger.read())
            self._positions[table] = position
        return self._positions[table]

    def pending(self, table: TableSpec, source_df: DataFrame) -> DataFrame:
        """Return the source rows after the table's cursor, or all rows if it has no cursor."""
        return self.position(table).pending(source_df) if table.cursor else source_df

    def append(
        self, table: TableSpec, rows: DataFrame, key_ranges: KeyRanges | None = None
    ) -> int:
        """Append rows, adding any new columns. The cost depends only on the appended rows.

        Given `key_ranges` covering their keys, rows are range-partitioned for later key lookups.
        """
        layout = Layout(
            table.key if key_ranges else (), load_id=self.id, ranges=key_ranges
        )
        with self._counting(table) as (name, counter):
            self.stage.store.append(name, self._stamp(rows), counter, layout)
        return counter.count

    def repair(self, table: TableSpec, source_df: DataFrame) -> int:
        """Append only the source rows that are missing or different in the current-state view."""
        target_df, source_df = self._target(table, source_df)
        current_df = get_current_rows(
            target_df, self.stage.ledger.completed(), table.key
        )
        return self.append(table, find_rows_to_repair(source_df, current_df, table.key))

    def replace(self, table: TableSpec, rows: DataFrame) -> int:
        """Overwrite the table with `rows` and reset its cursor."""
        self._afresh.add(self.stage.stored_name(table))
        return self._draft(table, self._stamp(rows), Layout(load_id=self.id))

    def upsert(self, table: TableSpec, rows: DataFrame) -> int:
        """Deduplicate `rows` by key, replace all versions of matching keys, and insert new keys."""
        self.position(table)
        store = self.stage.store
        target_df, rows = self._target(table, rows)
        with self._counting(table) as (name, counter), CheckpointStore() as checkpoint:
            deduplicated_df = checkpoint(
                counter(self._stamp(merge.deduplicate_batch(rows, table)))
            )
            if self._collapse:
                merged_df = merge.upsert(
                    target_df, deduplicated_df, table.key, unique=True
                )
                self._drafts.append(
                    store.draft(name, merged_df, layout=Layout(table.key))
                )
            elif counter.count or not store.has(name):
                self._drafts.append(
                    store.draft_upsert(name, deduplicated_df, table.key)
                )
        return counter.count

    def keep_history(self, table: TableSpec, snapshot_df: DataFrame) -> int:
        """Merge a full snapshot into the table's SCD Type 2 history.

        Snapshots appended by earlier loads are also converted, each as of its load's end time.
        """
        _check_reserved_columns(
            snapshot_df, VALID_FROM, VALID_TO, LOADED_AT, SNAPSHOT_AT
        )
        self.position(table)
        target_df, snapshot_df = self._target(table, snapshot_df)
        history_df, appended_df = None, target_df
        if VALID_FROM in target_df.columns:
            is_versioned = col(VALID_FROM).isNotNull()
            version_columns = {VERSION_NO, CLOSED_BY} - set(snapshot_df.columns)
            history_df = target_df.filter(is_versioned)
            appended_df = target_df.filter(~is_versioned).drop(*version_columns)
        series = SnapshotSeries.single(self._stamp(snapshot_df), self._at or utc_now())
        with self._counting(table) as (name, counter), CheckpointStore() as checkpoint:
            if not self._collapse:
                prior_snapshots_df = with_load_time(
                    appended_df, self.stage.ledger.completed()
                )
                prior_series = SnapshotSeries.of(
                    prior_snapshots_df, LOADED_AT, [LOAD_ID], checkpoint
                )
                series = prior_series.without_hot_repeats(table.key).then(series)
            versions_df = compute_next_versions(history_df, series, table.key)
            self._drafts.append(
                draft_versions(self.stage.store, name, versions_df, counter)
            )
        return counter.count

    def synchronize(self, table: TableSpec, source_df: DataFrame) -> int:
        """Sync the table to the source with one row per key, soft-deleting keys the source lacks."""
        self.position(table)
        target_df, source_df = self._target(table, source_df)
        current_df = get_current_rows(
            target_df, self.stage.ledger.completed(), table.key
        ).drop(LOADED_AT)
        return self._draft(
            table,
            merge.synchronize(current_df, source_df, table.key, self.id),
            Layout(),
        )

    def replace_where(
        self, table: TableSpec, source_df: DataFrame, within: Column
    ) -> int:
        """Reload the rows that match the `within` predicate, leaving all others unchanged."""
        self.position(table)
        store = self.stage.store
        layout = Layout(table.key)
        target_df, source_df = self._target(table, source_df)
        with self._counting(table) as (name, counter), CheckpointStore() as checkpoint:
            batch_df = self._stamp(checkpoint(source_df.filter(within)))
            transform = partial(
                merge.replace_where, batch=batch_df, key=table.key, within=within
            )

            def get_affected_rows(rows: DataFrame) -> DataFrame:
                return rows.filter(within).unionByName(
                    filter_by_batch_keys(rows, batch_df, table.key)
                )

            if self._collapse or not self.stage.has(table):
                draft = store.draft(
                    name, transform(target_df, unique=True), counter, layout
                )
            else:
                if store.merges_in_ranges(name, batch_df):
                    transform, layout = partial(transform, in_ranges=True), Layout()
                draft = store.draft_change(
                    name, get_affected_rows, transform, counter, layout
                )
            self._drafts.append(draft)
        return counter.count

    def commit(self) -> None:
        """Record the load as completed, then publish the rewritten tables.

        In the reverse order, their new rows would still be uncommitted and readers would miss those
        keys. Only new tables, which have no existing keys, are published first.
        """
        rewrites = []
        for draft in self._drafts:
            if self.stage.store.has(draft.table):
                rewrites.append(draft)
            else:
                self.stage.publish(draft, afresh=True)
        self._record(drafts=_serialize_drafts(self._drafts, self._afresh))
        for draft in rewrites:
            self.stage.publish(draft, afresh=draft.table in self._afresh)
        logger.info("Load %s (%s) completed: %s", self.id, self.mode, self.row_counts)

    def __enter__(self) -> Load:
        return self

    def __exit__(self, exc_type, _exc_value, _traceback) -> None:
        if exc_type is None:
            self.commit()
        elif issubclass(exc_type, Exception):
            self._record(status=FAILED)
            for draft in self._drafts:
                self.stage.store.discard(draft)

    def _record(self, **entry_fields) -> None:
        if self._is_recorded:
            raise ValueError(f"The load {self.id} has ended already")
        self._is_recorded = True
        ended_at = self._at or utc_now()
        total_rows = sum(self.row_counts.values())
        self.stage.ledger.record(
            self.id, self.mode, ended_at, row_count=total_rows, **entry_fields
        )

    def _stamp(self, rows: DataFrame) -> DataFrame:
        _check_reserved_columns(rows, LOAD_ID)
        return rows.withColumn(LOAD_ID, lit(self.id))

    def _target(self, table: TableSpec, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the committed merge target and the incoming rows cast to its column types."""
        if not table.key:
            raise ValueError(f"{table.name} cannot be merged: it declares no key")
        if not self.stage.has(table):
            return self._stamp(rows).limit(0), rows
        target_df = self.stage.committed(table)
        if self._collapse:
            if VALID_FROM in target_df.columns:
                raise ValueError(
                    f"{table.name} is a history, which a load does not collapse"
                )
            target_df = self.stage.collapsed(table)
        return target_df, cast_to_stored_types(rows, target_df.schema)

    def _draft(self, table: TableSpec, df: DataFrame, layout: Layout) -> int:
        with self._counting(table) as (name, counter):
            self._drafts.append(self.stage.store.draft(name, df, counter, layout))
        return counter.count

    @contextmanager
    def _counting(self, table: TableSpec) -> Iterator[tuple[str, RowCounter]]:
        """Yield the table's stored name and a counter for the rows written with this load's ID.

        A second write to the same table is rejected because it would not see those rows.
        """
        if self._is_recorded or table.name in self.row_counts:
            raise ValueError(f"The load {self.id} can write no more to {table.name}")
        counter = RowCounter(col(LOAD_ID) == self.id)
        yield self.stage.stored_name(table), counter
        self.row_counts[table.name] = counter.count
