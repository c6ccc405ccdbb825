"""Change tracking: SCD Type 2 history, version history and change feeds.

A *snapshot* is a full copy of a table. A key missing from a snapshot has been deleted, unlike one
missing from an incremental (cursor-based) load. Windows in this module are partitioned by key, with
one row per snapshot or load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    raise_error,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructField

from stagewright.files import Materializer, materialize
from stagewright.functions.compare import (
    differing_fields,
    field_equals,
    all_fields_equal,
)
from stagewright.functions.literals import columns, timestamp_ntz_literal
from stagewright.functions.times import seconds_between
from stagewright.operators.actuals import RECENCY_COLUMNS, with_load_time
from stagewright.operators.joins import broadcast_if_small
from stagewright.operators.schema import union_by_name
from stagewright.operators.skew import without_hot_repeats
from stagewright.spec import LOADED_AT, LOAD_ID, SNAPSHOT_AT, VALID_FROM, VALID_TO

VERSION_NO = "version_no"
CLOSED_BY = "closed_by"

# Snapshot metadata on each row: sequence number, timestamp and the next snapshot's timestamp.
_STATE = "_state"
_AT = "_at"
_NEXT_AT = "_next_at"
_METADATA_COLUMNS = (
    _STATE,
    _AT,
    _NEXT_AT,
    LOAD_ID,
    LOADED_AT,
    SNAPSHOT_AT,
    VALID_FROM,
    VALID_TO,
)

# Snapshot metadata has one row per snapshot; this limit fits about two million rows.
_SNAPSHOT_LIST_BROADCAST_BYTES = 32 * 2**20


def _join_snapshot_metadata(
    df: DataFrame, metadata: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join materialized metadata. If it is too large to broadcast, no snapshot is a hot key."""
    joined = df.join(
        broadcast_if_small(metadata, _SNAPSHOT_LIST_BROADCAST_BYTES), list(on)
    )
    return joined.select(columns(dict.fromkeys([*df.columns, *metadata.columns])))


@dataclass(frozen=True)
class SnapshotSeries:
    """Consecutive snapshots of a table: their rows, the snapshot count and the first timestamp."""

    rows: DataFrame
    count: int
    first_time: Column

    @classmethod
    def of(
        cls,
        df: DataFrame,
        time_col: str = SNAPSHOT_AT,
        tie_break: Sequence[str] = (),
        spool: Materializer = materialize,
    ) -> SnapshotSeries:
        """Build a series with one snapshot per distinct `time_col` and `tie_break` combination."""
        order = [time_col, *tie_break]
        observation = Observation()
        window = Window.orderBy(*order)
        snapshot_cols = {
            _STATE: row_number().over(window),
            _NEXT_AT: lead(time_col).over(window),
        }
        metrics = F.count("*").alias("count"), F.min(time_col).cast("string").alias(
            "first"
        )
        metadata = spool(
            df.select(*order)
            .distinct()
            .withColumns(snapshot_cols)
            .observe(observation, *metrics)
        )
        numbered_df = _join_snapshot_metadata(df, metadata, order).withColumnRenamed(
            time_col, _AT
        )
        first_time = lit(observation.get["first"]).cast(df.schema[time_col].dataType)
        return cls(numbered_df, observation.get["count"], first_time)

    @classmethod
    def single(cls, df: DataFrame, time: datetime) -> SnapshotSeries:
        """Build a series from a single snapshot, which may be empty."""
        snapshot_cols = {
            _STATE: lit(1),
            _AT: timestamp_ntz_literal(time),
            _NEXT_AT: lit(None).cast("timestamp_ntz"),
        }
        return cls(df.withColumns(snapshot_cols), 1, timestamp_ntz_literal(time))

    def without_hot_repeats(self, key: Sequence[str]) -> SnapshotSeries:
        """Deduplicate hot-key rows in snapshots that may contain duplicates, e.g. from appends."""
        return (
            replace(self, rows=without_hot_repeats(self.rows, key))
            if self.count
            else self
        )

    def then(self, later: SnapshotSeries) -> SnapshotSeries:
        if not self.count:
            return later
        earlier_df = self.rows.withColumn(
            _NEXT_AT, coalesce(_NEXT_AT, later.first_time)
        )
        later_df = later.rows.withColumn(_STATE, col(_STATE) + self.count)
        return SnapshotSeries(
            union_by_name([earlier_df, later_df]),
            self.count + later.count,
            self.first_time,
        )


def _tracked_fields(df: DataFrame, key: Sequence[str]) -> list[StructField]:
    """Return the fields tracked for changes: all except key and metadata columns."""
    return [
        field for field in df.schema if field.name not in (*key, *_METADATA_COLUMNS)
    ]


def _values_struct(fields: Sequence[StructField]) -> Column:
    return struct(*columns(field.name for field in fields))


def _find_unchanged_runs(
    df: DataFrame, snapshots: SnapshotSeries, key: Sequence[str], numbered: bool
) -> DataFrame:
    """Return the first row of each maximal run of consecutive snapshots where a key is unchanged.

    This gaps-and-islands query needs one shuffle for any number of snapshots, because the first row
    of a run also carries the end of the previous run.
    """
    tracked = _tracked_fields(snapshots.rows, key)
    snapshot_no = col(_STATE)
    prev = col("_before")
    key_window = Window.partitionBy(*columns(key)).orderBy(snapshot_no)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_unchanged = all_fields_equal(_values_struct(tracked), prev, tracked)
    conflict_error = raise_error(
        "A full copy of the table holds one key twice, with different values"
    )
    is_run_start = (
        when(prev.isNull() | (prev[_STATE] < snapshot_no - 1), True)
        .when(is_unchanged, False)
        .when(prev[_STATE] == snapshot_no, conflict_error)
        .otherwise(True)
    )
    snapshot_fields = [df.schema[_STATE], df.schema[_NEXT_AT]]
    window_cols = {
        "_before": lag(_values_struct([*snapshot_fields, *tracked])).over(key_window),
        "_last_seen": F.max(_values_struct(snapshot_fields)).over(unbounded_window),
    }

    def get_run_end_value(name: str) -> Column:
        has_next_run = lead(snapshot_no).over(key_window).isNotNull()
        end_value = when(has_next_run, lead(prev[name]).over(key_window))
        return end_value.otherwise(col("_last_seen")[name])

    closing_snapshot_no = get_run_end_value(_STATE) + 1
    version_cols = {VALID_TO: get_run_end_value(_NEXT_AT)}
    if numbered:
        close_reason = when(
            lead(snapshot_no).over(key_window) == closing_snapshot_no, "changed"
        )
        version_cols[VERSION_NO] = row_number().over(key_window)
        version_cols[CLOSED_BY] = close_reason.when(
            closing_snapshot_no <= snapshots.count, "deleted"
        )
    versions = (
        df.withColumns(window_cols).filter(is_run_start).withColumns(version_cols)
    )
    return versions.drop(_STATE, _NEXT_AT, *window_cols)


def _to_open_versions(snapshots: SnapshotSeries) -> DataFrame:
    return snapshots.rows.withColumn(VALID_FROM, col(_AT)).drop(_AT)


def build_history(snapshots: SnapshotSeries, key: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with one row per version, valid in `[valid_from, valid_to)`.

    `version_no` numbers each key's versions, and `closed_by` is 'changed' or 'deleted'. Both
    `closed_by` and `valid_to` are null while a version is open. A key or value that reappears opens
    a new version.
    """
    return _find_unchanged_runs(
        _to_open_versions(snapshots), snapshots, key, numbered=True
    )


def compute_next_versions(
    history: DataFrame | None, snapshots: SnapshotSeries, key: Sequence[str]
) -> DataFrame:
    """Compute the rows that replace a history's open versions after applying new snapshots.

    `version_no` and `closed_by` are maintained if the history has them. Numbering continues from
    each key's closed versions, of which only the key columns and version numbers are read.
    """
    if history is None:
        return _find_unchanged_runs(
            _to_open_versions(snapshots), snapshots, key, numbered=False
        )
    is_open = col(VALID_TO).isNull()
    numbered = (
        VERSION_NO in history.columns and VERSION_NO not in snapshots.rows.columns
    )
    open_df = history.filter(is_open).withColumns(
        {_STATE: lit(0), _NEXT_AT: snapshots.first_time}
    )
    versions = _find_unchanged_runs(
        union_by_name([open_df, _to_open_versions(snapshots)]), snapshots, key, numbered
    )
    if not numbered:
        return versions
    offsets = (
        history.filter(~is_open)
        .groupBy(columns(key))
        .agg(F.max(VERSION_NO).alias("_closed"))
    )
    version_no = col(VERSION_NO) + coalesce("_closed", lit(0))
    renumbered = versions.join(offsets, list(key), "left").withColumn(
        VERSION_NO, version_no
    )
    return renumbered.select(columns(versions.columns))


def replace_open_versions(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Replace the open versions in a history, or any subset of one, with `versions`."""
    return union_by_name([history.filter(col(VALID_TO).isNotNull()), versions])


def extend_history(
    history: DataFrame | None, snapshots: SnapshotSeries, key: Sequence[str]
) -> DataFrame:
    """Apply new snapshots to an SCD Type 2 history. Closed versions are not shuffled."""
    versions = compute_next_versions(history, snapshots, key)
    return versions if history is None else replace_open_versions(history, versions)


def build_change_feed(
    snapshots: SnapshotSeries, key: Sequence[str], cursor: str
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots.

    Each row has the new values, or the last known values for a delete. Updates also include
    `changed_columns` and `cursor_advanced`, which indicates whether an incremental load could have
    detected the change.
    """
    tracked = _tracked_fields(snapshots.rows, key)
    snapshot_no = col(_STATE)
    prev = col("_before")
    curr = _values_struct(tracked)
    key_window = Window.partitionBy(*columns(key)).orderBy(snapshot_no)
    window_cols = {
        "_before": lag(curr).over(key_window),
        "_arrives": lag(snapshot_no, 1, 0).over(key_window) < snapshot_no - 1,
        "_leaves": lead(snapshot_no, 1, snapshots.count + 1).over(key_window)
        > snapshot_no + 1,
    }
    has_changed = prev.isNotNull() & ~all_fields_equal(prev, curr, tracked)
    change_types = array(
        when(col("_arrives"), "insert").when(has_changed, "update"),
        when(col("_leaves"), "delete"),
    )
    change_type = col("change_type")
    is_update = change_type == "update"
    cursor_advanced = curr[cursor].isNotNull() & (
        prev[cursor].isNull() | (prev[cursor] < curr[cursor])
    )
    return (
        snapshots.rows.withColumns(window_cols)
        .withColumn("change_type", explode(change_types))
        .filter(change_type.isNotNull())
        .select(
            when(change_type == "delete", col(_NEXT_AT))
            .otherwise(col(_AT))
            .alias(SNAPSHOT_AT),
            *columns(key),
            change_type,
            *columns(field.name for field in tracked),
            when(is_update, differing_fields(prev, curr, tracked)).alias(
                "changed_columns"
            ),
            when(is_update, cursor_advanced).alias("cursor_advanced"),
        )
    )


def compute_lookback_coverage(
    snapshots: SnapshotSeries,
    key: Sequence[str],
    cursor: str,
    lookback_hours: Sequence[int],
) -> DataFrame:
    """For each lookback, count the updates an incremental load of every snapshot would capture.

    Each load's watermark is the maximum cursor across earlier snapshots. An update whose cursor is
    unchanged or null is missed regardless of the lookback.
    """
    snapshot_no = col(_STATE)
    cursor_value = col(cursor)
    prev = col("_before")
    preceding_window = Window.orderBy(snapshot_no).rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_cursors = snapshots.rows.groupBy(snapshot_no).agg(
        F.max(cursor_value).alias("_greatest")
    )
    watermarks = materialize(
        max_cursors.select(
            snapshot_no, F.max("_greatest").over(preceding_window).alias("_mark")
        )
    )
    watermark = coalesce("_mark", timestamp_ntz_literal(datetime.min))

    tracked = _tracked_fields(snapshots.rows, key)
    key_window = Window.partitionBy(*columns(key)).orderBy(snapshot_no)
    lagged_row = lag(_values_struct([snapshots.rows.schema[_STATE], *tracked])).over(
        key_window
    )
    is_update = (prev[_STATE] == snapshot_no - 1) & ~all_fields_equal(
        prev, _values_struct(tracked), tracked
    )
    lag_seconds = when(
        ~cursor_value.eqNullSafe(prev[cursor]), seconds_between(cursor_value, watermark)
    )
    coverage_stats = [
        struct(
            lit(lookback).alias("lookback_hours"),
            F.count("*").alias("updates"),
            count_if(lag_seconds <= lookback * 3600).alias("caught"),
            count_if(lag_seconds > lookback * 3600).alias("too_late"),
            count_if(lag_seconds.isNull()).alias("unstamped"),
        )
        for lookback in lookback_hours
    ]
    watermarked_df = _join_snapshot_metadata(snapshots.rows, watermarks, [_STATE])
    updates = watermarked_df.withColumn("_before", lagged_row).filter(is_update)
    return updates.agg(array(*coverage_stats).alias("options")).select(
        inline("options")
    )


def _with_previous_row(
    staged: DataFrame, loads: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Deduplicate by key and load, and add the key's row from its previous load as `_before`."""
    df = with_load_time(without_hot_repeats(staged, key), loads)
    key_window = Window.partitionBy(*columns(key)).orderBy(*RECENCY_COLUMNS)
    prev = lag(
        _values_struct([staged.schema[LOAD_ID], *_tracked_fields(staged, key)])
    ).over(key_window)
    is_duplicate = col("_before")[LOAD_ID].eqNullSafe(col(LOAD_ID))
    return df.withColumn("_before", prev).filter(~is_duplicate)


def build_version_history(
    staged: DataFrame, loads: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return new or changed staged rows as numbered versions, each valid until the key's next one.

    Incremental loads are partial, so a key missing from a load does not close its version.
    """
    tracked = _tracked_fields(staged, key)
    prev = col("_before")
    key_window = Window.partitionBy(*columns(key)).orderBy(*RECENCY_COLUMNS)
    return (
        _with_previous_row(staged, loads, key)
        .filter(
            prev.isNull() | ~all_fields_equal(prev, _values_struct(tracked), tracked)
        )
        .select(
            *columns(key),
            row_number().over(key_window).alias("version_no"),
            *columns(field.name for field in tracked),
            LOAD_ID,
            col(LOADED_AT).alias(VALID_FROM),
            lead(LOADED_AT).over(key_window).alias(VALID_TO),
        )
    )


def count_changes_per_load(
    staged: DataFrame,
    loads: DataFrame,
    key: Sequence[str],
    count_aliases: Mapping[str, str],
    cursor: str,
) -> DataFrame:
    """Count the keys in each load that are new, changed, changed only in the cursor, or unchanged.

    `count_aliases` maps each compared column to the name of its output count column.
    """
    staged = staged.select(columns([*key, *count_aliases, cursor, LOAD_ID]))
    prev = col("_before")
    curr = _values_struct(_tracked_fields(staged, key))
    has_prev = prev.isNotNull()
    same_values = has_prev & all_fields_equal(
        prev, curr, [staged.schema[name] for name in count_aliases]
    )
    same_cursor = field_equals(prev, curr, staged.schema[cursor])
    return (
        _with_previous_row(staged, loads, key)
        .groupBy(LOAD_ID)
        .agg(
            F.count("*").alias("key_count"),
            count_if(~has_prev).alias("new_keys"),
            *(
                count_if(
                    has_prev & ~field_equals(prev, curr, staged.schema[name])
                ).alias(alias)
                for name, alias in count_aliases.items()
            ),
            count_if(same_values & ~same_cursor).alias("stamp_only"),
            count_if(same_values & same_cursor).alias("unchanged"),
        )
    )
