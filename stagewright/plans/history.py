"""Persist SCD Type 2 history. Closed versions go in separate files that are never rewritten."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from stagewright.files import CheckpointStore
from stagewright.functions.literals import timestamp_ntz_literal
from stagewright.operators.history import (
    SnapshotSeries,
    compute_next_versions,
    replace_open_versions,
)
from stagewright.spec import SNAPSHOT_AT, VALID_FROM, VALID_TO
from stagewright.stores.base import Draft, Layout, Store, WriteHook, noop_hook


def draft_versions(
    store: Store, name: str, versions: DataFrame, write_hook: WriteHook = noop_hook
) -> Draft:
    """Write a draft that keeps a table's closed versions and replaces the rest with `versions`."""
    is_open = col(VALID_TO).isNull()
    layout = Layout(apart=is_open)
    if not store.has(name) or VALID_TO not in store.read(name).columns:
        return store.draft(name, versions, write_hook, layout)
    transform = partial(replace_open_versions, versions=versions)
    return store.draft_change(
        name, lambda df: df.filter(is_open), transform, write_hook, layout
    )


def merge_snapshots(
    store: Store, name: str, snapshots_df: DataFrame, key: Sequence[str]
) -> None:
    """Merge any number of snapshots, identified by `snapshot_at`, into a history table in one step.

    Snapshots at or before the history's last change are already reflected and are skipped. A later
    snapshot that was previously merged was a no-op and remains one, so replays are idempotent.
    """
    history_df = store.read(name) if store.has(name) else None
    if history_df is not None:
        last_changed_at = history_df.agg(
            greatest(F.max(VALID_FROM), F.max(VALID_TO))
        ).first()[0]
        if last_changed_at is not None:
            snapshots_df = snapshots_df.filter(
                col(SNAPSHOT_AT) > timestamp_ntz_literal(last_changed_at)
            )
    with CheckpointStore() as checkpoint:
        series = SnapshotSeries.of(snapshots_df, spool=checkpoint)
        if series.count or history_df is None:
            store.publish(
                draft_versions(
                    store, name, compute_next_versions(history_df, series, key)
                )
            )
