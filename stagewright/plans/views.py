"""Views over staging tables. They are not materialized, so loads show up as they complete."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from stagewright.operators.merge import DELETED, LAST_CHANGE
from stagewright.plans.stage import Stage
from stagewright.sources.base import select_names
from stagewright.spec import VALID_FROM, VALID_TO, TableSpec

logger = logging.getLogger(__name__)


def current_view_name(table: TableSpec) -> str:
    return f"{table.name}_a"


def publish_actual_views(
    stage: Stage, tables: Sequence[TableSpec], include: Collection[str] | None = None
) -> list[str]:
    """Create `<table>_a` views that select each key's row from its latest completed load.

    Return the view names. Tables that have no key or were never loaded are skipped.
    """
    if not stage.ledger.exists():
        logger.warning(
            "No actual views were made: the stage has no ledger before its first load"
        )
        return []
    included = select_names((table.name for table in tables), include)
    selected = [t for t in tables if t.name in included and t.key and stage.has(t)]
    for table in selected:
        view = current_view_name(table)
        staging_table = stage.stored_name(table)
        comment = f"Current row of each key of {table.name}"
        stage.store.create_actual_view(
            view, staging_table, stage.ledger.name, table.key, comment
        )
    return [current_view_name(table) for table in selected]


def publish_open_view(stage: Stage, table: TableSpec) -> str:
    """Create `<table>_open` over an SCD Type 2 table in a `Dataset`, excluding deleted keys."""
    condition = f"{VALID_FROM} IS NOT NULL AND {VALID_TO} IS NULL"
    return _publish_filtered_view(stage, table, "open", condition)


def publish_live_view(stage: Stage, table: TableSpec) -> str:
    """Create `<table>_live` over a synced table in a `Dataset`, excluding soft-deleted rows."""
    return _publish_filtered_view(
        stage, table, "live", f"{LAST_CHANGE} IS DISTINCT FROM '{DELETED}'"
    )


def _publish_filtered_view(
    stage: Stage, table: TableSpec, suffix: str, condition: str
) -> str:
    view = f"{table.name}_{suffix}"
    staging_table = stage.store.qualified(stage.stored_name(table))
    comment = f"The {suffix} rows of {table.name}"
    stage.store.create_view(
        view, f"SELECT * FROM {staging_table} WHERE {condition}", comment
    )
    return view
