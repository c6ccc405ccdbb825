"""Load entire sources by mode and strategy, as a set of resources, or one table at a time."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stagewright.files import CheckpointStore
from stagewright.operators.schema import ERROR_COLUMN
from stagewright.plans.stage import Load, Stage
from stagewright.session import run_in_parallel
from stagewright.sources.base import Source, select_names
from stagewright.sources.resources import Resource, table_resource
from stagewright.spec import FULL, INCREMENTAL, INITIAL, TableSpec, quarantine_name

logger = logging.getLogger(__name__)

MODES = (INITIAL, INCREMENTAL)
STRATEGIES = ("append", "merge")


@dataclass(frozen=True)
class LoadReport:
    """The result of a load: the number of rows loaded per table, or the error if it failed."""

    load_id: str
    applied: str
    row_counts: dict[str, int]
    error: Exception | None = None


def discover_tables(
    source: Source,
    declared_tables: Sequence[TableSpec] = (),
    include: Collection[str] | None = None,
) -> list[TableSpec]:
    """Return a spec for each source table, inferring it from source metadata if not declared."""
    table_names = source.tables()
    specs_by_name = {table.name: table for table in declared_tables}
    if unknown_names := sorted(set(include or ()) - set(table_names)):
        raise ValueError(f"The source has no tables named {unknown_names}")
    return [
        specs_by_name.get(name) or TableSpec(name, source.primary_key(name))
        for name in select_names(table_names, include)
    ]


def _write_resource(load: Load, resource: Resource) -> None:
    table, df = resource.table, resource.rows()
    with CheckpointStore() as checkpoint:
        if ERROR_COLUMN in df.columns:
            df = _quarantine_invalid_rows(load, resource, checkpoint(df))
        if resource.policy == "replace":
            load.replace(table, df)
            return
        merge = load.upsert if table.cursor else load.keep_history
        write = load.append if resource.policy == "append" else merge
        write(table, load.pending(table, df) if load.mode == INCREMENTAL else df)


def _quarantine_invalid_rows(
    load: Load, resource: Resource, df: DataFrame
) -> DataFrame:
    """Write invalid rows to the quarantine table in the same load and return the valid rows."""
    quarantine_table = TableSpec(quarantine_name(resource.table.name))
    is_valid = col(ERROR_COLUMN).isNull()
    invalid_df = df.filter(~is_valid).select(f"{ERROR_COLUMN}.*")
    if load.stage.has(quarantine_table) or not invalid_df.isEmpty():
        (load.replace if resource.policy == "replace" else load.append)(
            quarantine_table, invalid_df
        )
    return df.filter(is_valid).drop(ERROR_COLUMN)


def load_resources(
    stage: Stage,
    resources: Sequence[Resource],
    mode: str = FULL,
    at: datetime | None = None,
    collapse: bool = False,
) -> LoadReport:
    """Write resources in parallel as a single load, each with its own write policy.

    Only incremental loads read and advance cursors. Rows that do not match their resource's types
    go to `<table>_quarantine`, which is counted in the report like any other table.
    """
    with stage.begin(mode, at, collapse) as load:
        run_in_parallel(
            stage.spark, lambda resource: _write_resource(load, resource), resources
        )
    return LoadReport(load.id, mode, load.row_counts)


def run_load(
    source: Source,
    stage: Stage,
    mode: str = INITIAL,
    strategy: str = "append",
    *,
    tables: Sequence[TableSpec] = (),
    include: Collection[str] | None = None,
    at: datetime | None = None,
    collapse: bool = False,
) -> LoadReport:
    """Load the source's tables, using any keys and cursors declared in `tables`.

    - `initial` drops the staged rows and cursors and copies all rows, regardless of strategy.
    - `incremental` with `append` appends the rows after each cursor, or all rows if there is none.
    - `incremental` with `merge` upserts the rows after each cursor and maintains SCD Type 2 history
      for tables without one. With `collapse`, it also drops older versions left by earlier appends.

    Arguments are validated before anything is written.
    """
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; expected one of {MODES}")
    if strategy not in STRATEGIES:
        raise ValueError(f"Unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    policy, strategy = (
        ("replace", "append") if mode == INITIAL else (strategy, strategy)
    )
    discovered_tables = discover_tables(source, tables, include)
    resources = [table_resource(source, table, policy) for table in discovered_tables]
    report = load_resources(stage, resources, mode, at, collapse)
    return LoadReport(report.load_id, f"{mode}:{strategy}", report.row_counts)


def append_table_by_table(
    source: Source,
    stage: Stage,
    tables: Sequence[TableSpec],
    audit: Callable[[TableSpec, Load], None] | None = None,
) -> dict[str, LoadReport]:
    """Append each table in full as a separate load, in order, continuing after failures.

    `audit` is called after each load's rows are written but before commit. It can reject the load
    by raising an exception.
    """
    reports = {}
    for table in tables:
        load, failure = stage.begin(FULL), None
        try:
            with load:
                load.append(table, source.read(table.name))
                if audit:
                    audit(table, load)
        except Exception as error:
            logger.error("Loading %s failed: %s", table.name, error)
            failure = error
        reports[table.name] = LoadReport(load.id, FULL, load.row_counts, failure)
    return reports
