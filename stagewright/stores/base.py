"""Base interface for writable table stores."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from stagewright.functions.literals import create_local_df
from stagewright.operators.key_ranges import KeyRanges
from stagewright.sources.base import Source
from stagewright.spec import LOAD_ID, TableSpec

# Applied to a DataFrame immediately before it is written.
WriteHook = Callable[[DataFrame], DataFrame]
Transform = Callable[[DataFrame], DataFrame]


def noop_hook(rows: DataFrame) -> DataFrame:
    return rows


class RowCounter:
    """A write hook that counts written rows matching a condition, without a second pass."""

    def __init__(self, condition: Column):
        self._metric = count_if(condition).alias("rows")
        self._observation = Observation()

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self._observation, self._metric)

    @property
    def count(self) -> int:
        return self._observation.get["rows"]


@dataclass(frozen=True)
class Draft:
    """Uncommitted table data, written to `location` but not yet visible to readers.

    It overwrites the whole table or, if `upsert_key` is set, is upserted on that key.
    For tables with a storage location, `replaces` is the table's location when the draft was
    created, and `drops` lists the columns it had then that are missing from the draft.
    """

    table: str
    location: str
    schema: StructType
    upsert_key: Sequence[str] = ()
    replaces: str = ""
    drops: Sequence[str] = ()


class Layout(NamedTuple):
    """File layout hints that let later reads scan fewer files. They do not affect results.

    Files are range-partitioned by `key`, and rows with different `apart` values go to separate
    files. `load_id` is the load ID shared by all rows, if any, and `ranges` cover all their keys.
    """

    key: Sequence[str] = ()
    apart: Column | None = None
    load_id: str | None = None
    ranges: KeyRanges | None = None


DEFAULT_LAYOUT = Layout()


class Bucketing(NamedTuple):
    """A bucket count and bucketing key. Rows with the same key are stored in the same bucket."""

    buckets: int
    key: tuple[str, ...]


class Store(Source):
    """A writable source. It assumes a single writer at a time.

    Tables are never overwritten in place. New data is written to a separate location as a draft
    and then published atomically, so a job can read the table it is rewriting, and a failed job
    leaves the table unchanged.
    """

    @abstractmethod
    def append(
        self,
        name: str,
        rows: DataFrame,
        hook: WriteHook = noop_hook,
        layout: Layout = DEFAULT_LAYOUT,
    ) -> None:
        """Append rows, first creating the table or adding missing columns as needed."""

    @abstractmethod
    def draft(
        self,
        name: str,
        rows: DataFrame,
        hook: WriteHook = noop_hook,
        layout: Layout = DEFAULT_LAYOUT,
    ) -> Draft:
        """Write a draft that overwrites the whole table when published."""

    @abstractmethod
    def draft_upsert(self, name: str, winners: DataFrame, key: Sequence[str]) -> Draft:
        """Write a draft that upserts `winners` into the table on `key`."""

    def merges_in_ranges(self, name: str, batch: DataFrame) -> bool:
        """Return whether to merge this batch with `in_ranges` and write the result as is."""
        return False

    def draft_change(
        self,
        name: str,
        select_affected: Transform,
        transform: Transform,
        hook: WriteHook = noop_hook,
        layout: Layout = DEFAULT_LAYOUT,
    ) -> Draft:
        """Write a draft that modifies a subset of a table's rows.

        `select_affected` selects the stored rows that may change. `transform` receives those rows,
        plus any others colocated with them, and returns their replacements.
        """
        return self.draft(name, transform(self.read(name)), hook, layout)

    @abstractmethod
    def awaits(self, draft: Draft) -> bool:
        """Return whether a draft, possibly from a crashed process, is not yet fully published."""

    @abstractmethod
    def publish(self, draft: Draft) -> None:
        """Commit a draft, making it visible to readers of the table."""

    @abstractmethod
    def discard(self, draft: Draft) -> None:
        """Delete a draft written by this instance that will not be published."""

    @abstractmethod
    def empty(self, name: str) -> None:
        """Truncate a table, keeping its definition."""

    @abstractmethod
    def drop_table(self, name: str) -> None:
        """Drop a table if it exists."""

    @abstractmethod
    def create_actual_view(
        self,
        name: str,
        staging_table: str,
        ledger_table: str,
        key: Sequence[str],
        comment: str,
    ) -> None:
        """Create or replace a view that selects each key's row from its latest completed load."""

    @abstractmethod
    def drop_view(self, name: str) -> None:
        """Drop a view if it exists."""

    def recreate(self, comment: str = "") -> None:
        """Reset the store by dropping all views and tables."""
        for view in self.views():
            self.drop_view(view)
        for table in self.tables():
            self.drop_table(table)

    def declare(
        self,
        name: str,
        schema: StructType,
        comment: str = "",
        bucketing: Bucketing | None = None,
    ) -> None:
        """Create an empty table, with the comment and bucketing if the store supports them."""
        self.append(name, create_local_df(self.spark, [], schema))

    def declare_table(self, table: TableSpec) -> None:
        """Create an empty table, with its constraints and defaults if the store enforces them."""
        self.declare(table.name, table.schema, table.comment)

    def read_loads(self, name: str, load_ids: Collection[str]) -> DataFrame:
        """Read the rows of a staging table that have the given load IDs."""
        return self.read(name).filter(col(LOAD_ID).isin(list(load_ids)))

    def read_ranges(self, name: str, ranges: KeyRanges) -> DataFrame:
        """Read the rows within the given key ranges."""
        return self.read(name).filter(ranges.condition)

    def replace(self, name: str, rows: DataFrame, hook: WriteHook = noop_hook) -> None:
        """Overwrite the table with the given rows."""
        self.publish(self.draft(name, rows, hook))

    def clear(self) -> None:
        """Truncate all tables, including metadata tables, keeping definitions and views."""
        for name in self.tables():
            self.empty(name)
