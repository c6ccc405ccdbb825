"""Base interface for table sources."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from stagewright.functions.literals import quote_identifier


def select_names(names: Iterable[str], include: Collection[str] | None) -> list[str]:
    """Filter names by `include`, ignoring unknown entries. Return all if it is empty or None."""
    return [name for name in names if not include or name in include]


class Source(ABC):
    """A set of named tables that can be listed, read and queried."""

    spark: SparkSession

    @abstractmethod
    def tables(self) -> list[str]:
        """Return the table names, excluding views."""

    def views(self) -> list[str]:
        return []

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read all rows of a table or view."""

    def primary_key(self, name: str) -> tuple[str, ...]:
        """Return the table's primary key columns, if the source declares any."""
        return ()

    def refresh(self) -> None:
        """Invalidate the session's cached table state to pick up changes from other writers."""

    def has(self, name: str) -> bool:
        return name in self.tables() or name in self.views()

    def scan(self, include: Collection[str] | None = None) -> dict[str, DataFrame]:
        """Return DataFrames keyed by table name, optionally filtered by `include`."""
        return {name: self.read(name) for name in select_names(self.tables(), include)}

    def query(self, sql: str) -> DataFrame:
        """Run a SQL query that references this source's tables by unqualified name.

        The tables are bound as CTEs for this query only, so the session catalog is not modified.
        """
        referenced = [
            name for name in self.tables() + self.views() if name.lower() in sql.lower()
        ]
        if not referenced:
            return self.spark.sql(sql)
        dfs = {
            f"table_{index}": self.read(name) for index, name in enumerate(referenced)
        }
        ctes = ", ".join(
            f"{quote_identifier(name)} AS (SELECT * FROM {{{placeholder}}})"
            for name, placeholder in zip(referenced, dfs)
        )
        escaped_sql = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} SELECT * FROM (\n{escaped_sql}\n)", **dfs)
