"""Resources: user-defined row producers, each loaded into its own table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from stagewright.operators.schema import apply_type_hints
from stagewright.sources.base import Source
from stagewright.sources.loose_records import Extractor, extract_rows
from stagewright.spec import TableSpec
from stagewright.stores.jdbc import JdbcDatabase

POLICIES = ("append", "replace", "merge")


@dataclass(frozen=True)
class Resource:
    """A target table, the function that produces its rows, and its write policy.

    `policy` is 'append', 'replace' or 'merge'. A merge upserts if the table has a cursor and keeps
    SCD Type 2 history otherwise. `hints` override column types; rows with a value that cannot be
    cast are written to the quarantine table.
    """

    table: TableSpec
    produce: Callable[[], DataFrame]
    policy: str = "append"
    hints: Mapping[str, DataType | str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.policy not in POLICIES:
            raise ValueError(
                f"Unknown write policy {self.policy!r}; expected one of {POLICIES}"
            )
        if self.policy == "merge" and not self.table.key:
            raise ValueError(f"{self.table.name} cannot be merged: it declares no key")

    def rows(self) -> DataFrame:
        return apply_type_hints(self.produce(), self.hints)


def table_resource(
    source: Source, table: TableSpec, policy: str = "append"
) -> Resource:
    """Create a resource that reads all rows of the source table with the same name."""
    return Resource(table, lambda: source.read(table.name), policy)


def query_resource(
    source: Source,
    name: str,
    sql: str,
    policy: str = "replace",
    hints: Mapping[str, DataType | str] | None = None,
) -> Resource:
    """Create a resource from a Spark SQL query that uses unqualified source table names."""
    return Resource(TableSpec(name), lambda: source.query(sql), policy, hints or {})


def database_query_resource(
    database: JdbcDatabase,
    name: str,
    sql: str,
    policy: str = "replace",
    hints: Mapping[str, DataType | str] | None = None,
    partition_column: str | None = None,
) -> Resource:
    """Create a resource from a JDBC pushdown query; see `JdbcDatabase.native_query`."""
    run_query = partial(database.native_query, sql, partition_column)
    return Resource(TableSpec(name), run_query, policy, hints or {})


def generator_resource(
    table: TableSpec,
    splits: DataFrame,
    extract: Extractor,
    policy: str = "append",
    hints: Mapping[str, DataType | str] | None = None,
    batch_rows: int = 10_000,
) -> Resource:
    """Create a resource from a Python generator of dicts, preserving undeclared fields.

    Declared columns and `hints` use their specified types; other column types are inferred from
    all records. Records that cannot be serialized or cast are written to the quarantine table.

    `extract` runs on the executors, once per row of `splits` (e.g. an API page, a file or a key
    range). It may be retried after a failure, so it must have no side effects.
    """
    types = {column.name: column.data_type for column in table.fields} | dict(
        hints or {}
    )
    return Resource(
        table, lambda: extract_rows(splits, extract, types, batch_rows), policy
    )
