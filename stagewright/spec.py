"""Table specifications: columns, primary keys, cursors and foreign keys.

Spark schemas have no keys or defaults, so the additional table metadata that a load needs is
declared here. Operators are driven by these specs and contain no table-specific logic.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, StructField, StructType

# Metadata columns that loads add to a table or derive for it.
LOAD_ID = "load_id"
LOADED_AT = "loaded_at"
VALID_FROM = "valid_from"
VALID_TO = "valid_to"
SNAPSHOT_AT = "snapshot_at"

# Load statuses in the ledger. Only rows from COMPLETED loads are visible.
COMPLETED = 0
FAILED = 1
WITHDRAWN = -1

# Load modes in the ledger. Only an INCREMENTAL load advances a cursor.
INITIAL = "initial"
INCREMENTAL = "incremental"
FULL = "full"
STREAM = "stream"
CURSOR_RESET = "cursor_reset"


def quarantine_name(name: str) -> str:
    """Return the name of the quarantine table for a table's rejected or removed rows."""
    return f"{name}_quarantine"


@dataclass(frozen=True)
class Field:
    """A column definition. With `defaults_to_now`, an omitted value defaults to the insert time."""

    name: str
    data_type: DataType
    comment: str = ""
    required: bool = False
    defaults_to_now: bool = False


@dataclass(frozen=True)
class Cursor:
    """Change detection settings for incremental loads.

    `expression` is SQL over the table's columns; rows where it is null are never extracted.
    `lookback` rereads a window below the watermark on every run, to catch transactions that commit
    long after timestamping their rows. `day_column` is a file source's partition column holding
    the cursor's date. It enables partition pruning, since Spark cannot skip Parquet data based on
    a TIMESTAMP_NTZ filter alone.
    """

    expression: str
    lookback: timedelta | int | None = None
    day_column: str | None = None

    @property
    def value(self) -> Column:
        return expr(self.expression)


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must reference a parent table's primary key."""

    column: str
    parent: TableSpec

    @property
    def parent_key(self) -> str:
        (name,) = self.parent.key
        return name


@dataclass(frozen=True)
class TableSpec:
    """The table metadata used by loads. A full load requires only the name."""

    name: str
    key: tuple[str, ...] = ()
    cursor: Cursor | None = None
    fields: tuple[Field, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    comment: str = ""

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        """The declared non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def supplied_columns(self) -> list[str]:
        """The required non-key columns with no default, which every write must provide."""
        return [
            field.name
            for field in self.fields
            if field.required
            and not field.defaults_to_now
            and field.name not in self.key
        ]

    @property
    def schema(self) -> StructType:
        """The schema with column comments. All are nullable, as Parquet enforces no constraints."""
        return StructType(
            [
                StructField(
                    field.name,
                    field.data_type,
                    metadata={"comment": field.comment} if field.comment else None,
                )
                for field in self.fields
            ]
        )
