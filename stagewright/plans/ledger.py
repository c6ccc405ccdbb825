"""The load ledger: a commit log with one entry per load, written only after the load's data.

A staged row is visible only while the ledger lists its load as completed. That single entry makes
a load of any size atomic for readers.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, when
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from stagewright.functions.literals import (
    columns,
    create_local_df,
    timestamp_ntz_literal,
)
from stagewright.operators.actuals import LEDGER_BROADCAST_BYTES, completed_loads
from stagewright.operators.joins import broadcast_if_small
from stagewright.operators.schema import conform_to_schema
from stagewright.spec import COMPLETED, LOAD_ID, WITHDRAWN, Field, TableSpec
from stagewright.stores.base import Store

LEDGER = TableSpec(
    name="stage_loads",
    key=(LOAD_ID,),
    fields=(
        Field(LOAD_ID, StringType(), "The stamp on the load's rows, never used twice"),
        Field("load_mode", StringType(), "What kind of load it was"),
        Field("status", IntegerType(), "0 if the load is completed"),
        Field("inserted_at", TimestampNTZType(), "When the load ended"),
        Field("row_count", LongType(), "The rows that it stamped, in all tables"),
        Field(
            "rewrote",
            BooleanType(),
            "Whether it replaced rows, and so cannot be withdrawn",
        ),
        Field(
            "drafts", StringType(), "The rewritten tables that it publishes, as JSON"
        ),
    ),
    comment="One entry per load",
)

# Each entry is written to its own file. At this threshold, the files are compacted into one.
_MAX_FILES = 64


class Ledger:
    """Reads and writes a store's ledger table."""

    def __init__(self, store: Store, name: str = LEDGER.name):
        self.store = store
        self.name = name

    def exists(self) -> bool:
        return self.store.has(self.name)

    def read(self) -> DataFrame:
        """Return all entries, or an empty DataFrame before the first load."""
        if not self.exists():
            return create_local_df(self.store.spark, [], LEDGER.schema)
        return self.store.read(self.name)

    def completed(self, until: datetime | None = None) -> DataFrame:
        return completed_loads(self.read(), until=until)

    def annotate(
        self, staged_df: DataFrame, *ledger_columns: Column | str
    ) -> DataFrame:
        """Left join ledger columns onto staged rows. They are null for loads with no entry."""
        entries_df = broadcast_if_small(
            self.read().select(LOAD_ID, *ledger_columns), LEDGER_BROADCAST_BYTES
        )
        joined_df = staged_df.join(entries_df, LOAD_ID, "left")
        return joined_df.select(columns([*staged_df.columns, *entries_df.columns[1:]]))

    def record(
        self,
        load_id: str,
        mode: str,
        at: datetime,
        status: int = COMPLETED,
        row_count: int = 0,
        drafts: str | None = None,
    ) -> None:
        """Append an entry, keeping `inserted_at` strictly increasing even under clock skew."""
        # The ledger has only one row per load, so a single partition is enough.
        entries_df = self.read().coalesce(1)
        ended_at = greatest(
            timestamp_ntz_literal(at),
            F.max("inserted_at") + lit(timedelta(microseconds=1)),
        )
        values = zip(
            (load_id, mode, status, ended_at, row_count, bool(drafts), drafts),
            LEDGER.fields,
        )
        new_entry_df = entries_df.agg(
            *(lit(value).cast(f.data_type).alias(f.name) for value, f in values)
        )
        if len(entries_df.inputFiles()) < _MAX_FILES:
            self.store.append(self.name, new_entry_df)
        else:
            combined_df = entries_df.unionByName(new_entry_df, allowMissingColumns=True)
            self.store.replace(self.name, combined_df.coalesce(1))

    def newest_drafts(self) -> str | None:
        """Return the serialized drafts of the latest entry, if any."""
        if not self.exists() or "drafts" not in (entries_df := self.read()).columns:
            return None
        latest_entry = entries_df.orderBy(desc("inserted_at")).select("drafts").first()
        return latest_entry and latest_entry.drafts

    def withdraw_newest(self, count: int) -> list[str]:
        """Mark the latest `count` completed loads as withdrawn and return their IDs.

        Views and cursors roll back immediately, and no staged rows are modified. Rollback requires
        the earlier row versions, so a load that replaced rows cannot be withdrawn.
        """
        entries_df = conform_to_schema(self.read(), LEDGER.schema)
        completed_df = entries_df.filter(col("status") == COMPLETED)
        latest_entries = completed_df.orderBy(desc("inserted_at"), desc(LOAD_ID)).take(
            count
        )
        if irreversible_ids := [
            entry[LOAD_ID] for entry in latest_entries if entry.rewrote
        ]:
            raise ValueError(
                f"The loads {irreversible_ids} replaced rows and cannot be withdrawn"
            )
        withdrawn_ids = [entry[LOAD_ID] for entry in latest_entries]
        status = when(col(LOAD_ID).isin(withdrawn_ids), WITHDRAWN).otherwise(
            col("status")
        )
        self.store.replace(
            self.name, entries_df.withColumn("status", status).coalesce(1)
        )
        return withdrawn_ids
