"""Jobs that apply raw write requests and change batches to stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from stagewright.functions.literals import timestamp_ntz_literal
from stagewright.jobs.export import REQUESTS, Export
from stagewright.operators.constraints import CHANGED_AT, OPERATION, REQUEST_ID, VERDICT
from stagewright.operators.joins import is_small, lookup
from stagewright.operators.merge import LAST_CHANGE
from stagewright.operators.schema import union_by_name, union_with_label
from stagewright.plans import writes
from stagewright.spec import Cursor, TableSpec, quarantine_name
from stagewright.star import FACTS
from stagewright.stores.dataset import Dataset

LINE_ITEMS = TableSpec("lineitem", ("l_orderkey", "l_linenumber"), Cursor("l_shipdate"))


def _with_outcomes(
    rows: DataFrame, batch: DataFrame, changes: DataFrame, table: TableSpec
) -> DataFrame:
    """Add each row's upsert outcome.

    Rows with a cursor below the batch minimum cannot come from the batch, so they skip the shuffle.
    """
    outcome = coalesce(LAST_CHANGE, lit("kept")).alias("outcome")
    if is_small(changes):
        return lookup(rows, changes, table.key).select(*rows.columns, outcome)
    # Wrap the cursor in a struct so that null compares as the lowest value.
    cursor = struct(table.cursor.value)
    is_older = (cursor < batch.agg(F.min(cursor)).scalar()).eqNullSafe(True)
    joined_df = lookup(rows.filter(~is_older), changes, table.key)
    return union_by_name([rows.filter(is_older), joined_df]).select(
        *rows.columns, outcome
    )


def validate_and_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate write requests against source constraints and store each as clean or quarantined."""
    export = Export(spark, folder)
    store = Dataset.scratch(spark, "requests")
    writes.split_requests(
        export.read(REQUESTS), FACTS, export.source_copy(), store, REQUESTS
    )
    outputs = {
        "clean": store.read(REQUESTS),
        "quarantine": store.read(quarantine_name(REQUESTS)),
    }
    union_df = union_with_label(outputs, "stored_in")
    return union_df.select(REQUEST_ID, VERDICT, "stored_in", "deliveries")


def insert_with_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Apply valid insert requests with new serial keys and return the inserted facts."""
    export = Export(spark, folder)
    source = export.source_copy()
    writes.insert_requests(source, FACTS, export.read(REQUESTS))
    return source.read(FACTS.name).filter(col(REQUEST_ID).isNotNull())


def update_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each fact's latest valid update request; return all facts with their request counts."""
    export = Export(spark, folder)
    source = export.source_copy()
    request_counts_df = writes.update_requests(source, FACTS, export.read(REQUESTS))
    return (
        source.read(FACTS.name)
        .join(request_counts_df, "id", "left")
        .fillna(0, ["request_count"])
    )


def upsert_change_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert update requests as full rows without validation; return all facts with outcomes."""
    export = Export(spark, folder)
    source = export.source_copy([FACTS])
    updates = export.read(REQUESTS).filter(col(OPERATION) == "update")
    batch = updates.withColumnRenamed(CHANGED_AT, "modified").select(
        *FACTS.columns, REQUEST_ID
    )
    changes = writes.upsert_batch(source, FACTS, batch, tie_break=[REQUEST_ID])
    return _with_outcomes(source.read(FACTS.name), batch, changes, FACTS)


def upsert_composite_key(
    spark: SparkSession, folder: str, shipped_from: datetime = datetime(2000, 1, 1)
) -> DataFrame:
    """Upsert items shipped on or after `shipped_from` into earlier ones, by order and line key."""
    items = Export(spark, folder).read(LINE_ITEMS.name)
    store = Dataset.scratch(spark, "sales")
    is_recent = (
        LINE_ITEMS.cursor.value >= timestamp_ntz_literal(shipped_from)
    ).eqNullSafe(True)
    store.replace(LINE_ITEMS.name, items.filter(~is_recent))
    batch = items.filter(is_recent)
    changes = writes.upsert_batch(store, LINE_ITEMS, batch)
    return _with_outcomes(store.read(LINE_ITEMS.name), batch, changes, LINE_ITEMS)
