"""Incrementally load a large cursor backlog in batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, size

from stagewright.files import CheckpointStore
from stagewright.functions.literals import typed_literal
from stagewright.operators.numbering import cumulative_counts
from stagewright.plans.stage import Load, Stage
from stagewright.spec import INCREMENTAL, TableSpec


def _compute_batch_upper_bounds(
    backlog_df: DataFrame, cursor: Column, batch_rows: int, spool: CheckpointStore
) -> list[Column]:
    """Return each batch's maximum cursor value. Ties extend a batch and shift later bounds."""
    counts_df, total_rows = cumulative_counts(backlog_df, cursor, spool)
    counts_df = spool(counts_df)
    bounds, assigned_rows = [], 0
    while assigned_rows < total_rows:
        candidates_df = counts_df.filter(
            col("rows_through") >= min(assigned_rows + batch_rows, total_rows)
        )
        bound, assigned_rows = (
            candidates_df.select("value", "rows_through")
            .orderBy("rows_through")
            .first()
        )
        bounds.append(typed_literal(bound, counts_df.schema["value"].dataType))
    return bounds


def catch_up(
    source_df: DataFrame, stage: Stage, table: TableSpec, batch_rows: int
) -> Iterator[Load]:
    """Append pending rows in cursor order, `batch_rows` per load, and yield each completed load.

    Rows that share a batch's last cursor value are included in that batch. Each load advances the
    cursor, so progress is preserved if the job stops and the next call resumes from that point.
    """
    if batch_rows < 1:
        raise ValueError("A batch must have room for at least one row")
    cursor = table.cursor.value
    backlog_df = stage.position(table).pending(source_df)
    with CheckpointStore() as spool:
        bounds = _compute_batch_upper_bounds(backlog_df, cursor, batch_rows, spool)
        if not bounds:
            return
        # Partition the backlog by batch in one pass to avoid rescanning the source for each load.
        batch_index_col = size(F.filter(array(*bounds), lambda bound: bound < cursor))
        batched_df = spool(
            backlog_df.withColumn("batch_", batch_index_col), partition_by="batch_"
        )
        for batch_index in range(len(bounds)):
            with stage.begin(INCREMENTAL) as load:
                load.append(
                    table,
                    batched_df.filter(col("batch_") == batch_index).drop("batch_"),
                )
            yield load
