"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned and materialized, which keeps the partitions stable even if executors are
lost. Each partition is then counted independently and offset by the total of the preceding ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import LongType

from stagewright.files import Materializer, materialize
from stagewright.functions.literals import array_literal, columns

_RANGE = "_range"
# `monotonically_increasing_id` stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


class CountedFrame(NamedTuple):
    """A DataFrame with row numbers or running totals, and the total number of rows counted."""

    rows: DataFrame
    total: int


def partition_offset(partition_id: Column, sizes: Mapping[int, int]) -> Column:
    """Return the total size of all partitions before `partition_id`."""
    ordered_sizes = (sizes.get(i, 0) for i in range(max(sizes, default=0)))
    return array_literal(accumulate(ordered_sizes, initial=0), LongType())[partition_id]


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    output_col: str,
    first: int = 1,
    materializer: Materializer = materialize,
) -> CountedFrame:
    """Assign consecutive row numbers starting at `first`. `order` must uniquely identify a row."""
    partitioned_df = materializer(
        df.repartitionByRange(*columns(order))
        .sortWithinPartitions(*columns(order))
        .withColumn(_RANGE, spark_partition_id())
        .withColumn(
            output_col, monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        )
    )
    sizes = dict(partitioned_df.groupBy(_RANGE).count().collect())
    row_number = col(output_col) + partition_offset(col(_RANGE), sizes) + first
    return CountedFrame(
        partitioned_df.withColumn(output_col, row_number).drop(_RANGE),
        sum(sizes.values()),
    )


def cumulative_counts(
    df: DataFrame, value: Column, materializer: Materializer = materialize
) -> CountedFrame:
    """Return each distinct `value`, its `row_count` and inclusive running total `rows_through`."""
    counts = df.groupBy(value.alias("value")).agg(count("*").alias("row_count"))
    partitioned_df = materializer(
        counts.repartitionByRange("value").withColumn(_RANGE, spark_partition_id())
    )
    sizes = dict(partitioned_df.groupBy(_RANGE).sum("row_count").collect())
    local_running_total = F.sum("row_count").over(
        Window.partitionBy(_RANGE).orderBy("value")
    )
    running_total = local_running_total + partition_offset(col(_RANGE), sizes)
    return CountedFrame(
        partitioned_df.withColumn("rows_through", running_total).drop(_RANGE),
        sum(sizes.values()),
    )
