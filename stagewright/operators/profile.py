"""Column profiling for choosing keys and cursors and for detecting skew early."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StringType

from stagewright.functions.compare import to_comparable
from stagewright.functions.literals import column, create_local_df
from stagewright.operators.skew import get_shuffle_partitions

_TRACKED_VALUES = 10_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: its type, null count, exact distinct count and string lengths."""
    profiles = []
    for column_no, field in enumerate(df.schema, 1):
        value = column(field.name)
        is_string = isinstance(field.dataType, StringType)
        length = F.length(value) if is_string else lit(None).cast("int")
        profiles.append(
            struct(
                lit(field.name).alias("column_name"),
                lit(column_no).alias("column_no"),
                lit(field.dataType.simpleString()).alias("data_type"),
                count("*").alias("row_count"),
                count_if(value.isNull()).alias("null_count"),
                count_distinct(to_comparable(value, field.dataType)).alias(
                    "distinct_count"
                ),
                F.min(length).alias("min_length"),
                F.max(length).alias("max_length"),
            )
        )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def _sketch_frequent_items(
    df: DataFrame, column_names: Sequence[str], k: int
) -> Row | None:
    """Return the row count, then each column's approximate top-k values and counts; None if empty.

    Sketches are merged in two stages so that no task receives one from every input partition.
    """

    def call_top_k(step: str, *args: Column | int) -> Column:
        return call_function(f"approx_top_k_{step}", *map(lit, args))

    sketches = [
        call_top_k("accumulate", column(name), _TRACKED_VALUES).alias(name)
        for name in column_names
    ]
    estimates = [
        call_top_k("estimate", call_top_k("combine", column(name)), k)
        for name in column_names
    ]
    return (
        df.groupBy(spark_partition_id() % get_shuffle_partitions(df))
        .agg(count("*").alias("_rows"), *sketches)
        .groupBy(lit(True).alias("_all"))
        .agg(F.sum("_rows"), *estimates)
        .drop("_all")
        .first()
    )


def find_frequent_values(
    df: DataFrame, column_names: Sequence[str], top: int
) -> DataFrame:
    """Rank the `top` most frequent values of the given integer columns, with `estimated_rows`.

    A single scan builds a frequent-items sketch per column, and only the sketches are shuffled. The
    estimation error is at most 0.03% of the row count. The sketch omits values rarer than that, so
    a column with too little skew to yield `top` values falls back to an exact count.
    """
    # Fetch extra candidates so that ties at the cutoff resolve to the smaller value.
    total_rows, *candidates = _sketch_frequent_items(
        df, column_names, min(20 * top, _TRACKED_VALUES)
    ) or (0,)
    ranked = []
    for name, counts in zip(column_names, candidates):
        if len(counts) < top:
            exact_counts_df = df.groupBy(column(name)).count()
            counts = exact_counts_df.orderBy(desc("count"), column(name)).take(top)
        top_items = sorted(
            counts, key=lambda item: (-item[1], item[0] is None, item[0])
        )[:top]
        ranked += [
            (name, rank, *item, total_rows) for rank, item in enumerate(top_items, 1)
        ]
    schema = "column_name string, rank_no int, value long, estimated_rows long, total_rows long"
    return create_local_df(df.sparkSession, ranked, schema)
