"""Helpers for generating related test tables. A given seed yields the same rows on any cluster."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, concat, explode, lit, sequence

from stagewright.files import Materializer, materialize
from stagewright.functions.seeded import random_int_below
from stagewright.operators.joins import broadcast_if_small, lookup
from stagewright.operators.numbering import number_rows
from stagewright.operators.skew import HotKeys

_ROWS_PER_TASK = 500_000
_MIN_SLOTS = 65_536


def generate_sequential_keys(
    spark: SparkSession, key_col: str, start: int, count: int
) -> DataFrame:
    """Generate `count` consecutive keys from `start`, partitioned to use the whole cluster."""
    if count < 0:
        raise ValueError("A table cannot have a negative number of rows")
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(count / _ROWS_PER_TASK)
    )
    return spark.range(
        start, start + count, 1, max(min(num_tasks, count // 1000), 1)
    ).toDF(key_col)


def generate_dictionary_entries(
    spark: SparkSession, key: str, value_col: str, start: int, count: int
) -> DataFrame:
    """Generate consecutive keys labelled 'Value 1', 'Value 2' and so on."""
    label = concat(lit("Value "), (col(key) - start + 1).cast("string"))
    return generate_sequential_keys(spark, key, start, count).withColumn(
        value_col, label
    )


def assign_parents(
    df: DataFrame,
    fk_col: str,
    parent_keys: DataFrame,
    seed: str,
    row_key: Column,
    materializer: Materializer = materialize,
    proxy_df: DataFrame | None = None,
) -> DataFrame:
    """Set `fk_col` to a key sampled uniformly from `parent_keys`, which need not be contiguous.

    `proxy_df` is a cheaper DataFrame with the same `row_key` values, used to detect hot keys.
    """
    parents, parent_count = number_rows(
        parent_keys.toDF(fk_col), [fk_col], "_pick", 0, materializer
    )
    if parent_count == 0 and not df.isEmpty():
        raise ValueError(f"There is no parent to draw {fk_col} from")
    parent_index = random_int_below(max(parent_count, 1), seed, row_key)
    join_keys = (df if proxy_df is None else proxy_df).select(
        parent_index.alias("_pick")
    )
    children = df.drop(fk_col).withColumn("_pick", parent_index)
    return lookup(
        children, parents, ["_pick"], hot=HotKeys(join_keys, [["_pick"]])
    ).drop("_pick")


def sample_from_distribution(
    df: DataFrame, output_col: str, distribution: DataFrame, seed: str, row_key: Column
) -> DataFrame:
    """Set `output_col` to a value sampled from a materialized `cumulative_counts` result.

    Uses inverse transform sampling: each value covers an interval as long as its count, and each
    row draws a random position. Positions are split into equal-width buckets, about one per value,
    to turn the range join into an equi-join. Draws are uniform over buckets, so the join has no hot
    key however skewed the values are, and each row is compared with about two candidates.
    """
    num_values, total_count = distribution.agg(F.count("*"), F.sum("row_count")).first()
    total_count = total_count or 1
    bucket_width = lit(math.ceil(total_count / max(num_values, _MIN_SLOTS)))

    def to_bucket(position: Column) -> Column:
        return call_function("div", position, bucket_width)

    first = col("rows_through") - col("row_count")
    last = col("rows_through") - 1
    intervals = distribution.select(
        col("value").alias(output_col),
        first.alias("_first"),
        last.alias("_last"),
        explode(sequence(to_bucket(first), to_bucket(last))).alias("_slot"),
    )
    position = random_int_below(total_count, seed, row_key)
    in_interval = (to_bucket(position) == col("_slot")) & position.between(
        col("_first"), col("_last")
    )
    return df.join(broadcast_if_small(intervals), in_interval).drop(
        "_first", "_last", "_slot"
    )
