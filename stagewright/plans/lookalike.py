"""Generate synthetic facts that match the skew, text lengths and update ratio of real data.

None of the original text is copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, when

from stagewright.files import CheckpointStore
from stagewright.functions.literals import create_local_df, timestamp_ntz_literal
from stagewright.functions.seeded import random_int_below, random_text
from stagewright.functions.times import seconds_between
from stagewright.operators.generate import (
    sample_from_distribution,
    generate_sequential_keys,
)
from stagewright.operators.numbering import cumulative_counts
from stagewright.session import run_in_parallel
from stagewright.sources.base import Source
from stagewright.star import FACTS
from stagewright.stores.base import Store

_SUMMARY_TABLE = "fact_summary"
_DISTRIBUTIONS = {
    "dict1_id": "dict1_id",
    "dict2_id": "dict2_id",
    "comment_length": "length(comments)",
}


def learn_fact_distributions(facts_df: DataFrame, store: Store) -> None:
    """Write summary statistics for the facts and one frequency table per distribution."""

    def write_statistics(name: str) -> None:
        if name == _SUMMARY_TABLE:
            summary_df = facts_df.agg(
                count("*").alias("row_count"),
                count("modified").alias("modified_count"),
                F.min("created").alias("first_created"),
                F.max("created").alias("last_created"),
                greatest(F.max("created"), F.max("modified")).alias("last_change"),
            )
            store.replace(name, summary_df)
            return
        with CheckpointStore() as checkpoint:
            counts_df, _ = cumulative_counts(
                facts_df, expr(_DISTRIBUTIONS[name]), checkpoint
            )
            store.replace(f"{name}_counts", counts_df)

    run_in_parallel(store.spark, write_statistics, [_SUMMARY_TABLE, *_DISTRIBUTIONS])


def _random_timestamp_between(start: Column, end: Column, seed: str) -> Column:
    range_micros = (seconds_between(start, end) * 1_000_000).cast("bigint")
    offset_micros = random_int_below(range_micros + 1, seed, col("id")).cast(
        "decimal(20,0)"
    )
    return start + expr("INTERVAL 1 MICROSECOND") * offset_micros


def generate_facts(
    stats_source: Source, num_rows: int | None = None, seed: int = 0
) -> DataFrame:
    """Generate facts from the statistics written by `learn_fact_distributions`.

    `num_rows` defaults to the original row count.
    """
    summary = stats_source.read(_SUMMARY_TABLE).first()
    num_rows = summary.row_count if num_rows is None else num_rows
    if num_rows == 0:
        return create_local_df(stats_source.spark, [], FACTS.schema)
    if summary.row_count == 0:
        raise ValueError("Nothing was learned: the facts were empty")
    df = generate_sequential_keys(stats_source.spark, "id", 1, num_rows)
    key = col("id")
    for name in _DISTRIBUTIONS:
        df = sample_from_distribution(
            df, name, stats_source.read(f"{name}_counts"), f"{seed}:{name}", key
        )
    min_created = timestamp_ntz_literal(summary.first_created)
    max_created = timestamp_ntz_literal(summary.last_created)
    is_modified = (
        random_int_below(summary.row_count, f"{seed}:updated", key)
        < summary.modified_count
    )
    modified_at = _random_timestamp_between(
        col("created"), timestamp_ntz_literal(summary.last_change), f"{seed}:modified"
    )
    return (
        df.withColumn(
            "comments", random_text(col("comment_length"), f"{seed}:comments", key)
        )
        .withColumn(
            "created",
            _random_timestamp_between(min_created, max_created, f"{seed}:created"),
        )
        .withColumn("modified", when(is_modified, modified_at))
        .select(FACTS.columns)
    )
