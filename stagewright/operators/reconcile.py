"""Reconciliation of a source table against its staged data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from stagewright.functions.compare import (
    to_comparable_columns,
    differing_fields,
    all_fields_equal,
)
from stagewright.functions.literals import columns
from stagewright.operators.actuals import get_current_rows, filter_by_loads
from stagewright.operators.cursor import CURSOR, CursorPosition
from stagewright.operators.joins import join_old_and_new
from stagewright.operators.sampling import KeySample
from stagewright.operators.schema import union_by_name
from stagewright.spec import LOAD_ID


def _value_fields(source_df: DataFrame, key: Sequence[str]) -> list[StructField]:
    return [field for field in source_df.schema if field.name not in key]


def _sides_match(source_df: DataFrame, key: Sequence[str]) -> Column:
    """Check that both sides of a `join_old_and_new` row exist and match on the source columns."""
    old, new = col("old"), col("new")
    return (
        old.isNotNull()
        & new.isNotNull()
        & all_fields_equal(old, new, _value_fields(source_df, key))
    )


def compare_counts(
    source_df: DataFrame, staged_df: DataFrame, loads_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row of source, stage and current view counts. Missing and extra keys may cancel out."""
    count_dfs = [
        source_df.agg(count("*").alias("source_rows")),
        filter_by_loads(staged_df, loads_df).agg(
            count("*").alias("stage_rows"),
            count_distinct(*columns(key)).alias("view_rows"),
        ),
    ]
    difference = col("view_rows") - col("source_rows")
    return (
        union_by_name(count_dfs)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("source_rows", "stage_rows", "view_rows")
            )
        )
        .withColumn("surplus_rows", col("stage_rows") - col("view_rows"))
        .withColumns({"difference": difference, "ok": difference == 0})
    )


def compare_rows(
    source_df: DataFrame, current_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return keys that are 'missing', 'extra' or 'different' in staging, with the differing columns."""
    old, new = col("old"), col("new")
    differing_columns = differing_fields(old, new, _value_fields(source_df, key))
    finding = (
        when(old.isNull(), "missing").when(new.isNull(), "extra").otherwise("different")
    )
    return (
        join_old_and_new(current_df, source_df, key)
        .filter(~_sides_match(source_df, key))
        .select(
            *columns(key),
            finding.alias("finding"),
            when(finding == "different", differing_columns).alias("differing_columns"),
            old[LOAD_ID].alias(LOAD_ID),
        )
    )


def find_rows_to_repair(
    source_df: DataFrame, current_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the source rows that are missing or different in the current view."""
    joined_df = join_old_and_new(current_df, source_df, key, "right")
    return joined_df.filter(~_sides_match(source_df, key)).select(
        *columns(key), "new.*"
    )


def count_matching_rows(
    source_df: DataFrame, current_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row counting source rows (`due_rows`) and their matches in the view (`staged_rows`)."""
    return join_old_and_new(current_df, source_df, key, "right").agg(
        count("*").alias("due_rows"),
        count_if(_sides_match(source_df, key)).alias("staged_rows"),
    )


def compare_by_day(
    source_df: DataFrame, current_df: DataFrame, key: Sequence[str], time_column: str
) -> DataFrame:
    """Count source rows, current view rows and matching rows per `day` of `time_column`."""
    old, new = col("old"), col("new")

    def label_side(record: Column, label: str) -> Column:
        return struct(
            record[time_column].cast("date").alias("day"),
            when(record.isNotNull(), label).alias("side"),
        )

    in_source = col("side") == "source"
    return (
        join_old_and_new(current_df, source_df, key)
        .withColumn("equal", _sides_match(source_df, key))
        .select(
            "equal", inline(array(label_side(new, "source"), label_side(old, "view")))
        )
        .filter(col("side").isNotNull())
        .groupBy("day")
        .agg(
            count_if(in_source).alias("source_rows"),
            count_if(~in_source).alias("view_rows"),
            count_if(in_source & col("equal")).alias("matching_rows"),
        )
        .withColumn(
            "in_sync", greatest("source_rows", "view_rows") == col("matching_rows")
        )
    )


def find_missed_changes(
    source_df: DataFrame, current_df: DataFrame, position: CursorPosition
) -> DataFrame:
    """Return the keys that are out of sync and that the next incremental load will not fix.

    `reason` is 'deleted', 'null_cursor', 'unstamped' (changed without a cursor update) or
    'behind_mark'.
    """
    key = position.table.key
    cursor = position.table.cursor.value
    old, new = col("old"), col("new")
    reason = (
        when(new.isNull(), "deleted")
        .when(new[CURSOR].isNull(), "null_cursor")
        .when(new[CURSOR] == old[CURSOR], "unstamped")
        .otherwise("behind_mark")
    )
    return (
        join_old_and_new(
            current_df.withColumn(CURSOR, cursor),
            source_df.withColumn(CURSOR, cursor),
            key,
        )
        .filter(~_sides_match(source_df, key))
        .select(
            *columns(key),
            reason.alias("reason"),
            new[CURSOR].alias("source_cursor"),
            old[CURSOR].alias("stage_cursor"),
        )
        .join(position.pending(source_df).select(columns(key)), list(key), "left_anti")
    )


def compare_sample(
    source_df: DataFrame,
    staged_df: DataFrame,
    loads_df: DataFrame,
    key: Sequence[str],
    sample_size: int,
    seed: str,
) -> DataFrame:
    """Return one row with the missing and different fractions of a uniform sample of source keys.

    The sample is a predicate on the key, so both sides are filtered at scan time.
    """
    population = source_df.count()
    in_sample = KeySample.of(source_df, key, sample_size, seed, population).predicate()
    current_df = get_current_rows(staged_df.filter(in_sample), loads_df, key)
    is_missing = col("old").isNull()
    return join_old_and_new(current_df, source_df.filter(in_sample), key, "right").agg(
        lit(population).cast("bigint").alias("source_rows"),
        count("*").alias("sample_size"),
        avg(is_missing.cast("int")).alias("missing_share"),
        avg((~is_missing & ~_sides_match(source_df, key)).cast("int")).alias(
            "different_share"
        ),
    )


def compare_content(source_df: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Return one row with both row counts and whether schemas and rows match, counting duplicates."""
    same_schema = source_df.dtypes == copy_df.dtypes
    values = to_comparable_columns(source_df.schema) if same_schema else []
    content_columns = [value.alias(f"_{index}") for index, value in enumerate(values)]
    combined_df = union_by_name(
        df.select(*content_columns, lit(is_copy).alias("is_copy"))
        for df, is_copy in ((source_df, False), (copy_df, True))
    )
    counts_df = combined_df.groupBy(combined_df.columns[:-1]).agg(
        count_if(~col("is_copy")).alias("source_rows"),
        count_if("is_copy").alias("stage_rows"),
    )
    mismatch_count = count_if(col("source_rows") != col("stage_rows"))
    return counts_df.agg(
        lit(len(source_df.columns)).alias("column_count"),
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("source_rows", "stage_rows")
        ),
        (lit(same_schema) & (mismatch_count == 0)).alias("same_content"),
    )
