"""Row counts for a source or stage. Each call computes all its counts in a single Spark job."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from stagewright.functions.literals import column, create_local_df
from stagewright.operators.schema import union_with_label
from stagewright.sources.base import Source, select_names


def count_relation_rows(
    source: Source, include: Collection[str] | None = None, include_views: bool = True
) -> DataFrame:
    """Return `relation_name`, `is_view` and `row_count` per table and, optionally, per view."""
    views = source.views() if include_views else []
    counts = {
        name: source.read(name).agg(
            lit(name in views).alias("is_view"), count("*").alias("row_count")
        )
        for name in select_names(source.tables() + views, include)
    }
    if not counts:
        schema = "relation_name string, is_view boolean, row_count long"
        return create_local_df(source.spark, [], schema)
    return union_with_label(counts, "relation_name")


def count_table_rows(
    source: Source, include: Collection[str] | None = None
) -> dict[str, int]:
    """Return the row count of each table."""
    counts_df = count_relation_rows(source, include, include_views=False)
    return dict(counts_df.select("relation_name", "row_count").collect())


def count_rows_with_cursor(
    source: Source,
    include: Collection[str] | None = None,
    cursor_column: str = "modified",
) -> DataFrame:
    """Count non-null cursor values and total rows for each table that has the cursor column."""
    non_null_count = count(column(cursor_column)).alias("modified_rows")
    counts = {
        name: df.agg(non_null_count, count("*").alias("row_count"))
        for name, df in source.scan(include).items()
        if cursor_column in df.columns
    }
    if not counts:
        schema = "table_name string, modified_rows long, row_count long"
        return create_local_df(source.spark, [], schema)
    return union_with_label(counts)
