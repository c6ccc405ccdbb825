"""Operations on staged fact tables and their dimensions, where foreign keys are not enforced.

The functions take the staged DataFrames by table name, and the completed loads. A single parent can
be referenced by a third of all facts, so every dimension join uses `lookup` to handle the skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct

from stagewright.files import materialize
from stagewright.functions.literals import column, columns
from stagewright.functions.times import whole_seconds_between
from stagewright.operators.actuals import (
    get_current_rows,
    filter_by_loads,
    with_load_time,
)
from stagewright.operators.constraints import select_parent_keys
from stagewright.operators.history import build_version_history
from stagewright.operators.joins import lookup, lookup_as_of
from stagewright.operators.schema import union_by_name, union_with_label
from stagewright.operators.skew import HotKeys
from stagewright.session import run_in_parallel
from stagewright.spec import LOADED_AT, LOAD_ID, ForeignKey, TableSpec

Tables = Mapping[str, DataFrame]
PARENT_COLUMNS = ("parent_column", "parent_id")


def explode_foreign_keys(
    fact_table: TableSpec,
    extra_columns: Callable[[ForeignKey], list[Column]] | None = None,
) -> Column:
    """Explode a fact into one row per foreign key: `parent_column`, `parent_id` and extra columns."""
    return inline(
        array(
            *(
                struct(
                    lit(fk.column).alias("parent_column"),
                    column(fk.column).alias("parent_id"),
                    *(extra_columns(fk) if extra_columns else []),
                )
                for fk in fact_table.foreign_keys
            )
        )
    )


def _find_hot_foreign_keys(staged: Tables, fact_table: TableSpec) -> HotKeys:
    return HotKeys(
        staged[fact_table.name], ([fk.column] for fk in fact_table.foreign_keys)
    )


def star_join(
    staged: Tables,
    loads_df: DataFrame,
    fact_table: TableSpec,
    attributes: Mapping[str, Column],
) -> DataFrame:
    """Join current facts to an attribute of each parent's current row, or null if unmatched."""
    joined_df = get_current_rows(
        staged[fact_table.name], loads_df, fact_table.key
    ).select(columns(fact_table.columns))
    hot_keys = _find_hot_foreign_keys(staged, fact_table)
    for fk in fact_table.foreign_keys:
        parent_df = get_current_rows(staged[fk.parent.name], loads_df, fk.parent.key)
        parent_df = select_parent_keys(fk, parent_df, attributes[fk.column])
        joined_df = lookup(joined_df, parent_df, [fk.column], hot=hot_keys)
    return joined_df.select(
        columns(dict.fromkeys([*fact_table.columns, *joined_df.columns]))
    )


def point_in_time_join(
    staged: Tables,
    loads_df: DataFrame,
    fact_table: TableSpec,
    attributes: Mapping[str, Column],
) -> DataFrame:
    """Join each fact version to its parents' staged attributes as of the fact's load time."""

    def build_parent_history(fk: ForeignKey) -> DataFrame:
        """Materialize only the changes, since most staged rows repeat the previous value."""
        parent_df = select_parent_keys(
            fk, staged[fk.parent.name], col(LOAD_ID), attributes[fk.column]
        )
        history_df = build_version_history(parent_df, loads_df, [fk.column])
        return materialize(history_df.drop("version_no", LOAD_ID))

    fk_columns = [fk.column for fk in fact_table.foreign_keys]
    versions_df = (
        staged[fact_table.name]
        .select(columns([*fact_table.key, LOAD_ID, *fk_columns]))
        .distinct()
    )
    joined_df = with_load_time(versions_df, loads_df)
    hot_keys = _find_hot_foreign_keys(staged, fact_table)
    history_dfs = run_in_parallel(
        loads_df.sparkSession, build_parent_history, fact_table.foreign_keys
    )
    for fk_column, changes_df in zip(fk_columns, history_dfs):
        joined_df = lookup_as_of(
            joined_df, changes_df, [fk_column], LOADED_AT, hot=hot_keys
        )
    return joined_df


def broken_links(
    staged: Tables, loads_df: DataFrame, fact_table: TableSpec, source: Tables
) -> DataFrame:
    """Return one row per current fact and foreign key whose parent is not in any completed load.

    `in_source` is true if the parent exists in the source, so reloading it would fix the reference.
    """
    joined_df = get_current_rows(staged[fact_table.name], loads_df, fact_table.key)
    hot_keys = _find_hot_foreign_keys(staged, fact_table)
    for fk in fact_table.foreign_keys:
        staged_parent_df = filter_by_loads(staged[fk.parent.name], loads_df)
        parent_keys_df = union_by_name(
            select_parent_keys(fk, df, lit(is_staged).alias("is_staged"))
            for df, is_staged in (
                (staged_parent_df, True),
                (source[fk.parent.name], False),
            )
        )
        parent_status_df = parent_keys_df.groupBy(fk.column).agg(
            F.max("is_staged").alias(f"_{fk.column}")
        )
        joined_df = lookup(joined_df, parent_status_df, [fk.column], hot=hot_keys)
    exploded_fks = explode_foreign_keys(
        fact_table, lambda fk: [column(f"_{fk.column}").alias("is_staged")]
    )
    return (
        joined_df.select(*columns(fact_table.key), exploded_fks, LOAD_ID)
        .filter(~col("is_staged").eqNullSafe(True))
        .withColumn("in_source", col("is_staged").isNotNull())
        .drop("is_staged")
    )


def find_late_arriving_parents(
    staged: Tables, loads_df: DataFrame, fact_table: TableSpec
) -> DataFrame:
    """Return parents staged after a fact version that references them, or never, with the delay."""
    joined_df = with_load_time(staged[fact_table.name], loads_df)
    hot_keys = _find_hot_foreign_keys(staged, fact_table)
    for fk in fact_table.foreign_keys:
        parent_df = with_load_time(staged[fk.parent.name], loads_df)
        load_times_df = select_parent_keys(fk, parent_df, col(LOADED_AT))
        first_load_df = load_times_df.groupBy(fk.column).agg(
            F.min(LOADED_AT).alias(f"_{fk.column}")
        )
        joined_df = lookup(joined_df, first_load_df, [fk.column], hot=hot_keys)
    exploded_fks = explode_foreign_keys(
        fact_table, lambda fk: [column(f"_{fk.column}").alias("first_staged")]
    )
    first_staged = col("first_staged")
    return (
        joined_df.select(*columns(fact_table.key), LOADED_AT, exploded_fks)
        .filter(first_staged.isNull() | (col(LOADED_AT) < first_staged))
        .groupBy(*PARENT_COLUMNS, first_staged)
        .agg(
            F.min(LOADED_AT).alias("first_needed"),
            count_distinct(*columns(fact_table.key)).alias("early_facts"),
        )
        .select(
            *PARENT_COLUMNS,
            "first_needed",
            first_staged,
            whole_seconds_between(col("first_needed"), first_staged).alias(
                "wait_seconds"
            ),
            "early_facts",
        )
    )


def summarize_parent_usage(
    staged: Tables,
    loads_df: DataFrame,
    fact_table: TableSpec,
    value_column: str,
    changed_at: Column,
) -> DataFrame:
    """Aggregate current facts per parent, including unreferenced and missing parents."""
    current_df = get_current_rows(staged[fact_table.name], loads_df, fact_table.key)
    usage_df = materialize(
        current_df.select(
            explode_foreign_keys(fact_table),
            fact_table.cursor.value.alias("cursor"),
            changed_at.alias("at"),
        )
        .groupBy(*PARENT_COLUMNS)
        .agg(
            count("*").alias("fact_count"),
            count("cursor").alias("modified_count"),
            F.max("at").alias("last_change"),
        )
    )
    parent_dfs = {
        fk.column: get_current_rows(
            staged[fk.parent.name], loads_df, fk.parent.key
        ).select(column(fk.parent_key).alias("parent_id"), value_column)
        for fk in fact_table.foreign_keys
    }
    total_facts = usage_df.agg(
        F.sum("fact_count") / len(fact_table.foreign_keys)
    ).scalar()
    return (
        union_with_label(parent_dfs, "parent_column")
        .join(usage_df, list(PARENT_COLUMNS), "full")
        .withColumn("fact_share", col("fact_count") / total_facts)
        .fillna(0, ["fact_count", "modified_count", "fact_share"])
    )
