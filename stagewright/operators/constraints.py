"""Check the primary key, not-null and foreign key constraints that Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from stagewright.files import materialize
from stagewright.functions.compare import all_of, any_null, to_comparable_columns
from stagewright.functions.literals import column, columns
from stagewright.operators.joins import lookup
from stagewright.operators.skew import HotKeys
from stagewright.spec import ForeignKey, TableSpec

# Metadata columns of a write request, in addition to the target table's columns.
REQUEST_ID = "change_id"
OPERATION = "op"
CHANGED_AT = "changed_at"
RECEIVED_AT = "received_at"

VERDICT = "verdict"
ACCEPTED = "ok"


def find_violating_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated, each with its `row_count`."""
    counts = df.groupBy(columns(key)).agg(count("*").alias("row_count"))
    return counts.filter((col("row_count") > 1) | any_null(key))


def summarize_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `find_violating_keys` with each key's distinct row count as `variant_count`.

    Violations are detected from the key columns alone. Only violating rows are compared in full.
    """
    violating_keys = materialize(
        find_violating_keys(df, key).select(struct(*columns(key)).alias("_key"))
    )
    keyed = df.withColumn("_key", struct(*columns(key)))
    return (
        lookup(keyed, violating_keys, ["_key"], "left_semi")
        .groupBy(
            "_key", *to_comparable_columns(f for f in df.schema if f.name not in key)
        )
        .agg(count("*").alias("_copies"))
        .groupBy("_key")
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("variant_count"))
        .select("_key.*", "row_count", "variant_count")
    )


def required_columns_by_operation(table: TableSpec) -> dict[str, list[str]]:
    """Return the columns required to insert into and to update this table."""
    return {
        "insert": table.supplied_columns,
        "update": [*table.key, *table.supplied_columns],
    }


def count_required_nulls(requests: DataFrame, table: TableSpec) -> DataFrame:
    """Count requests and nulls per operation and required column, with the first violating id."""
    checks = []
    for operation, required in required_columns_by_operation(table).items():
        matches_operation = col(OPERATION) == operation
        for name in required:
            is_violation = matches_operation & column(name).isNull()
            checks.append(
                struct(
                    lit(operation).alias(OPERATION),
                    lit(name).alias("column_name"),
                    count_if(matches_operation).alias("row_count"),
                    count_if(is_violation).alias("null_count"),
                    F.min(when(is_violation, col(REQUEST_ID))).alias(
                        f"first_{REQUEST_ID}"
                    ),
                )
            )
    counts = requests.agg(array(*checks).alias("checks")).select(inline("checks"))
    return counts.withColumn("ok", col("null_count") == 0)


def select_parent_keys(
    foreign_key: ForeignKey, parent_df: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Select the parent table's key, aliased to the foreign key column name."""
    return parent_df.select(
        column(foreign_key.parent_key).alias(foreign_key.column), *extra_columns
    )


def validate_requests(
    requests: DataFrame, table: TableSpec, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Deduplicate and validate requests, adding a `deliveries` count and a `verdict`.

    The verdict is the first match among 'bad_op', 'null_key', 'null_value', 'unknown_key' and
    'missing_parent', else 'ok'. `tables` holds the current rows of the parent tables and the target
    table, which may be omitted when there are no updates. Each request is validated independently.
    """
    deduplicated = requests.groupBy(columns(requests.columns)).agg(
        count("*").alias("deliveries")
    )
    output_columns = columns(deduplicated.columns)
    is_update = col(OPERATION) == "update"
    target_join_keys = [table.key] if table.name in tables else []
    hot_keys = HotKeys(
        requests, [*target_join_keys, *([fk.column] for fk in table.foreign_keys)]
    )
    if table.name in tables:
        existing_keys = tables[table.name].select(
            *columns(table.key), lit(True).alias("_known")
        )
        deduplicated = lookup(deduplicated, existing_keys, table.key, hot=hot_keys)
    else:
        deduplicated = deduplicated.withColumn("_known", lit(None))
    fk_checks = []
    for i, fk in enumerate(table.foreign_keys):
        match_column = f"_parent_{i}"
        parent_keys = select_parent_keys(
            fk, tables[fk.parent.name], lit(True).alias(match_column)
        )
        deduplicated = lookup(deduplicated, parent_keys, [fk.column], hot=hot_keys)
        fk_checks.append(col(match_column).isNotNull() | column(fk.column).isNull())
    verdict = (
        when(~col(OPERATION).isin("insert", "update").eqNullSafe(True), "bad_op")
        .when(is_update & any_null(table.key), "null_key")
        .when(any_null(table.supplied_columns), "null_value")
        .when(is_update & col("_known").isNull(), "unknown_key")
        .when(~all_of(fk_checks), "missing_parent")
        .otherwise(ACCEPTED)
    )
    return deduplicated.select(*output_columns, verdict.alias(VERDICT))
