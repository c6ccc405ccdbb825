"""Custom loads: selected tables, SQL queries, generators and auto-discovered datasets."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, row_number
from pyspark.sql.types import IntegerType, LongType, StringType

from stagewright.jobs.export import RECORDS, Export, create_empty_stage, run_number
from stagewright.operators.reconcile import compare_content
from stagewright.operators.schema import union_with_label
from stagewright.plans.loading import load_resources, run_load
from stagewright.sources.resources import (
    Resource,
    generator_resource,
    query_resource,
    table_resource,
)
from stagewright.spec import LOAD_ID, Field, TableSpec
from stagewright.star import DICT1, DICT2

# Plain SQL with no manual skew handling. Adaptive query execution splits skewed join partitions.
FACTS_WITH_PARENT_VALUES = """
    SELECT fact.*, one.dict_value AS dict1_value, two.dict_value AS dict2_value
    FROM table_data AS fact
    LEFT JOIN dict1_data AS one ON one.dict_id = fact.dict1_id
    LEFT JOIN dict2_data AS two ON two.dict_id = fact.dict2_id
"""

FACTS_PER_PARENT = (
    "SELECT dict1_id, count(*) AS fact_count FROM table_data GROUP BY dict1_id"
)

ALIASES = TableSpec(
    "dict1_aliases",
    key=("record_id", "alias_no"),
    fields=(
        Field("record_id", LongType()),
        Field("alias_no", IntegerType()),
        Field("alias", StringType()),
    ),
)

SALES_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
)


def replace_load(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a stale dimension twice in a separate dataset; only the second load remains."""
    export = Export(spark, folder)
    stage = create_empty_stage(spark, "replaced")
    stage.store.recreate()
    stage.store.replace(DICT1.name, export.staged(DICT1))
    resources = [table_resource(export.source(), DICT1, "replace")]
    load_ids = [load_resources(stage, resources).load_id for _ in range(2)]
    return stage.rows(DICT1).select(*DICT1.columns, run_number(load_ids))


def custom_query_load(spark: SparkSession, folder: str, limit: int = 3) -> DataFrame:
    """Load the first `limit` rows of each dimension using two SQL resources in a single load."""
    source = Export(spark, folder).source()
    stage = create_empty_stage(spark, "custom")
    stage.store.recreate()

    def build_limited_resource(table: TableSpec, **hints: str) -> Resource:
        sql = f"SELECT * FROM {table.name} ORDER BY dict_id LIMIT {int(limit)}"
        return query_resource(source, table.name, sql, "replace", hints)

    load_resources(
        stage,
        [
            build_limited_resource(DICT1, modified="timestamp_ntz"),
            build_limited_resource(DICT2),
        ],
    )
    row_no = row_number().over(Window.partitionBy("table_name").orderBy("dict_id"))
    loaded_df = union_with_label(
        {table.name: stage.rows(table) for table in (DICT1, DICT2)}
    )
    return loaded_df.select("table_name", row_no.alias("row_no"), *DICT1.columns)


def query_extract_load(
    spark: SparkSession, folder: str, sql: str = FACTS_WITH_PARENT_VALUES
) -> DataFrame:
    """Load the full result of a SQL query on the source into a staging table and return it."""
    stage = create_empty_stage(spark)
    resource = query_resource(Export(spark, folder).source(), "extract", sql)
    load_resources(stage, [resource])
    return stage.rows(resource.table).drop(LOAD_ID)


def limit_extract(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """Load the `limit` most recently changed facts to preview source activity."""
    order_by = "coalesce(modified, created) DESC, id"
    sql = f"SELECT * FROM table_data ORDER BY {order_by} LIMIT {int(limit)}"
    return query_extract_load(spark, folder, sql)


def _alias_resource(export: Export) -> Resource:
    """Build a Python generator resource that yields one row per alias in a dimension record."""

    def extract_aliases(record: dict) -> Iterator[dict]:
        try:
            aliases = json.loads(record["payload"])["aliases"]
        except (ValueError, TypeError, KeyError, RecursionError):
            return
        for alias_no, alias in enumerate(
            aliases if isinstance(aliases, list) else [], 1
        ):
            if isinstance(alias, str):
                yield {
                    "record_id": record["record_id"],
                    "alias_no": alias_no,
                    "alias": alias,
                }

    records_df = export.read(RECORDS).filter(col("resource") == DICT1.name)
    payloads_df = records_df.select("record_id", "payload").distinct()
    return generator_resource(ALIASES, payloads_df, extract_aliases, "replace")


def custom_resource(spark: SparkSession, folder: str) -> DataFrame:
    """Extract aliases from dimension records into a child table using a Python generator."""
    stage = create_empty_stage(spark)
    load_resources(stage, [_alias_resource(Export(spark, folder))])
    return stage.rows(ALIASES).drop(LOAD_ID)


def custom_source(spark: SparkSession, folder: str) -> DataFrame:
    """Load a table, a SQL query and a generator in a single load and return their row counts."""
    export = Export(spark, folder)
    stage = create_empty_stage(spark)
    resources = [
        table_resource(export.source(), DICT1, "replace"),
        query_resource(export.source(), "dict1_usage", FACTS_PER_PARENT),
        _alias_resource(export),
    ]
    load_id = load_resources(stage, resources).load_id
    row_count = count("*").alias("row_count")
    tables = [resource.table for resource in resources]
    return union_with_label(
        {t.name: stage.rows_of(t, load_id).agg(row_count) for t in tables}
    )


def load_discovered_database(
    spark: SparkSession, folder: str, table_names: Sequence[str] = SALES_TABLES
) -> DataFrame:
    """Load a dataset without table specs, then reconcile each table row by row with its source."""
    source = Export(spark, folder).copy("source", table_names)
    stage = create_empty_stage(spark)
    run_load(source, stage)
    return union_with_label(
        {
            name: compare_content(source_df, stage.store.read(name).drop(LOAD_ID))
            for name, source_df in source.scan().items()
        }
    )
