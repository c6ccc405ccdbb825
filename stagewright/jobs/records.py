"""Load schemaless JSON records produced by custom extractors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, TimestampNTZType

from stagewright.jobs.export import (
    RECORDS,
    Export,
    create_empty_stage,
    union_star_tables,
)
from stagewright.operators.records import (
    BATCH_NO,
    RECORD_ID,
    read_evolved_field,
    profile_field_types,
    parse_records,
)
from stagewright.plans import records
from stagewright.spec import LOAD_ID
from stagewright.star import DICT1, FACTS, TABLES

# Undeclared fact fields used by downstream consumers, mapped to their accepted value types.
REPORTED_FIELDS = {
    "channel": ["string"],
    "priority": ["integer"],
    "weight": ["float", "integer"],
    "reviewed": ["boolean"],
}


def infer_resource_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each resource's observed field types to show schema drift and type conflicts."""
    return profile_field_types(
        parse_records(Export(spark, folder).read(RECORDS).distinct())
    )


def custom_resource_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load records into the three typed star schema tables, quarantining invalid records."""
    stage = create_empty_stage(spark)
    records.load_typed_records(stage, Export(spark, folder).read(RECORDS), TABLES)
    loaded_df = union_star_tables(
        {table: stage.rows(table) for table in TABLES}, RECORD_ID
    )
    return loaded_df.select(RECORD_ID, *loaded_df.drop(RECORD_ID).columns)


def apply_column_hints(spark: SparkSession, folder: str) -> DataFrame:
    """Load `DICT1` records using column type hints and count cast failures."""
    hints = {
        "dict_id": LongType(),
        "created": TimestampNTZType(),
        "modified": TimestampNTZType(),
    }
    stage = create_empty_stage(spark)
    records.load_hinted_records(
        stage, Export(spark, folder).read(RECORDS), DICT1, hints
    )
    return stage.rows(DICT1).drop(LOAD_ID)


def load_evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load fact records in batches with schema evolution, adding a column for each new field."""
    stage = create_empty_stage(spark)
    records.load_records_with_schema_evolution(
        stage, Export(spark, folder).read(RECORDS), FACTS
    )
    stored_types = records.get_stored_types(stage, FACTS)
    evolved_cols = [
        read_evolved_field(field, types, stored_types)
        for field, types in REPORTED_FIELDS.items()
    ]
    return stage.rows(FACTS).select(RECORD_ID, BATCH_NO, "comments", *evolved_cols)
