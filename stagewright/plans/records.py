"""Load semi-structured JSON records from user-defined extractors into typed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from stagewright.files import CheckpointStore
from stagewright.functions.literals import quote_identifier
from stagewright.operators import records as ops
from stagewright.operators.records import BATCH_NO, PAYLOAD, REASON, RECORD_ID, RESOURCE
from stagewright.plans.loading import LoadReport, load_resources
from stagewright.plans.stage import Stage
from stagewright.sources.resources import Resource
from stagewright.spec import FULL, LOAD_ID, TableSpec

RECORDS_QUARANTINE = TableSpec("records_quarantine")


def get_stored_types(stage: Stage, table: TableSpec) -> dict[str, DataType]:
    return {field.name: field.dataType for field in stage.rows(table).schema}


def load_typed_records(
    stage: Stage, records: DataFrame, tables: Sequence[TableSpec]
) -> LoadReport:
    """Overwrite each table with its valid records and the quarantine with the rest, in one load."""
    with CheckpointStore() as spool:
        validated_df = spool(ops.validate_records(records.distinct(), tables))
        is_valid = col(REASON).isNull()

        def get_valid_records(table: TableSpec) -> DataFrame:
            valid_df = validated_df.filter(is_valid & (col(RESOURCE) == table.name))
            return valid_df.select(RECORD_ID, f"{quote_identifier(table.name)}.*")

        def get_invalid_records() -> DataFrame:
            return validated_df.filter(~is_valid).select(*records.columns, REASON)

        resources = [
            Resource(table, partial(get_valid_records, table), "replace")
            for table in tables
        ]
        return load_resources(
            stage,
            [*resources, Resource(RECORDS_QUARANTINE, get_invalid_records, "replace")],
        )


def _parsed(records: DataFrame, table: TableSpec) -> DataFrame:
    resource_df = records.filter(col(RESOURCE) == table.name).distinct()
    return ops.parse_records(resource_df).drop(PAYLOAD)


def load_hinted_records(
    stage: Stage, records: DataFrame, table: TableSpec, hints: Mapping[str, DataType]
) -> LoadReport:
    """Append a resource's hinted fields, cast to their hinted types even if all null in a batch."""
    typed_df = ops.cast_hinted_fields(_parsed(records, table), hints)
    return load_resources(stage, [Resource(table, lambda: typed_df)])


def load_records_with_schema_evolution(
    stage: Stage, records: DataFrame, table: TableSpec
) -> list[str]:
    """Append a resource's records one batch per load, adding columns as fields become non-null.

    Payloads are parsed once and partitioned by batch. Returns the load IDs.
    """
    load_ids = []
    with CheckpointStore() as spool:
        parsed_df = spool(_parsed(records, table), partition_by=BATCH_NO)
        if not stage.has(table):
            empty_df = ops.to_evolved_rows(parsed_df.limit(0), table, [], {})
            stage.store.replace(
                stage.stored_name(table), empty_df.withColumn(LOAD_ID, lit(""))
            )
        for batch_no, fields in ops.fields_by_batch(parsed_df):
            batch_df = parsed_df.filter(col(BATCH_NO) == batch_no)
            evolved_df = ops.to_evolved_rows(
                batch_df, table, fields, get_stored_types(stage, table)
            )
            with stage.begin(FULL) as load:
                load.append(table, evolved_df)
            load_ids.append(load.id)
    return load_ids
