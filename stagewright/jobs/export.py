"""Input tables for the jobs, and the common output schema for multi-table results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, when
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stagewright.operators.actuals import completed_loads, filter_by_loads
from stagewright.operators.cursor import (
    CursorPosition,
    get_cursor_loads,
    select_cursor_pairs,
)
from stagewright.operators.schema import union_with_label
from stagewright.plans.ledger import LEDGER
from stagewright.plans.stage import Stage
from stagewright.sources.folder import FolderSource
from stagewright.spec import INCREMENTAL, LOAD_ID, SNAPSHOT_AT, TableSpec
from stagewright.star import TABLES
from stagewright.stores.dataset import Dataset

STAGE_PREFIX = "stage_"
REQUESTS = "table_data_changes"
RECORDS = "resource_records"


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    **{table.name: table.schema for table in TABLES},
    **{
        STAGE_PREFIX + table.name: table.schema.add(LOAD_ID, StringType())
        for table in TABLES
    },
    **{
        f"{t.name}_snapshots": t.schema.add(SNAPSHOT_AT, TimestampNTZType())
        for t in TABLES
    },
    LEDGER.name: LEDGER.schema,
    REQUESTS: _build_schema(
        change_id=LongType(),
        op=StringType(),
        id=LongType(),
        dict1_id=LongType(),
        dict2_id=LongType(),
        comments=StringType(),
        created=TimestampNTZType(),
        changed_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
    ),
    RECORDS: _build_schema(
        record_id=LongType(),
        resource=StringType(),
        batch_no=IntegerType(),
        payload=StringType(),
    ),
}


class Export:
    """A read-only folder of Parquet tables.

    Contains the source tables (`dict1_data`, `dict2_data`, `table_data`), the stage tables
    (`stage_<table>` and `stage_loads`), later source snapshots (`<table>_snapshots`), write
    requests (`table_data_changes`) and extractor records (`resource_records`). A job requires only
    the tables it reads.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = FolderSource(spark, folder, schemas=SCHEMAS)

    def read(self, name: str) -> DataFrame:
        return self._files.read(name)

    def source(self, tables: Sequence[TableSpec] = TABLES) -> FolderSource:
        """Return the source tables, with schemas inferred from their files."""
        return FolderSource(self.spark, self.folder, [table.name for table in tables])

    def staged(self, table: TableSpec) -> DataFrame:
        return self.read(STAGE_PREFIX + table.name)

    def staged_star(self) -> dict[str, DataFrame]:
        """Return the three stage tables, keyed by source table name."""
        return {table.name: self.staged(table) for table in TABLES}

    def snapshots(self, table: TableSpec) -> DataFrame:
        return self.read(f"{table.name}_snapshots")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.read(LEDGER.name)

    @cached_property
    def loads(self) -> DataFrame:
        return completed_loads(self.ledger)

    @cached_property
    def incremental_loads(self) -> DataFrame:
        return completed_loads(self.ledger, INCREMENTAL)

    def position(self, table: TableSpec) -> CursorPosition:
        """Compute the exported stage's cursor position without writing a bookmark."""
        loads, _ = get_cursor_loads(self.ledger)
        return CursorPosition.after(
            table,
            select_cursor_pairs(filter_by_loads(self.staged(table), loads), table),
        )

    def copy(self, label: str, table_names: Sequence[str]) -> Dataset:
        """Create a scratch dataset initialized with these tables, without copying their files."""
        dataset = Dataset.scratch(self.spark, label)
        for name in table_names:
            schema = SCHEMAS.get(name) or self.read(name).schema
            dataset.attach(name, self._files.path(name), schema)
        return dataset

    def source_copy(self, tables: Sequence[TableSpec] = TABLES) -> Dataset:
        return self.copy("source", [table.name for table in tables])

    def stage_copy(self, tables: Sequence[TableSpec] = TABLES) -> Stage:
        table_names = [STAGE_PREFIX + table.name for table in tables]
        return Stage(self.copy("stage", [*table_names, LEDGER.name]), STAGE_PREFIX)


def create_empty_stage(spark: SparkSession, label: str = "stage") -> Stage:
    return Stage(Dataset.scratch(spark, label))


def union_star_tables(
    dfs: Mapping[TableSpec, DataFrame], *extra_cols: Column | str
) -> DataFrame:
    """Union the fact and dimension tables, identifying rows by `table_name` and `id`."""
    renamed_dfs = {t.name: df.withColumnRenamed(*t.key, "id") for t, df in dfs.items()}
    base_cols = (
        "id",
        "dict_value",
        "dict1_id",
        "dict2_id",
        "comments",
        "created",
        "modified",
    )
    return union_with_label(renamed_dfs).select("table_name", *base_cols, *extra_cols)


def loaded_by(*new_load_ids: str) -> Column:
    """Return each row's load id, replacing the given ids with 'new' as they vary between runs."""
    load_id_col = col(LOAD_ID)
    return (
        when(load_id_col.isin(*new_load_ids), "new")
        .otherwise(load_id_col)
        .alias("loaded_by")
    )


def run_number(run_numbers: Mapping[str, int] | Sequence[str]) -> Column:
    """Map each row's load id to its run number, `run_no`. A sequence of ids is numbered from 1."""
    if not isinstance(run_numbers, Mapping):
        run_numbers = {load_id: number for number, load_id in enumerate(run_numbers, 1)}
    run_number_map = create_map(
        *(lit(part) for entry in run_numbers.items() for part in entry)
    )
    return run_number_map.cast("map<string,int>")[col(LOAD_ID)].alias("run_no")
