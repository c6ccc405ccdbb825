"""Shared DataFrame helpers for column selection, batch sizing and materialising results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from stagewright.files import ManagedDirectory, qualify_path, create_scratch_dir
from stagewright.functions.literals import column as named
from stagewright.functions.literals import quote_identifier, sql_string_literal
from stagewright.llm.arrays import split_by_weight

# Bytes of text a task processes per batch. Its working arrays use about 40 times as much memory.
BATCH_BYTES = 3 << 20

_ROW_OVERHEAD = 64
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def columns_except(rows: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Return the column names not in `excluded`, ignoring case as Spark does."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in rows.columns if name.lower() not in excluded_lower]


def bounded_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to about `max_bytes` of `column` each; a larger value gets its own batch."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            sizes = pc.multiply(
                pc.list_value_length(values), values.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(values)
        for row_slice in split_by_weight(
            sizes.fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD, max_bytes
        ):
            yield batch[row_slice]


def map_column(
    rows: DataFrame,
    expr: Column,
    func: Callable[[pa.Array], pa.Array],
    output_column: str,
    data_type: DataType,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to Arrow batches of `expr` and append the result as `output_column`.

    Any existing column with that name is dropped, along with `drop_columns`.
    """
    passthrough_names = columns_except(rows, [output_column, *drop_columns])
    passthrough_columns = [
        named(column).alias(f"c{i}") for i, column in enumerate(passthrough_names)
    ]
    input_df = rows.select(*passthrough_columns, expr.alias("value"))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "value"):
            yield batch.set_column(
                len(passthrough_names), "value", func(batch["value"])
            )

    schema = StructType([*input_df.schema.fields[:-1], StructField("value", data_type)])
    return input_df.mapInArrow(convert_batches, schema).toDF(
        *passthrough_names, output_column
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, preserving its partitions."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(create_scratch_dir(rows.sparkSession, "checkpoints").path)
    return rows.checkpoint()


class IntermediateStore:
    """Materialises intermediate results as Parquet in shared storage.

    A materialised result is computed once, survives executor loss and has size statistics that let
    Spark decide whether to broadcast it. Its upstream shuffle files are cleaned up immediately.
    When used as a context manager, the store deletes its results on exit; otherwise they last
    until the application ends.
    """

    def __init__(self) -> None:
        self._folders: list[ManagedDirectory] = []

    def __call__(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        scratch_dir = create_scratch_dir(spark, "step")
        self._folders.append(scratch_dir)
        with _shuffle_cleanup_enabled(spark):
            rows.write.parquet(scratch_dir.path, mode="append", compression="zstd")
        return spark.read.schema(rows.schema).parquet(scratch_dir.path)

    def __enter__(self) -> IntermediateStore:
        return self

    def __exit__(self, *_exc_info) -> None:
        while self._folders:
            self._folders.pop().remove()


def materialize_parquet(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as Parquet that stays available to lazy results until application exit."""
    return IntermediateStore()(rows)


def materialize_bucketed(
    dfs: Sequence[DataFrame], key: Sequence[str], n_buckets: int
) -> DataFrame:
    """Write same-schema DataFrames sequentially, bucketed so joins on `key` do not shuffle them.

    Spark reads bucketing metadata only from the catalog, so this temporarily registers an external
    table over the directory. The returned DataFrame remains valid after the table is dropped.
    """
    spark = dfs[0].sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {table_name} ({dfs[0].schema.toNullable().toDDL()}) USING parquet "
        f"CLUSTERED BY ({', '.join(map(quote_identifier, key))}) INTO {n_buckets} BUCKETS "
        f"LOCATION {sql_string_literal(qualify_path(spark, create_scratch_dir(spark, 'buckets').path))}"
    )
    try:
        with _shuffle_cleanup_enabled(spark):
            for df in dfs:
                df.write.insertInto(table_name)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
