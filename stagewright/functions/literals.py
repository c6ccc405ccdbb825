"""Safely convert names and values to SQL text, columns and small DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType, TimestampNTZType


def quote_identifier(*parts: str) -> str:
    """Quote an optionally qualified identifier for Spark SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def sql_string_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains a dot."""
    return col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a `timestamp_ntz` literal that is independent of the session and system time zones."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def typed_literal(value: Any, data_type: DataType) -> Column:
    """Convert a collected value to a literal of its column's type, allowing predicate pushdown."""
    if isinstance(value, datetime) and isinstance(data_type, TimestampNTZType):
        return timestamp_ntz_literal(value)
    return lit(value).cast(data_type)


def array_literal(values: Iterable[Any], data_type: DataType) -> Column:
    """Build a single array literal from collected numbers, strings or naive datetimes."""
    values_json = json.dumps([str(value) for value in values])
    return from_json(lit(values_json), "array<string>").cast(ArrayType(data_type))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows. It has a known size and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
