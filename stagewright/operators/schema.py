"""Schema enforcement and evolution: declared types, defaults, and added or missing columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct, to_json, when
from pyspark.sql.types import DataType, NullType, StructField, StructType

from stagewright.functions.literals import column, columns
from stagewright.spec import TableSpec

# Why a row cannot be loaded, as a struct of `reason` and `record`; null for a valid row.
ERROR_COLUMN = "_fault"

# Within each chain, a type can be widened losslessly to any later type.
_WIDENING_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


def _fields_by_name(schema: StructType) -> dict[str, StructField]:
    """Index fields by lowercase name, since Spark resolves column names case-insensitively."""
    return {field.name.lower(): field for field in schema}


def _is_safe_cast(source_type: DataType, target_type: DataType) -> bool:
    source = source_type.simpleString()
    target = target_type.simpleString()
    if source == target or isinstance(source_type, NullType):
        return True
    return any((source, target) in combinations(chain, 2) for chain in _WIDENING_CHAINS)


def find_added_fields(
    stored_schema: StructType, incoming_schema: StructType
) -> list[StructField]:
    """Return the incoming fields that are not in the stored schema."""
    stored_fields = _fields_by_name(stored_schema)
    return [
        field for field in incoming_schema if field.name.lower() not in stored_fields
    ]


def find_retyped_columns(
    stored_schema: StructType, incoming_schema: StructType
) -> list[str]:
    """Return the names of stored columns that have a different type in the incoming schema."""
    incoming_types = {
        name: field.dataType.simpleString()
        for name, field in _fields_by_name(incoming_schema).items()
    }
    stored_types = {
        field.name: field.dataType.simpleString() for field in stored_schema
    }
    return [
        name
        for name, dtype in stored_types.items()
        if incoming_types.get(name.lower(), dtype) != dtype
    ]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of `schema`, filling missing columns with null.

    Numeric types are widened where the cast is lossless. Any other type mismatch raises TypeError.
    """
    if df.schema.simpleString() == schema.simpleString():
        return df
    input_fields = _fields_by_name(df.schema)
    projection = []
    for field in schema.toNullable():
        input_field = input_fields.get(field.name.lower())
        if input_field and not _is_safe_cast(input_field.dataType, field.dataType):
            raise TypeError(
                f"Column {field.name} is stored as {field.dataType.simpleString()} "
                f"but arrives as {input_field.dataType.simpleString()}"
            )
        value = column(input_field.name) if input_field else lit(None)
        projection.append(value.cast(field.dataType).alias(field.name))
    return df.select(projection)


def cast_to_stored_types(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Cast columns that exist in the stored schema to their stored types, keeping the others."""
    stored_fields = _fields_by_name(stored_schema)
    return conform_to_schema(
        df, StructType([stored_fields.get(f.name.lower(), f) for f in df.schema])
    )


def apply_type_hints(df: DataFrame, hints: Mapping[str, DataType | str]) -> DataFrame:
    """Cast columns to their hinted types, adding missing columns as null.

    If any column changes type, the result includes `ERROR_COLUMN`. It is set for rows with a value
    that fails to cast, and preserves the original row as JSON.
    """
    input_fields = _fields_by_name(df.schema)
    values = {
        name: column(name) if name.lower() in input_fields else lit(None)
        for name in hints
    }
    converted = {name: values[name].try_cast(hints[name]) for name in hints}
    typed_df = df.select([value.alias(name) for name, value in converted.items()])
    reasons = [
        when(values[name].isNotNull() & converted[name].isNull(), f"invalid {name}")
        for name in find_retyped_columns(typed_df.schema, df.schema)
    ]
    if reasons:
        reason = coalesce(*reasons).alias("reason")
        original_row = struct(
            *columns(name for name in df.columns if name != ERROR_COLUMN)
        )
        record = to_json(
            original_row, {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        )
        error = when(reason.isNotNull(), struct(reason, record.alias("record")))
        converted[ERROR_COLUMN] = (
            coalesce(ERROR_COLUMN, error) if ERROR_COLUMN in df.columns else error
        )
    return df.withColumns(converted)


def with_defaults(df: DataFrame, table: TableSpec, now: Column) -> DataFrame:
    """Fill missing values in new rows with `now` if that is the column default, otherwise null."""
    filled_columns = {}
    for field in table.fields:
        input_value = column(field.name) if field.name in df.columns else lit(None)
        value = input_value.cast(field.data_type)
        filled_columns[field.name] = (
            coalesce(value, now) if field.defaults_to_now else value
        )
    return df.withColumns(filled_columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Like `union_by_name`, with each DataFrame's name in a leading column."""
    return union_by_name(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
