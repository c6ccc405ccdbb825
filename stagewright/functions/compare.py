"""Exact row comparison for any column type.

Change detection compares values rather than hashes: Spark's hash functions skip nulls, so they
cannot distinguish `('a', null)` from `(null, 'a')`.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from stagewright.functions.literals import column


def _is_orderable(data_type: DataType) -> bool:
    match data_type:
        case MapType() | VariantType():
            return False
        case ArrayType():
            return _is_orderable(data_type.elementType)
        case StructType():
            return all(_is_orderable(field.dataType) for field in data_type)
    return True


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Convert `value` so Spark can sort, group and compare it. Maps become sorted entry arrays."""
    if _is_orderable(data_type):
        return value
    match data_type:
        case MapType():
            value_type = data_type.valueType
            map_col = transform_values(
                value, lambda _, item: to_comparable(item, value_type)
            )
            return sort_array(map_entries(map_col))
        case ArrayType():
            return transform(
                value, lambda item: to_comparable(item, data_type.elementType)
            )
        case StructType():
            field_cols = [
                to_comparable(value[f.name], f.dataType).alias(f.name)
                for f in data_type
            ]
            return when(value.isNotNull(), struct(*field_cols))
    return to_json(value)


def to_comparable_columns(fields: Iterable[StructField]) -> list[Column]:
    return [to_comparable(column(field.name), field.dataType) for field in fields]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_null(names: Iterable[str]) -> Column:
    return ~all_of(column(name).isNotNull() for name in names)


def field_equals(left: Column, right: Column, field: StructField) -> Column:
    """Check one field of two structs for null-safe equality."""
    return to_comparable(left[field.name], field.dataType).eqNullSafe(
        to_comparable(right[field.name], field.dataType)
    )


def all_fields_equal(
    left: Column, right: Column, fields: Iterable[StructField]
) -> Column:
    """Check all the given fields of two structs for null-safe equality."""
    return all_of(field_equals(left, right, field) for field in fields)


def differing_fields(
    left: Column, right: Column, fields: Iterable[StructField]
) -> Column:
    """Return the comma-separated names of the fields that differ between two structs."""
    return concat_ws(
        ",", *(when(~field_equals(left, right, f), f.name) for f in fields)
    )
