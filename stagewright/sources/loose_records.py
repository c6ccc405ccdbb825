"""Convert schemaless Python dicts to a typed DataFrame.

A DataFrame needs its schema up front, so records are first materialized as maps of string values
keyed by type and field name. The schema is then inferred from all records, and the generator that
yields them runs only once.
"""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import date, datetime
from decimal import Decimal
from itertools import islice
from numbers import Integral, Real

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_keys,
    struct,
    to_json,
    try_parse_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from stagewright.files import materialize
from stagewright.operators.schema import ERROR_COLUMN

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Extractor = Callable[[dict], Iterable[Mapping]]

_SERIALIZED_SCHEMA = (
    f"fields map<string,string>, {ERROR_COLUMN} struct<reason:string,record:string>"
)
_DECIMAL = "decimal(38,18)"


def extract_rows(
    splits: DataFrame,
    extract: Extractor,
    hints: Mapping[str, DataType | str],
    batch_rows: int,
) -> DataFrame:
    """Run `extract` on each split and return hinted columns, inferred columns and `ERROR_COLUMN`.

    A field without a type hint gets its most frequent value type; values of any other type go to
    a `<field>__<type>` variant column. Strings are never inferred as another type, and lists and
    dicts become JSON strings. A field that is always null is omitted unless it has a hint.
    """
    schema = StructType.fromDDL(_SERIALIZED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            r
            for batch in batches
            for split in batch.to_pylist()
            for r in extract(split)
        )
        while chunk := list(map(_serialize_record, islice(records, batch_rows))):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    serialized_df = materialize(splits.mapInArrow(extract_partition, schema))
    counts_df = (
        serialized_df.select(explode(map_keys("fields")).alias("label"))
        .groupBy("label")
        .count()
    )
    field_types = defaultdict(list)
    for label, _ in counts_df.orderBy(desc("count"), "label").collect():
        type_name, _, field = label.partition(":")
        field_types[field].append(type_name)

    columns, cast_errors = {}, []
    for field, hint in hints.items():
        data_type = DataType.fromDDL(hint) if isinstance(hint, str) else hint
        cast_values = [
            _cast_field(field, type_name, data_type) for type_name in field_types[field]
        ]
        columns[field] = coalesce(*cast_values, lit(None).cast(data_type))
        for type_name, value in zip(field_types.pop(field), cast_values):
            error_fields = lit(f"invalid {field}").alias("reason"), to_json(
                "fields"
            ).alias("record")
            cast_errors.append(
                when(
                    _get_field_text(field, type_name).isNotNull() & value.isNull(),
                    struct(*error_fields),
                )
            )
    for field, type_name in (
        (field, t) for field, types in field_types.items() for t in types
    ):
        name, reserved_names = field, {"", ERROR_COLUMN, *map(str.lower, columns)}
        while name.lower() in reserved_names:
            name += f"__{type_name.partition('(')[0]}"
        columns[name] = _cast_field(
            field,
            type_name,
            DataType.fromDDL("string" if type_name == "json" else type_name),
        )
    typed_columns = [value.alias(name) for name, value in columns.items()]
    return serialized_df.select(
        *typed_columns, coalesce(ERROR_COLUMN, *cast_errors).alias(ERROR_COLUMN)
    )


def _get_field_text(field: str, type_name: str) -> Column:
    return col("fields")[f"{type_name}:{field}"]


def _cast_field(field: str, type_name: str, data_type: DataType) -> Column:
    text = _get_field_text(field, type_name)
    if isinstance(data_type, ArrayType | MapType | StructType):
        return try_parse_json(text).try_cast(data_type)
    return (unhex(text) if type_name == "binary" else text).try_cast(data_type)


def _serialize_record(record: Mapping) -> dict:
    try:
        if not isinstance(record, Mapping):
            raise TypeError("not a dict")
        serialized = (
            (field, *_serialize_value(value))
            for field, value in record.items()
            if value is not None
        )
        return {
            "fields": [
                (f"{type_name}:{f}".encode(), text.encode())
                for f, type_name, text in serialized
            ]
        }
    except (TypeError, ValueError) as error:
        return {ERROR_COLUMN: {"reason": str(error), "record": ascii(record)}}


def _serialize_value(value: object) -> tuple[str, str]:
    """Return a value's Spark type name (or "json") and its lossless string representation."""
    match value:
        case str():
            return "string", value
        case bool():
            return "boolean", str(value).lower()
        case Integral() if -(2**63) <= value < 2**63:
            return "bigint", str(value)
        case Integral() | Decimal():
            int_part, _, fraction = (text := format(Decimal(value), "f")).partition(".")
            fits_decimal = (
                int_part.lstrip("-").isdigit()
                and len(int_part) <= 20
                and len(fraction) <= 18
            )
            return _DECIMAL if fits_decimal else "string", text
        case Real():
            return "double", repr(float(value))
        case datetime():
            return (
                "timestamp_ltz" if value.tzinfo else "timestamp_ntz"
            ), value.isoformat()
        case date():
            return "date", value.isoformat()
        case bytes() | bytearray():
            return "binary", value.hex()
        case list() | tuple() | dict():
            return "json", json.dumps(
                value, ensure_ascii=False, default=lambda v: _serialize_value(v)[1]
            )
    raise TypeError(f"cannot store a value of type {type(value).__name__}")
