"""Turning schemaless JSON records into typed rows.

A record has a `record_id`, the name of its `resource`, a `batch_no` and a JSON `payload`.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    inline_outer,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StringType

from stagewright.functions import json_values as json
from stagewright.spec import LOAD_ID, TableSpec

RECORD_ID = "record_id"
RESOURCE = "resource"
BATCH_NO = "batch_no"
PAYLOAD = "payload"
REASON = "reason"

# How the values of an undeclared field are stored, by their kind. Nested values stay JSON text.
_STORED_TYPES = {
    "string": StringType(),
    "integer": LongType(),
    "float": DoubleType(),
    "boolean": BooleanType(),
}
_PLAIN_NAME = re.compile(r"[a-z][a-z0-9]*(_[a-z0-9]+)*")


def parse_records(records: DataFrame, keep_malformed: bool = False) -> DataFrame:
    """Add the `names` and `tokens` of each record's payload.

    A payload that is not one JSON object is skipped or, with `keep_malformed`, gets nulls.
    """
    inline = inline_outer if keep_malformed else F.inline
    return records.select("*", inline(json.parse_object(col(PAYLOAD))))


def _explode_fields(parsed: DataFrame) -> DataFrame:
    """One row per record and `field_name`, with the field's last `token`."""
    named = parsed.withColumn("field_name", explode(array_distinct("names")))
    return named.withColumn("token", json.get_field_token(col("field_name")))


def profile_field_types(parsed: DataFrame) -> DataFrame:
    """Per resource, field and kind of value: the records, and the first and last batch."""
    return (
        _explode_fields(parsed)
        .groupBy(
            RESOURCE, "field_name", json.value_kind(col("token")).alias("value_kind")
        )
        .agg(
            count("*").alias("record_count"),
            F.min(BATCH_NO).alias("first_batch"),
            F.max(BATCH_NO).alias("last_batch"),
        )
    )


def cast_hinted_fields(parsed: DataFrame, hints: Mapping[str, DataType]) -> DataFrame:
    """The hinted fields in their hinted types. Quoted digits count as an integer.

    A value that does not convert becomes null and is counted in the record's `failed_values`.
    """
    tokens = {name: json.get_field_token(name) for name in hints}
    values = {
        name: json.as_type(tokens[name], hints[name], quoted_digits=True)
        for name in hints
    }
    failures = [
        (tokens[name].isNotNull() & values[name].isNull()).cast("int") for name in hints
    ]
    return parsed.select(
        RECORD_ID,
        BATCH_NO,
        *(value.alias(name) for name, value in values.items()),
        sum(failures, lit(0)).alias("failed_values"),
    )


def extract_declared_values(table: TableSpec) -> list[Column]:
    """A parsed record's values for the declared columns; null where one is of another kind."""
    return [
        json.as_type(json.get_field_token(f.name), f.data_type).alias(f.name)
        for f in table.fields
    ]


def _first_validation_error(table: TableSpec, values: Column) -> Column:
    """What keeps a record out of the table, given its converted values; null if nothing does."""
    faults = []
    for field in table.fields:
        absent = json.get_field_token(field.name).isNull()
        missing = f"missing {field.name}" if field.required else None
        fault = when(absent, missing).otherwise(f"invalid {field.name}")
        faults.append(when(values[field.name].isNull(), fault))
    return coalesce(*faults)


def validate_records(records: DataFrame, tables: Sequence[TableSpec]) -> DataFrame:
    """Convert each record for the table that it names, into a struct column named like the table.

    A record that lacks a required field, or has one of a wrong type, gets the `reason` and keeps
    its payload. For the others both are null.
    """
    named = {table: col(RESOURCE) == table.name for table in tables}

    def add_reason(converted: Column) -> Column:
        reason = when(
            ~col(RESOURCE).isin([table.name for table in tables]), "unknown resource"
        )
        reason = reason.when(col("names").isNull(), "not a JSON object")
        for table in tables:
            reason = reason.when(
                named[table], _first_validation_error(table, converted[table.name])
            )
        return converted.withField(REASON, reason)

    values = [
        when(named[t], struct(*extract_declared_values(t))).alias(t.name)
        for t in tables
    ]
    # Bound by `transform`, each conversion runs once instead of at every place that reads it.
    checked = transform(array(struct(*values)), add_reason)
    return (
        parse_records(records, keep_malformed=True)
        .select(*records.columns, F.inline(checked))
        .withColumn(PAYLOAD, when(col(REASON).isNotNull(), col(PAYLOAD)))
    )


def _infer_storage_type(token: Column) -> Column:
    kind = json.json_type(token)
    too_large = (kind == "integer") & json.as_integer(token).isNull()
    return (
        when(too_large, "float")
        .when(kind.isin("array", "object"), "json")
        .otherwise(kind)
    )


def _cast_to_storage_type(token: Column, kind: str) -> Column:
    if kind == "json":
        return json.as_json(token)
    if kind == "float":
        return when(json.as_integer(token).isNull(), json.as_number(token))
    return json.as_type(token, _STORED_TYPES[kind])


def fields_by_batch(parsed: DataFrame) -> Iterator[tuple[int, list[tuple[str, str]]]]:
    """Each batch in turn, with the `(field, kind)` pairs of its values, commonest first."""
    named = parsed.withColumn("field_name", explode_outer(array_distinct("names")))
    kind = _infer_storage_type(json.get_field_token(col("field_name"))).alias("kind")
    counts = named.groupBy(BATCH_NO, "field_name", kind).count()
    in_order = counts.orderBy(
        BATCH_NO, desc("count"), "field_name", "kind"
    ).toLocalIterator()
    for batch_no, rows in groupby(in_order, lambda row: row[BATCH_NO]):
        yield batch_no, [
            (row.field_name, row.kind) for row in rows if row.kind != "null"
        ]


def column_name(field: str, kind: str, stored: Mapping[str, DataType]) -> str:
    """The column that holds, or is to hold, a field's values of one kind.

    The first kind to arrive gets the field's own name and any other `<field>__<kind>`, so a field
    that changes its type loses no value. A name that is not a plain lower-case identifier gets a
    suffix from its hash, which keeps `Channel` apart from `channel`.
    """
    name = field
    if not _PLAIN_NAME.fullmatch(field) or field in (RECORD_ID, BATCH_NO, LOAD_ID):
        words = re.findall(r"[a-z0-9]+", field.lower())
        name = (
            "_".join(["field", *words])
            + "__"
            + hashlib.sha256(field.encode()).hexdigest()[:12]
        )
    fits = (
        kind in _STORED_TYPES
        and stored.get(name, _STORED_TYPES[kind]) == _STORED_TYPES[kind]
    )
    return name if fits else f"{name}__{kind}"


def to_evolved_rows(
    parsed: DataFrame,
    table: TableSpec,
    fields: Sequence[tuple[str, str]],
    stored: Mapping[str, DataType],
) -> DataFrame:
    """The records as rows: the declared columns, then a column for every other field and kind."""
    taken = dict(stored)
    found = []
    for field, kind in fields:
        if field not in table.columns:
            name = column_name(field, kind, taken)
            taken[name] = _STORED_TYPES.get(kind, StringType())
            found.append(
                _cast_to_storage_type(json.get_field_token(field), kind).alias(name)
            )
    return parsed.select(RECORD_ID, BATCH_NO, *extract_declared_values(table), *found)


def read_evolved_field(
    field: str, kinds: Collection[str], stored: Mapping[str, DataType]
) -> Column:
    """A field's values of these kinds from an evolved table; null if none ever arrived."""
    names = {kind: column_name(field, kind, stored) for kind in kinds}
    values = [
        (
            col(name)
            if name in stored
            else lit(None).cast(_STORED_TYPES.get(kind, StringType()))
        )
        for kind, name in names.items()
    ]
    return coalesce(*values).alias(field)
