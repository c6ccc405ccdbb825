"""A small synthetic test export with low-cardinality values, so that every kind of tie occurs."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stagewright.jobs.export import RECORDS, REQUESTS, SCHEMAS
from stagewright.spec import TableSpec
from stagewright.star import FACTS, TABLES

MICROSECOND = timedelta(microseconds=1)
TEXTS = ["", " ", "a", "A", "a ", "NULL", "é", "é", "\U0001f600", 'x"\\\n\t,', "7"]
PARENT_KEYS = [-3, 0, 1, 2, 5, 8, 2**31, 2**40]
FACT_KEYS = [*range(-2, 40), 2**33, 2**53 + 1]
# Boundaries of the jobs' time ranges, plus an hour skipped by daylight saving in North America.
TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 2, 1) - MICROSECOND,
    datetime(2024, 2, 1),
    datetime(2024, 2, 15),
    datetime(2024, 2, 15) + MICROSECOND,
    datetime(2024, 2, 27) - MICROSECOND,
    datetime(2024, 2, 27),
    datetime(2024, 3, 1) - MICROSECOND,
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30) + MICROSECOND,
]
STAGED_TIMES = TIMES[:9]
EDGE_CASE_VALUES = [
    None,
    True,
    3,
    -4,
    2.5,
    2**63,
    "12",
    "-1",
    "",
    "2024-02-30 00:00:00",
    ["a", 1],
    {},
]

SALES_SCHEMAS = {
    "lineitem": pa.schema(
        [(name, pa.int64()) for name in ("l_orderkey", "l_partkey", "l_suppkey")]
        + [("l_linenumber", pa.int32())]
        + [
            (f"l_{name}", pa.float64())
            for name in ("quantity", "extendedprice", "discount", "tax")
        ]
        + [("l_returnflag", pa.string()), ("l_linestatus", pa.string())]
        + [("l_shipdate", pa.timestamp("us"))]
    ),
    "events": pa.schema(
        {"event_id": pa.int64(), "ts": pa.timestamp("us"), "props": pa.string()}
    ),
}


def _row(
    rng: random.Random, table: TableSpec, key: int, timestamps: list[datetime]
) -> dict:
    """Generate a row that mostly uses per-key default values.

    Versions of a key are therefore often identical or differ in a single column.
    """
    key_rng = random.Random(key)
    row = {table.key[0]: key}
    choices = {"dict1_id": PARENT_KEYS, "dict2_id": PARENT_KEYS, "created": TIMES}
    for name in table.value_columns:
        values = [None, *timestamps] if name == "modified" else choices.get(name, TEXTS)
        default = values[key_rng.randrange(min(len(values), len(STAGED_TIMES) + 1))]
        row[name] = rng.choice(values) if rng.random() < 0.25 else default
    return row


def _state(
    rng: random.Random, table: TableSpec, fraction: float, timestamps=TIMES, **extra
) -> list[dict]:
    keys = FACT_KEYS if table is FACTS else PARENT_KEYS
    return [
        {**_row(rng, table, key, timestamps), **extra}
        for key in keys
        if rng.random() < fraction
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate rows at random, skewed so that one row makes up about a third of the result."""
    repeated = [row for row in rows for _ in range(rng.choice([1, 1, 1, 2, 3]))]
    return repeated + rows[:1] * (len(repeated) // 2)


def _random_request(rng: random.Random, change_id: int) -> dict:
    row = _row(rng, FACTS, rng.choice([*FACT_KEYS, 999, *[7] * 20]), TIMES)
    return {
        **{name: None if rng.random() < 0.07 else value for name, value in row.items()},
        "change_id": change_id,
        "op": rng.choice(["update"] * 6 + ["insert"] * 3 + ["UPDATE", "insert ", ""]),
        "changed_at": rng.choice(TIMES),
        "received_at": rng.choice(TIMES),
    }


def _record(rng: random.Random, record_id: int) -> dict:
    table = rng.choice(TABLES)
    fields = _row(rng, table, rng.choice(PARENT_KEYS), TIMES)
    for name in [
        *fields,
        "channel",
        "Channel",
        "priority",
        "weight",
        "reviewed",
        "aliases",
        "a.b",
    ]:
        if rng.random() < (0.08 if name in fields else 0.5):
            fields[name] = rng.choice([*EDGE_CASE_VALUES, TIMES[-1]])
    payload = json.dumps(fields, default=str)
    malformed = [None, "", "null", f"[{payload}]", payload[:-1], payload + "x"]
    return {
        "record_id": record_id,
        "resource": rng.choice([table.name] * 9 + [table.name.upper()]),
        "batch_no": rng.choice([1, 2, 7]),
        "payload": rng.choice(
            [payload] * 30 + [payload[:-1] + ', "modified": null}', *malformed]
        ),
    }


def _random_sales_row(rng: random.Random, schema: pa.Schema) -> dict:
    values_by_type = {
        pa.int64(): [1, 2, 3],
        pa.int32(): [1, 2, 3, 4, 5, 6],
        pa.float64(): [0.5, float("nan"), float("inf")],
        pa.string(): ["", "A", "a", "～", "\U0001f600"],
        pa.timestamp("us"): [
            datetime(2000, 1, 1) - MICROSECOND,
            *[datetime(2000, 1, 1)] * 6,
        ],
    }
    row = {
        field.name: rng.choice([None, *values_by_type[field.type]]) for field in schema
    }
    return {**row, schema.names[0]: rng.randrange(4)}


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    load_ids = ["1", "10", "1.0", "2", "a", "A", "a ", "b", "c", "d", "unlisted"]
    tables = {
        "stage_loads": [
            {
                "load_id": load_id,
                "load_mode": rng.choice(
                    ["initial", "full", "incremental", "incremental"]
                ),
                "status": rng.choice([0, 0, 0, 0, 1, -2]),
                "inserted_at": rng.choice(TIMES[2:7]),
            }
            for load_id in load_ids[:-1] + ["without rows"]
        ],
        REQUESTS: _with_duplicates(
            rng, [_random_request(rng, i * 3) for i in range(200)]
        ),
        RECORDS: _with_duplicates(rng, [_record(rng, i) for i in range(150)]),
    }
    for table in TABLES:
        fraction = 0.4 if table is FACTS else 0.2
        staged_rows = [
            row
            for load_id in load_ids
            for row in _state(rng, table, fraction, STAGED_TIMES, load_id=load_id)
        ]
        snapshot_times = rng.sample(TIMES, rng.choice([3, 4]))
        tables[table.name] = _state(rng, table, 0.85)
        tables[f"stage_{table.name}"] = _with_duplicates(rng, staged_rows)
        tables[f"{table.name}_snapshots"] = [
            row
            for time in snapshot_times
            for row in _state(rng, table, 0.8, snapshot_at=time)
        ]
    for name, schema in SALES_SCHEMAS.items():
        tables[name] = _with_duplicates(
            rng, [_random_sales_row(rng, schema) for _ in range(150)]
        )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def make_single_row_tables(seed: int) -> dict[str, list[dict]]:
    """Generate one row per table, covering a single completed load, day and snapshot."""
    tables = {name: rows[:1] for name, rows in make_edge_case_tables(seed).items()}
    for name, [row] in tables.items():
        if name.startswith("stage_"):
            row.update(load_id="only", load_mode="incremental", status=0)
    return tables


def write_export(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every export table as Parquet. Tables missing from `tables` are written empty."""
    schemas = {name: to_arrow_schema(schema) for name, schema in SCHEMAS.items()}
    for name, schema in (schemas | SALES_SCHEMAS).items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        if name == "stage_loads":
            table = table.select(["load_id", "load_mode", "status", "inserted_at"])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_export(folder: Path, seed: int) -> str:
    return write_export(folder, make_edge_case_tables(seed))
