"""Helpers for comparing DataFrames with Python values and DuckDB query results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=offset)


def _normalize_value(value):
    """Round floats to nine digits, make NaNs compare equal, and make nested values hashable."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{round(value, 9):.9g}")
    if isinstance(value, dict):
        return tuple(
            sorted((key, _normalize_value(item)) for key, item in value.items())
        )
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item) for item in value)
    return value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of normalized tuples."""
    return Counter(
        _normalize_value(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {unexpected[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each Parquet table in `folder` registered as a view."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    connection = connect_duckdb(folder)
    expected = connection.sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_rows_equal(actual_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
