"""Arithmetic on `timestamp_ntz` values that is independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    floor,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    year,
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds, with microsecond precision."""
    return (end - start).cast("interval second").cast("decimal(20,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in whole seconds, rounded toward negative infinity."""
    return floor(seconds_between(start, end)).cast("bigint")


def start_of_hour(timestamp: Column) -> Column:
    parts = (year(timestamp), month(timestamp), dayofmonth(timestamp), hour(timestamp))
    return make_timestamp_ntz(*parts, lit(0), lit(0))
