"""Run individual load steps to inspect their output on real data before scheduling a load."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from stagewright.jobs.export import Export, union_star_tables
from stagewright.operators.actuals import get_current_rows, with_load_time
from stagewright.operators.cursor import CursorPosition
from stagewright.operators.numbering import number_rows
from stagewright.operators.schema import union_with_label
from stagewright.spec import LOADED_AT
from stagewright.star import CURSOR_TABLES, DICT1, DICT2, FACTS

UPDATES_PER_DAY = """
    SELECT CAST(modified AS DATE) AS modified_day, count(*) AS updated_rows,
        count(DISTINCT modified) AS transactions
    FROM table_data
    WHERE modified IS NOT NULL
    GROUP BY modified_day
"""


def scan_database(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows from every table discovered in the source."""
    return union_with_label(Export(spark, folder).source().scan())


def scan_tables(
    spark: SparkSession,
    folder: str,
    include: Collection[str] = (DICT1.name, DICT2.name),
) -> DataFrame:
    """Return all rows from the source tables listed in `include`."""
    return union_with_label(Export(spark, folder).source().scan(include))


def scan_query(
    spark: SparkSession, folder: str, sql: str = UPDATES_PER_DAY
) -> DataFrame:
    """Run a SQL query on the source; the default query counts facts by last modified date."""
    return Export(spark, folder).source().query(sql)


def filter_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the next incremental load and return the source rows its cursors would select."""
    export = Export(spark, folder)
    return union_star_tables(
        {t: export.position(t).pending(export.read(t.name)) for t in CURSOR_TABLES}
    )


def filter_null_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Return source rows with a non-null cursor value, i.e. those updated at least once."""
    export = Export(spark, folder)
    return union_star_tables(
        {t: CursorPosition(t).pending(export.read(t.name)) for t in CURSOR_TABLES}
    )


def join_completed_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged facts from completed loads with their load end time, keeping duplicates."""
    export = Export(spark, folder)
    return with_load_time(export.staged(FACTS), export.loads)


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current row for each fact key without publishing a view."""
    export = Export(spark, folder)
    return get_current_rows(export.staged(FACTS), export.loads, FACTS.key).drop(
        LOADED_AT
    )


def assign_serial_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a gapless `serial_key` to each fact ID in creation order."""
    facts_df = Export(spark, folder).read(FACTS.name).select("id", "created")
    return number_rows(facts_df, ["created", "id"], "serial_key").rows
