"""Set up, load and inspect a stage for the star schema from the command line or a scheduler.

A location is a JDBC URL, NAME=URL for a named schema of that database, NAME=FOLDER for a dataset in
Spark's catalog or, for a read-only source, a folder of Parquet tables. Put arguments that
contain a password in a file and pass it as @FILE.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from stagewright.jobs import all_jobs
from stagewright.plans import seeding
from stagewright.plans.inventory import count_relation_rows, count_rows_with_cursor
from stagewright.plans.loading import MODES, STRATEGIES, append_table_by_table, run_load
from stagewright.plans.stage import Stage
from stagewright.plans.views import publish_actual_views
from stagewright.session import build_session
from stagewright.sources.base import Source
from stagewright.sources.folder import FolderSource
from stagewright.star import TABLES
from stagewright.stores.base import Store
from stagewright.stores.dataset import Dataset
from stagewright.stores.jdbc import JdbcDatabase

_MAX_DISPLAY_ROWS = 100


def open_store(spark: SparkSession, location: str) -> Store:
    if location.startswith("jdbc:"):
        return JdbcDatabase(spark, location)
    name, _, root = location.partition("=")
    if not (name.isidentifier() and root):
        raise ValueError(
            "A location to write to must be a JDBC URL, NAME=URL or NAME=FOLDER"
        )
    if root.startswith("jdbc:"):
        return JdbcDatabase(spark, root, schema=name)
    return Dataset(spark, name, root).create()


def open_source(spark: SparkSession, location: str) -> Source:
    name, _, root = location.partition("=")
    is_store = location.startswith("jdbc:") or (name.isidentifier() and root)
    return open_store(spark, location) if is_store else FolderSource(spark, location)


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recreate the source and stage datasets and seed the source."""
    seeding.set_up(
        open_store(spark, args.source), open_store(spark, args.stage), args.facts
    )


def _populate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repopulate the source with generated rows."""
    print(
        seeding.populate(
            open_store(spark, args.source), dict(args.rows), seed=args.seed
        )
    )


def _modify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Modify a random sample of source rows."""
    changes = seeding.modify(
        open_store(spark, args.source), dict(args.rows), seed=args.seed
    )
    print({name: change.row_count for name, change in changes.items()})


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the source into the stage."""
    source = open_source(spark, args.source)
    stage = Stage(open_store(spark, args.stage))
    day_columns = dict(args.day_column)
    tables = [
        (
            replace(t, cursor=replace(t.cursor, day_column=day_columns.get(t.name)))
            if t.cursor
            else t
        )
        for t in TABLES
    ]
    print(
        run_load(
            source, stage, args.mode, args.strategy, tables=tables, include=args.include
        )
    )


def _append_each(spark: SparkSession, args: argparse.Namespace) -> int:
    """Append each table in full as a separate load; exit with status 1 if any load fails."""
    source = open_source(spark, args.source)
    stage = Stage(open_store(spark, args.stage))
    reports = append_table_by_table(source, stage, TABLES)
    print(*reports.values(), sep="\n")
    return int(any(report.error for report in reports.values()))


def _views(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the current-state views."""
    print(
        publish_actual_views(Stage(open_store(spark, args.stage)), TABLES, args.include)
    )


def _counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show total and updated row counts for a source or a stage."""
    source = open_source(spark, args.location)
    relation_count = len(source.tables() + source.views())
    for counts_df in (
        count_relation_rows(source, args.include),
        count_rows_with_cursor(source, args.include),
    ):
        counts_df.show(relation_count, truncate=False)


def _clear(spark: SparkSession, args: argparse.Namespace) -> None:
    """Truncate all stage tables."""
    open_store(spark, args.stage).clear()


def _reset_cursors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reset the cursor positions without deleting any rows."""
    Stage(open_store(spark, args.stage)).reset_cursors()


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in job on an export."""
    result_df = all_jobs()[args.job_name](spark, args.folder)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)


def _parse_table_setting(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if name not in (table.name for table in TABLES):
        raise argparse.ArgumentTypeError(f"unknown table {name!r}")
    return name, value


def _parse_table_count(text: str) -> tuple[str, int]:
    name, count = _parse_table_setting(text)
    return name, int(count)


_ARGUMENTS = {
    "mode": {"nargs": "?", "choices": MODES, "default": MODES[0]},
    "strategy": {"nargs": "?", "choices": STRATEGIES, "default": STRATEGIES[0]},
    "location": {},
    "folder": {"help": "folder of exported tables"},
    "--source": {"required": True, "metavar": "LOCATION"},
    "--stage": {"required": True, "metavar": "LOCATION"},
    "--include": {"nargs": "+", "metavar": "TABLE", "help": "only these tables"},
    "--day-column": {
        "nargs": "+",
        "type": _parse_table_setting,
        "default": [],
        "metavar": "TABLE=COLUMN",
        "help": "the date of the cursor by which a file source is partitioned",
    },
    "--facts": {"type": int, "default": seeding.SEED_FACTS},
    "--rows": {
        "nargs": "+",
        "type": _parse_table_count,
        "default": [],
        "metavar": "TABLE=COUNT",
    },
    "--seed": {"type": int, "default": 0},
    "--output": {
        "help": "new folder to write the result to, instead of showing its first rows"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stagewright", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *arg_names: str, **leading_args: dict
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name, options in {
            **leading_args,
            **{a: _ARGUMENTS[a] for a in arg_names},
        }.items():
            subparser.add_argument(arg_name, **options)
        subparser.set_defaults(run=handler)

    add_command("setup", _setup, "--source", "--stage", "--facts")
    add_command("populate", _populate, "--source", "--rows", "--seed")
    add_command("modify", _modify, "--source", "--rows", "--seed")
    add_command(
        "load",
        _load,
        "mode",
        "strategy",
        "--source",
        "--stage",
        "--include",
        "--day-column",
    )
    add_command("append-each", _append_each, "--source", "--stage")
    add_command("views", _views, "--stage", "--include")
    add_command("counts", _counts, "location", "--include")
    add_command("clear", _clear, "--stage")
    add_command("reset-cursors", _reset_cursors, "--stage")
    add_command(
        "job", _job, "folder", "--output", job_name={"choices": sorted(all_jobs())}
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stagewright").setLevel(logging.INFO)
    # Each command runs in a separate process, so datasets need a persistent catalog.
    spark = SparkSession.getActiveSession() or build_session(
        settings={} if args.run is _job else {"spark.sql.catalogImplementation": "hive"}
    )
    return args.run(spark, args) or 0
