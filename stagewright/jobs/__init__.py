"""Built-in jobs for the star schema. Each takes `(spark, folder)` and returns a DataFrame.

`folder` is a read-only export with one Parquet table per name, as described in `export.py`. Jobs
that modify tables work on a private copy in the checkpoint directory and read their result back
from it. For each deterministic job, `sql/` defines the expected result in DuckDB SQL.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all jobs in this package and return them keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    modules = (import_module(module_info.name) for module_info in module_infos)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def expected_sql(job_name: str) -> str:
    """Return the reference SQL that computes a job's result from the same tables without Spark."""
    return (
        files(__package__)
        .joinpath("sql", f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )
