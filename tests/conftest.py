from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from stagewright import Dataset, Stage, build_session
from stagewright.functions.literals import create_local_df
from tests.awkward_export import write_edge_case_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to expose unintended time zone conversions.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def frame(spark):
    """Provide `frame(rows, schema)` to build a small DataFrame."""
    return partial(create_local_df, spark)


@pytest.fixture
def dataset(spark) -> Dataset:
    return Dataset.scratch(spark, "test")


@pytest.fixture
def stage(spark) -> Stage:
    return Stage(Dataset.scratch(spark, "stage"))


@pytest.fixture
def settings(spark) -> Iterator:
    """Provide `settings(name, value)` to override a Spark session config for one test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(settings) -> None:
    """Disable automatic broadcast joins so small tables use the same code paths as large ones."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_edge_case_export(tmp_path_factory.mktemp("awkward"), seed=1)
