"""Read-only source backed by a folder of exported tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stagewright import files
from stagewright.sources.base import Source, select_names


class FolderSource(Source):
    """A source that reads each file or subfolder named `<table>.<format>` as a table.

    `include` limits which tables are listed. `schemas` avoids schema inference, and `options` are
    passed to the file reader.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        include: Collection[str] | None = None,
        schemas: Mapping[str, StructType] | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._include = include
        self._schemas = schemas or {}
        self._format = file_format
        self._options = options or {}

    def tables(self) -> list[str]:
        suffix = f".{self._format}"
        file_names = files.list_names(self.spark, self._folder)
        table_names = (
            name.removesuffix(suffix) for name in file_names if name.endswith(suffix)
        )
        return select_names(table_names, self._include)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.{self._format}"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.options(**self._options)
        return reader.load(self.path(name), self._format, self._schemas.get(name))
