"""Source backed by existing DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stagewright.sources.base import Source


class FrameSource(Source):
    """A source that exposes arbitrary DataFrames as named tables."""

    def __init__(self, spark: SparkSession, dataframes: Mapping[str, DataFrame]):
        self.spark = spark
        self._frames = dict(dataframes)

    def tables(self) -> list[str]:
        return list(self._frames)

    def read(self, name: str) -> DataFrame:
        return self._frames[name]
