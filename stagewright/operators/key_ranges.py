"""Summarize a batch's keys as a few ranges for file and row group pruning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit
from pyspark.sql.types import IntegralType, StringType

from stagewright.functions.literals import column

# An integer key's span is split into this many buckets, yielding up to half as many ranges.
_CELLS = 96


@dataclass(frozen=True)
class KeyRanges:
    """Inclusive ranges covering a batch's values in column `name`. `bounds=None` matches any value.

    Large gaps between integer keys are excluded, so an outlier, such as one old key among recent
    ones, adds only a narrow range to the scan rather than everything in between.
    """

    name: str
    bounds: Sequence[tuple] | None

    @classmethod
    def of(cls, batch: DataFrame, key: Sequence[str]) -> KeyRanges:
        """Compute the ranges for the first key column."""
        name, key_col = key[0], column(key[0])
        if not isinstance(batch.schema[name].dataType, IntegralType | StringType):
            return cls(name, None)
        non_null_df = batch.filter(key_col.isNotNull())
        min_max = (F.min(key_col), F.max(key_col))
        min_key, max_key = non_null_df.agg(*min_max).first()
        if not isinstance(min_key, int):
            return cls(name, [] if min_key is None else [(min_key, max_key)])
        width = (max_key - min_key) // _CELLS + 1
        bounds = []
        buckets = non_null_df.groupBy(call_function("div", key_col, lit(width))).agg(
            *min_max
        )
        for _, low, high in sorted(buckets.collect()):
            should_merge = bounds and low - bounds[-1][1] <= 2 * width
            bounds.append((bounds.pop()[0] if should_merge else low, high))
        return cls(name, bounds)

    @property
    def condition(self) -> Column:
        if self.bounds is None:
            return lit(True)
        return reduce(
            or_,
            (column(self.name).between(*key_range) for key_range in self.bounds),
            lit(False),
        )

    @property
    def are_integers(self) -> bool:
        return bool(self.bounds) and isinstance(self.bounds[0][0], int)

    def overlap(self, min_key: int, max_key: int) -> bool:
        return any(low <= max_key and min_key <= high for low, high in self.bounds)
