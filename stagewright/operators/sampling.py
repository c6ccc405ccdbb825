"""Deterministic samples of an exact size, from a few keys up to most of a table.

The sample consists of the keys with the smallest seeded random values. A global sort and limit
would end in a single task. Instead, a histogram of the uniformly distributed values locates the
narrow range (slice) that contains the n-th value, and each slice is sorted independently.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import call_function, col, lit, row_number, struct

from stagewright.functions.literals import columns, typed_literal
from stagewright.functions.seeded import RANDOM_INT_RANGE, draw
from stagewright.operators.numbering import partition_offset
from stagewright.operators.skew import get_shuffle_partitions

_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class KeySample:
    """A uniform sample of exactly `size` keys from a DataFrame with unique keys."""

    keys: DataFrame
    size: int
    seed: str
    slice_width: int
    slice_sizes: dict[int, int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        size: int,
        seed: str,
        population: int | None = None,
    ) -> KeySample:
        """Sample `size` keys, or all if there are fewer. Pass `population` to skip the row count."""
        if size < 0:
            raise ValueError("A sample cannot have a negative size")
        keys_df = df.select(columns(key))
        population = keys_df.count() if population is None else population
        num_slices = _SLICES_PER_TASK * get_shuffle_partitions(df)
        # Oversample by six standard deviations. If that is not enough, retry over the full range.
        estimated_fraction = (size + 6 * math.sqrt(size) + 30) / max(population, 1)
        for fraction in (estimated_fraction, 1) if estimated_fraction < 1 else (1,):
            width = int(fraction * RANDOM_INT_RANGE) // num_slices + 1
            sliced_df = keys_df.select(
                _slice(draw(seed, *columns(key)), width).alias("slice")
            )
            slice_sizes = dict(
                sliced_df.filter(col("slice") < num_slices)
                .groupBy("slice")
                .count()
                .collect()
            )
            if sum(slice_sizes.values()) >= size:
                break
        return cls(
            keys_df, min(size, sum(slice_sizes.values())), seed, width, slice_sizes
        )

    def numbered(self) -> DataFrame:
        """Return the sampled keys, numbered from 1 in `pick_no`."""
        return self._ranked(from_slice=0).drop("_draw")

    def predicate(self) -> Column:
        """Return a predicate that matches only the sampled keys, so filtering needs no join."""
        if self.size == 0:
            return lit(False)
        ranked_df = self._ranked(from_slice=self._last_slice)
        cutoff_df = ranked_df.filter(col("pick_no") == self.size).drop("pick_no")
        values = zip(cutoff_df.first(), cutoff_df.schema)
        cutoff = [typed_literal(value, f.dataType).alias(f.name) for value, f in values]
        return struct(self._draw, *columns(self.keys.columns)) <= struct(*cutoff)

    @property
    def _draw(self) -> Column:
        return draw(self.seed, *columns(self.keys.columns)).alias("_draw")

    @property
    def _last_slice(self) -> int:
        slice_ids = sorted(self.slice_sizes)
        running_totals = accumulate(
            self.slice_sizes[slice_id] for slice_id in slice_ids
        )
        return next(
            (
                slice_id
                for slice_id, total in zip(slice_ids, running_totals)
                if total >= self.size
            ),
            -1,
        )

    def _ranked(self, from_slice: int) -> DataFrame:
        key = columns(self.keys.columns)
        slice_id = col("_slice")
        rank = row_number().over(Window.partitionBy(slice_id).orderBy("_draw", *key))
        return (
            self.keys.select(self._draw, *key)
            .withColumn("_slice", _slice(col("_draw"), self.slice_width))
            .filter(slice_id.between(from_slice, self._last_slice))
            .select(
                (rank + partition_offset(slice_id, self.slice_sizes)).alias("pick_no"),
                "_draw",
                *key,
            )
            .filter(col("pick_no") <= self.size)
        )


def _slice(random_value: Column, width: int) -> Column:
    return call_function("div", random_value, lit(width))
