"""Hot key detection and data skew mitigation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stagewright.functions.literals import column

SALT = "_salt"

_SAMPLE_SHARE = 0.01
_MIN_SAMPLED_ROWS = 20


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """Detects, for each of `keys`, the values that fill more than half a shuffle partition.

    A key can have at most two hot values per partition. They are estimated from a sample and only
    affect partitioning, so a misclassified value hurts performance but never correctness. A single
    scan covers all keys and runs lazily on first use.
    """

    def __init__(self, rows: DataFrame, keys: Iterable[Sequence[str]]):
        self._rows = rows
        self._keys = [tuple(key) for key in keys]

    def condition(self, key: Sequence[str]) -> Column | None:
        """Return a predicate matching the hot values of `key`, or None if it has none."""
        key_index = self._keys.index(tuple(key))
        hot_hashes = sorted(
            value_hash for index, value_hash in self._hot if index == key_index
        )
        return self._hash(key).isin(hot_hashes) if hot_hashes else None

    def _hash(self, key: Sequence[str]) -> Column:
        # Cast so that equal keys hash the same even in a DataFrame where they have a different type.
        schema = self._rows.schema.toNullable()
        return xxhash64(*(column(name).try_cast(schema[name].dataType) for name in key))

    @cached_property
    def _hot(self) -> list[tuple[int, int]]:
        """The `(key index, value hash)` pair for each hot value."""
        max_hot_values = 2 * get_shuffle_partitions(self._rows) * len(self._keys)
        hashes_df = self._rows.select(
            array(*map(self._hash, self._keys)).alias("hashes")
        )
        sample_df = hashes_df.sample(_SAMPLE_SHARE, seed=0).select(posexplode("hashes"))
        totals_df = sample_df.select(struct("*").alias("value")).rollup("value").count()
        counts = dict(totals_df.orderBy(desc("count")).take(max_hot_values + 1))
        threshold = max(counts.pop(None, 0) / max_hot_values, _MIN_SAMPLED_ROWS)
        return [value for value, count in counts.items() if count > threshold]


def salt_hot_keys(
    rows: DataFrame,
    other_df: DataFrame,
    key: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of `rows` and replicate the matching rows of `other_df` for each salt.

    Returns both DataFrames and the join key. `hot_keys` may come from another DataFrame that has a
    similar key distribution to `rows` and is cheaper to scan.

    The salt is derived from the input partition ID: unlike a row hash it spreads out duplicate rows,
    and unlike `rand` it is stable across task retries.
    """
    is_hot = (hot_keys or HotKeys(rows, [key])).condition(key)
    if is_hot is None:
        return rows, other_df, list(key)
    num_salts = get_shuffle_partitions(rows)
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return (
        rows.withColumn(SALT, salt),
        other_df.withColumn(SALT, explode(salts)),
        [*key, SALT],
    )


def without_hot_repeats(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate hot-key rows before a window partitioned by key, which handles other duplicates.

    A full `distinct` would also protect the window from skew, but would shuffle every row twice.
    """
    is_hot = HotKeys(rows, [key]).condition(key)
    return (
        rows
        if is_hot is None
        else rows.filter(~is_hot).union(rows.filter(is_hot).distinct())
    )
