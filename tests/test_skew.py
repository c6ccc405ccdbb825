"""Test that heavily skewed joins match plain joins and spread the hot key across tasks."""

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from stagewright import FrameSource
from stagewright.jobs.extracts import FACTS_WITH_PARENT_VALUES
from stagewright.operators import joins, skew
from tests.support import assert_rows_equal, get_physical_plan

ROW_COUNT = 90_000


@pytest.fixture
def wide_shuffles(settings, no_broadcast):
    settings("spark.sql.shuffle.partitions", 32)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


def skewed(spark, hot_key):
    """Return a DataFrame in which a third of the rows are exact duplicates with key `hot_key`."""
    is_hot, id_col = col("id") % 3 == 0, col("id")
    return spark.range(0, ROW_COUNT, 1, 32).select(
        when(is_hot, hot_key).otherwise(id_col % 5000).alias("key"),
        when(is_hot, 0).otherwise(id_col).alias("payload"),
    )


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("wide_shuffles")
@pytest.mark.parametrize("hot", [4, 5, None], ids=["matched", "unmatched", "null"])
def test_lookup_spreads_hot_key_across_partitions_and_matches_plain_join(spark, hot):
    df = skewed(spark, hot)
    lookup_df = spark.range(0, 5000, 2).select(col("id").cast("int").alias("key"), "id")
    assert get_max_partition_fraction(df.join(lookup_df, "key", "left")) > 1 / 3
    assert get_max_partition_fraction(joins.lookup(df, lookup_df, ["key"])) < 0.1
    for how in ("left", "left_anti"):
        assert_rows_equal(
            joins.lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
        )


def test_hot_keys_of_multiple_columns_are_detected_in_one_scan(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = spark.range(ROW_COUNT).selectExpr(
        "if(id % 3 = 0, -1, id) AS a", "if(id % 4 = 0, NULL, -id) AS b", "id AS c"
    )
    hot_keys = skew.HotKeys(
        df.mapInArrow(count_scanned_rows, df.schema), [["a"], ["b"], ["c"]]
    )
    assert rows_scanned.value == 0
    assert df.filter(hot_keys.condition(["a"])).count() == ROW_COUNT // 3
    assert df.filter(hot_keys.condition(["b"])).count() == ROW_COUNT // 4
    assert hot_keys.condition(["c"]) is None
    assert rows_scanned.value == ROW_COUNT


def test_lookup_table_is_broadcast_only_within_threshold(spark, settings):
    df = spark.range(10**7).toDF("key")
    lookup_df = spark.range(1000).toDF("key").distinct()
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup(df, lookup_df, ["key"], "left_anti")
    )
    settings("spark.sql.autoBroadcastJoinThreshold", 1000)
    plan = get_physical_plan(joins.lookup(df, lookup_df, ["key"], "left_anti"))
    assert "Broadcast" not in plan and skew.SALT not in plan


def test_removes_duplicates_of_hot_keys_only(spark):
    deduplicated_df = skew.without_hot_repeats(skewed(spark, -1), ["key"])
    assert deduplicated_df.count() == ROW_COUNT * 2 // 3 + 1


@pytest.mark.parametrize("broadcast_limit", [-1, 10**7])
def test_as_of_lookup_matches_brute_force_search(
    spark, frame, settings, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng, versions = random.Random(0), {}
    for key in range(40):
        starts = sorted(rng.randrange(10) for _ in range(rng.randrange(1, 8)))
        intervals = zip(starts, [*starts[1:], None])
        versions[key] = [
            (key, *interval, rng.choice(["a", "b", None])) for interval in intervals
        ]
    df = skewed(spark, 4).withColumn("time", spark_partition_id() % 10)
    schema = "key long, valid_from int, valid_to int, value string"
    history_df = frame(
        [version for key_versions in versions.values() for version in key_versions],
        schema,
    )

    def get_expected_row(row):
        candidates = [
            value
            for _, start, _, value in versions.get(row.key, [])
            if start <= row.time
        ]
        return (*row, candidates[-1] if candidates else None)

    assert_rows_equal(
        joins.lookup_as_of(df, history_df, ["key"], "time"),
        map(get_expected_row, df.collect()),
    )


@pytest.mark.usefixtures("wide_shuffles")
def test_aqe_splits_skewed_join_partitions_in_user_query(spark, settings):
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = skewed(spark, 4).selectExpr(
        "key AS dict1_id", "key AS dict2_id", "rand(0) AS filler"
    )
    lookup_df = spark.range(5000).selectExpr(
        "id AS dict_id", "string(id) AS dict_value"
    )
    source = FrameSource(
        spark,
        {"table_data": facts_df, "dict1_data": lookup_df, "dict2_data": lookup_df},
    )
    joined_df = source.query(FACTS_WITH_PARENT_VALUES)
    assert len(joined_df.collect()) == ROW_COUNT
    assert get_physical_plan(joined_df).count("skew=true") == 2
