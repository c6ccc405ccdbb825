"""Load monitoring: volume, freshness and growth of staging tables.

Staged rows are aggregated to one row per load or day before any window function is applied.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    median,
    percentile_approx,
    regr_slope,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from stagewright.functions.literals import columns
from stagewright.functions.times import whole_seconds_between
from stagewright.operators.actuals import filter_by_loads, with_load_time
from stagewright.operators.schema import union_by_name, union_with_label
from stagewright.spec import COMPLETED, LOADED_AT, LOAD_ID, TableSpec

StagedTables = Mapping[TableSpec, DataFrame]

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_BITS = 15
# Limits the rank error of approximate quantiles to 0.1% of the rows.
_QUANTILE_ACCURACY = 1000


def _load_day() -> Column:
    return col(LOADED_AT).cast("date").alias("load_day")


def build_ledger_report(
    staged: StagedTables,
    ledger: DataFrame,
    count_aliases: Mapping[TableSpec, str],
    watched: TableSpec,
) -> DataFrame:
    """Report the state and per-table row counts of every load in the ledger or the staged data.

    `count_aliases` maps each table to the name of its row count column. `max_cursor` is the maximum
    cursor written to the `watched` table.
    """
    summaries = union_by_name(
        df.groupBy(LOAD_ID).agg(
            count("*").alias(count_aliases[table]),
            (count("*") - count_distinct(*columns(table.key))).alias("repeated_rows"),
            *(
                [F.max(table.cursor.value).alias("max_cursor")]
                if table == watched
                else []
            ),
        )
        for table, df in staged.items()
    )
    status = F.max("status")
    load_state = when(status == COMPLETED, "completed").when(
        status.isNull(), "unlisted"
    )
    count_cols = [*count_aliases.values(), "repeated_rows"]
    return (
        union_by_name([ledger, summaries])
        .groupBy(LOAD_ID)
        .agg(
            load_state.otherwise("failed").alias("load_state"),
            *(F.max(name).alias(name) for name in ("load_mode", "inserted_at")),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols),
            F.max("max_cursor").alias("max_cursor"),
        )
    )


def estimate_view_growth(staged: StagedTables, loads: DataFrame) -> DataFrame:
    """Count loaded rows and estimate daily and cumulative distinct keys, per table and day.

    Only one HyperLogLog sketch per day is shuffled. The cumulative union of the sketches estimates
    the size of the current-state view on each day.
    """
    key_hashes = {
        table.name: with_load_time(df, loads).select(
            _load_day(), xxhash64(*columns(table.key)).alias("key")
        )
        for table, df in staged.items()
    }
    running_window = Window.partitionBy("table_name").orderBy("load_day")
    return (
        union_with_label(key_hashes)
        .groupBy("table_name", "load_day")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("key", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("day_keys", hll_sketch_estimate("sketch"))
        .withColumn(
            "total_keys",
            hll_sketch_estimate(hll_union_agg("sketch").over(running_window)),
        )
        .drop("sketch")
    )


def compute_lag_quantiles(
    staged: StagedTables, loads: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute lag percentiles per table and day, in seconds from row change to load completion."""
    lags = {
        table.name: with_load_time(
            df.filter(table.cursor.value.isNotNull()), loads
        ).select(
            _load_day(),
            whole_seconds_between(table.cursor.value, col(LOADED_AT)).alias("lag"),
        )
        for table, df in staged.items()
    }
    quantiles = percentile_approx(
        "lag", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        union_with_label(lags)
        .groupBy("table_name", "load_day")
        .agg(
            count("*").alias("row_count"),
            *(quantiles[i].alias(f"p{p}_lag") for i, p in enumerate(percentiles)),
            F.max("lag").alias("max_lag"),
        )
    )


def detect_volume_anomalies(
    staged: StagedTables, loads: DataFrame, tolerance: float
) -> DataFrame:
    """Score each load's key count against its table's median and median absolute deviation (MAD).

    A load is flagged as `unusual` if it is more than `tolerance` MADs from the median.
    """
    key_counts = {
        table.name: filter_by_loads(df, loads)
        .groupBy(LOAD_ID)
        .agg(count_distinct(*columns(table.key)).alias("key_count"))
        for table, df in staged.items()
    }
    table_window = Window.partitionBy("table_name")
    deviation = col("key_count") - col("median_keys")
    return (
        union_with_label(key_counts)
        .withColumn("median_keys", median("key_count").over(table_window))
        .withColumn("spread", median(F.abs(deviation)).over(table_window))
        .withColumn("score", try_divide(deviation, col("spread")))
        .withColumn("unusual", F.abs(deviation) > tolerance * col("spread"))
    )


def forecast_growth(
    staged: StagedTables, loads: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Forecast each table's row count at each horizon (in days) by linear regression on daily size.

    The fit uses every calendar day from the first load to the last, including days with no load.
    """
    calendar = (
        loads.select(_load_day())
        .agg(sequence(F.min("load_day"), F.max("load_day")).alias("days"))
        .select(explode("days").alias("load_day"), lit(0).alias("added"))
        .withColumn("table_name", explode(lit([table.name for table in staged])))
    )
    added_rows = {
        table.name: with_load_time(df, loads).select(_load_day(), lit(1).alias("added"))
        for table, df in staged.items()
    }
    running_window = Window.partitionBy("table_name").orderBy("load_day")
    slope = coalesce(regr_slope("size", "day"), lit(0.0))
    forecast = col("fitted_now") + col("rows_per_day") * col("horizon_days")
    return (
        union_by_name([calendar, union_with_label(added_rows)])
        .groupBy("table_name", "load_day")
        .agg(F.sum("added").alias("added"))
        .withColumns(
            {
                "day": row_number().over(running_window) - 1,
                "size": F.sum("added").over(running_window),
            }
        )
        .groupBy("table_name")
        .agg(
            F.max("size").alias("current_rows"),
            slope.alias("rows_per_day"),
            (avg("size") + slope * (F.max("day") - avg("day"))).alias("fitted_now"),
        )
        .withColumn("horizon_days", explode(lit(list(horizons))))
        .withColumn("forecast_rows", forecast)
        .select(
            "table_name",
            "horizon_days",
            "current_rows",
            "rows_per_day",
            "forecast_rows",
        )
    )
