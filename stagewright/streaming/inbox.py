"""Read a landing folder of Parquet files as a stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ntile
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stagewright.files import create_scratch_dir
from stagewright.functions.literals import timestamp_ntz_literal
from stagewright.functions.seeded import random_int_below
from stagewright.spec import SNAPSHOT_AT

DEFAULT_DELIVERY_COUNT = 3


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder. Without a limit, each batch reads all new files."""
    reader = spark.readStream.schema(schema)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


def split_into_random_deliveries(
    df: DataFrame, num_deliveries: int = DEFAULT_DELIVERY_COUNT
) -> list[DataFrame]:
    """Split rows read from Parquet into random deliveries, seeded by file name and row index.

    Rows arrive out of order, and duplicates usually end up in different deliveries.
    """
    metadata = df.metadataColumn("_metadata")
    delivery_id = random_int_below(
        num_deliveries, "delivery", metadata.file_name, metadata.row_index
    )
    return [df.filter(delivery_id == i) for i in range(num_deliveries)]


def split_into_snapshot_deliveries(
    snapshots_df: DataFrame, num_deliveries: int = DEFAULT_DELIVERY_COUNT
) -> list[DataFrame]:
    """Group complete snapshots into at most `num_deliveries` deliveries, in chronological order."""
    delivery_id = ntile(num_deliveries).over(Window.orderBy(SNAPSHOT_AT))
    times_df = (
        snapshots_df.select(SNAPSHOT_AT).distinct().withColumn("delivery", delivery_id)
    )
    time_ranges = sorted(
        times_df.groupBy("delivery")
        .agg(F.min(SNAPSHOT_AT), F.max(SNAPSHOT_AT))
        .collect()
    )
    predicates = (
        col(SNAPSHOT_AT).between(*map(timestamp_ntz_literal, bounds))
        for _, *bounds in time_ranges
    )
    return list(map(snapshots_df.where, predicates)) or [snapshots_df]


def replay(
    deliveries: Sequence[DataFrame], sink: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Replay stored rows through a streaming sink, as in a backfill.

    After each delivery the query processes all available data and stops, so each subsequent
    delivery is handled by a query restarted from the checkpoint.
    """
    spark = deliveries[0].sparkSession
    schema = deliveries[0].schema
    scratch_dir = create_scratch_dir(spark, "stream")
    inbox_path = f"{scratch_dir.path}/inbox"
    checkpoint_path = f"{scratch_dir.path}/checkpoint"
    for delivery in deliveries:
        delivery.write.mode("append").parquet(inbox_path)
        writer = sink(read_inbox(spark, inbox_path, schema)).option(
            "checkpointLocation", checkpoint_path
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    scratch_dir.remove()
