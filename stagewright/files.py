"""Hadoop file system helpers and scratch space in the shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Writes a DataFrame to storage and reads it back: a `CheckpointStore` or `materialize`.
Materializer = Callable[[DataFrame], DataFrame]


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the files and subdirectories directly under `directory`."""
    file_system, hadoop_path = _resolve(spark, directory)
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


class ManagedDirectory:
    """A uniquely named directory created by this process.

    These are the only paths the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._hadoop_path = _resolve(spark, self.path)
        self._file_system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process (`local[n]`)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives their loss."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _create_local_temp_dir()


@cache
def _create_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='stagewright-')}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> ManagedDirectory:
    """Create a scratch directory under the checkpoint directory, deleted on application exit."""
    scratch_dir = ManagedDirectory(spark, get_checkpoint_dir(spark), prefix)
    scratch_dir.remove_on_exit()
    return scratch_dir


class CheckpointStore:
    """Checkpoints intermediate results as Parquet so that each is computed exactly once.

    A checkpointed DataFrame survives executor loss, is unaffected by changes to its source, and has
    a known size that Spark uses to choose a join strategy. When used as a context manager, the
    store deletes its files on exit; otherwise they are kept until the application ends.
    """

    def __init__(self) -> None:
        self._folders: list[ManagedDirectory] = []

    def __call__(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        scratch_dir = create_scratch_dir(rows.sparkSession, "spool")
        self._folders.append(scratch_dir)
        rows.write.parquet(scratch_dir.path, mode="append", partitionBy=partition_by)
        return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.path)

    def __enter__(self) -> CheckpointStore:
        return self

    def __exit__(self, *_exc_info) -> None:
        while self._folders:
            self._folders.pop().remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for the lifetime of the application."""
    return CheckpointStore()(rows)
