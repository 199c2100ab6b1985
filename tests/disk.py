"""Helpers for inspecting a local session's disk usage and the shuffles in a query plan."""

import os
import time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from courtform.session import get_shared_dir


def list_files(directory: str) -> set[Path]:
    """List all files under a directory recursively."""
    return {
        Path(parent, name) for parent, _, names in os.walk(directory) for name in names
    }


def list_checkpoint_files(spark: SparkSession) -> set[Path]:
    """List only this session's checkpoint files. Other sessions may use the same shared directory."""
    get_shared_dir(spark)
    return list_files(spark.sparkContext.getCheckpointDir().removeprefix("file:"))


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """List the shuffle data files in Spark's local directories."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        file
        for directory in local_dirs
        for file in list_files(directory)
        if file.suffix == ".data"
    }


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the session's cumulative shuffle write bytes, including data already cleaned up."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def get_total_size(files: set[Path]) -> int:
    """Return the total size in bytes of the files that still exist."""
    return sum(file.stat().st_size for file in files if file.exists())


def wait_for_size_below(files: set[Path], limit_bytes: int) -> bool:
    """Return whether the total file size drops below ``limit_bytes`` before the timeout.

    Polls because Spark deletes the files asynchronously.
    """
    deadline = time.monotonic() + 10
    while get_total_size(files) >= limit_bytes and time.monotonic() < deadline:
        time.sleep(0.1)
    return get_total_size(files) < limit_bytes


def get_shuffle_schemas(df: DataFrame) -> list[str]:
    """Return the schema of each shuffle exchange in the physical plan."""
    schemas = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            schemas.append(node.schema().catalogString())
        stack += map(node.children().apply, range(node.children().size()))
    return schemas
