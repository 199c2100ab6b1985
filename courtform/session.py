"""Spark session setup and utilities for storing intermediate results in a shared directory."""

import socket
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(settings: dict | None = None) -> SparkSession:
    """Build a session with the project's tuned defaults, extended or overridden by ``settings``."""
    options = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # The five families generate more classes than fit in the default 100-entry codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        ALLOW_DUPLICATE_KEYS_SETTING: "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **(settings or {}),
    }
    return SparkSession.builder.appName("courtform").config(map=options).getOrCreate()


def build_local_session(cores: int | str = "*", memory: str = "4g") -> SparkSession:
    """Build a local session with few shuffle partitions and a JVM tuned for throughput."""
    jvm_options = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": "8",
            # Over TCP, delayed ACKs add about 40 ms to every Python task.
            "spark.python.unix.domain.socket.enabled": hasattr(socket, "AF_UNIX"),
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": jvm_options,
        }
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, which are valid but rejected by Spark by default.

    The setting is session-wide. Jobs that decode responses call this at startup in case their
    session was not created by :func:`build_session`.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="courtform-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, grouped by application for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_shared_dir(spark)}/courtform-{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def snapshot(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint`, but as Parquet.

    This enables column pruning and gives the planner accurate size statistics. Iterative jobs need
    those: a checkpoint retains the planner's size estimate, which is squared by every self-join.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "snapshot")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def release_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up each query's shuffle files as soon as the query finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        # With concurrent jobs, only the one that enabled the setting may restore it.
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint_sequentially(dfs: Iterable[DataFrame]) -> DataFrame:
    """Checkpoint DataFrames one by one, freeing shuffle files after each, and union the results."""

    def checkpoint_with_cleanup(df: DataFrame) -> DataFrame:
        with release_shuffles(df.sparkSession):
            # A DataFrame captures the cleanup setting at creation, so create a new one.
            return checkpoint(df.select("*"))

    return reduce(
        lambda acc, df: acc.unionByName(df), map(checkpoint_with_cleanup, dfs)
    )


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Call ``action`` on each item in a thread pool so independent Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
