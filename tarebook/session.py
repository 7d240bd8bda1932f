"""Spark session setup, configuration helpers and the directory shared with executors."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK_CONF = "spark.tarebook.rowsPerTask"
BROADCAST_BYTES_CONF = "spark.tarebook.broadcastBytes"

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs, which also run on any Spark Classic session."""
    builder = SparkSession.builder.appName("tarebook").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows of one group per task, above which operators split the group."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold, in bytes, that operators apply to measured table sizes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(32 << 20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder, which goes when the program
    ends. A cluster must name one, because a folder on one machine would be lost with that machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        if checkpoint_dir is None:
            checkpoint_dir = tempfile.mkdtemp(prefix="tarebook-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently, wait for all, then return results or re-raise."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def setting(spark: SparkSession, key: str, value: int | str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Limit file listing parallelism for reads started in this block, to avoid a task per path."""
    is_unset = spark.conf.get(_LISTING_PARALLELISM_CONF, None) is None
    if is_unset:
        spark.conf.set(
            _LISTING_PARALLELISM_CONF, max(spark.sparkContext.defaultParallelism, 16)
        )
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_LISTING_PARALLELISM_CONF)
