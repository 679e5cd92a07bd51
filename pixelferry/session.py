"""Spark session configuration and shared storage for intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from pixelferry.storage import RunFolder, split_location

# Streams never drop late rows, so state grows with key cardinality. Use RocksDB to keep it on
# disk instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    **STATE_STORE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Joined labels are already sorted by image, so aggregation needs no hash table or extra sort.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    # Rows contain full images, so the default of 4,096 rows per batch can exhaust task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # One job has more stages than the default codegen cache holds, so each batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing Python call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Approximate maximum bytes of file content per batch sent to or from a Python worker.
BATCH_BYTES = 2**22

_DYNAMIC_ALLOCATION_TASKS = 200


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept a custom session."""
    builder = SparkSession.builder.appName("pixelferry")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that defaults the Arrow batch size limit to ``BATCH_BYTES``.

    A task buffers several batches at once, and rows containing whole files fill each to the limit.
    """
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use every core.

    Dynamic allocation only adds executors while tasks are pending, so it gets a higher minimum.
    """
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    )
    return max(
        spark.sparkContext.defaultParallelism,
        _DYNAMIC_ALLOCATION_TASKS if uses_dynamic_allocation else 1,
    )


def qualify_path(spark: SparkSession, location: str | os.PathLike) -> str:
    """Fully qualify a path so that Spark and Python workers resolve it to the same location."""
    location = os.fspath(location).rstrip("/")
    if split_location(location)[0]:
        return location
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if split_location(default_fs)[0] in ("", "file"):
        return os.path.abspath(location)
    if not location.startswith("/"):
        raise ValueError(
            f"{location!r} must be an absolute path or a URI on {default_fs}"
        )
    return default_fs.rstrip("/") + location


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pixelferry-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{qualify_path(spark, checkpoint_dir)}/pixelferry"


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder for results that must outlive the call."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:16]}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary subfolder of the shared folder and delete it on exit."""
    folder = RunFolder(get_shared_folder(spark), purpose)
    try:
        yield folder.location
    finally:
        folder.discard()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
