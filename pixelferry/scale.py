"""Size-aware join and partitioning helpers for DataFrames that contain image bytes."""

from __future__ import annotations

from itertools import islice
from statistics import mean
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    least,
    lit,
    octet_length,
    struct,
    to_json,
)

from pixelferry.session import get_target_parallelism
from pixelferry.storage import file_size

# Maximum size in bytes for the library's explicit broadcast hints; -1 disables them.
BROADCAST_LIMIT_SETTING = "spark.pixelferry.broadcastLimit"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
# Target number of bytes per task when reading individual files or tar archives.
TASK_BYTES_SETTING = "spark.pixelferry.taskBytes"

_ROW_GROUP_BYTES = 128 * 2**20
# Estimated cost of opening a file, as the number of bytes readable in the same time.
_FILE_OPEN_COST_BYTES = 2**16
_SAMPLED_FILES = 8
_MAX_PUSHDOWN_KEYS = 1_000


def broadcast_if_small(df: DataFrame, bounded_by: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit; otherwise return ``df``.

    Spark only learns the size of a filtered or aggregated join side after it has started to
    shuffle the other side, which is too late when that side contains the images.

    Args:
        bounded_by: A DataFrame that is cheaper to measure and whose size is an approximate
            upper bound for ``df``.
    """
    return (
        broadcast(df)
        if is_broadcastable(df if bounded_by is None else bounded_by)
        else df
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Check a narrow DataFrame's JSON size, a conservative estimate, against the broadcast limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (
        df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= limit


def prevent_auto_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame whose tasks read directly from storage.

    Spark would otherwise estimate its size from the input file listing and might broadcast it.
    """
    return df.hint("merge")


def push_down_join_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Push the join keys of ``keys_df`` down to the scan of ``rows`` if there are few enough.

    The scan can then skip files and row groups with no matching keys. The result of the
    subsequent join is unchanged.
    """
    keys = [row[0] for row in keys_df.select(key).take(_MAX_PUSHDOWN_KEYS + 1)]
    return rows.where(col(key).isin(keys)) if len(keys) <= _MAX_PUSHDOWN_KEYS else rows


def count_scan_tasks(df: DataFrame) -> int:
    """Return the number of scan tasks for a DataFrame whose plan has no shuffles."""
    return df.rdd.getNumPartitions()


def repartition_if_small(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    A scan has at most one non-empty task per Parquet row group. Input with at least one row
    group per core is returned unchanged, so large tables are never shuffled here.

    Args:
        like: The source scan of the images in ``df``, if ``df`` also has other inputs.
    """
    parallelism = get_target_parallelism(df.sparkSession)
    # Unlike DataFrame.inputFiles(), this avoids copying the paths from the JVM to Python.
    files = (df if like is None else like)._jdf.inputFiles()
    if not 0 < len(files) < parallelism:
        return df
    estimated_bytes = len(files) * mean(
        file_size(unquote(file)) for file in islice(files, _SAMPLED_FILES)
    )
    return (
        df.repartition(parallelism)
        if estimated_bytes < parallelism * _ROW_GROUP_BYTES
        else df
    )


def estimate_file_tasks(files_df: DataFrame) -> int:
    """Estimate the number of tasks needed to read the listed files from their ``file_bytes``.

    This bounds the work repeated on a task retry, regardless of input size. A file of unknown
    size counts as one full task.
    """
    spark = files_df.sparkSession
    bytes_per_task = int(spark.conf.get(TASK_BYTES_SETTING, str(_ROW_GROUP_BYTES)))
    file_cost = least(col("file_bytes") + _FILE_OPEN_COST_BYTES, lit(bytes_per_task))
    n_files, n_tasks = files_df.select(
        count("*"), ceil(F.sum(file_cost) / bytes_per_task)
    ).first()
    return max(n_tasks or 1, min(n_files, get_target_parallelism(spark)))


def repartition_by_bytes(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing evenly, using the count from :func:`estimate_file_tasks`."""
    return files_df.repartition(estimate_file_tasks(files_df))
