"""Helpers for writing Parquet tables and materializing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if

from pixelferry.session import new_work_folder
from pixelferry.sources.tables import read_parquet


def save_table(frame: DataFrame, location: str) -> DataFrame:
    """Write a DataFrame as Parquet to a new location and return a scan of it.

    This truncates the lineage, so losing an executor causes no upstream recomputation. It also
    gives Spark accurate size statistics for choosing between a broadcast join and skew handling.
    """
    frame.write.parquet(location)
    return read_parquet(frame.sparkSession, frame.schema, location)


def save_and_count(
    frame: DataFrame, location: str, condition: Column
) -> tuple[DataFrame, int]:
    """Save with :func:`save_table` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    saved_df = save_table(
        frame.observe(observation, count_if(condition).alias("n")), location
    )
    return saved_df, observation.get["n"]


def save_splits(rows: DataFrame, location: str) -> None:
    """Write Parquet partitioned by ``dataset_id`` and ``split``, rebalanced to avoid small files."""
    partition_columns = ("dataset_id", "split")
    rows.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    ).parquet(location)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Save with :func:`save_table` to a unique path in the cluster's shared folder."""
    return save_table(frame, new_work_folder(frame.sparkSession, purpose))
