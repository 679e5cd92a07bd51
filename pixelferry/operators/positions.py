"""Compute row indexes within groups of any size, without sorting a whole group in one task.

A window partitioned by dataset would send the entire dataset to one task. Instead, the 64-bit
sort key is bucketed into blocks of 2^16 values, and blocks into regions of 2^24 blocks. Rows are
numbered within each block, and offsets come from cumulative row counts of blocks per region and
regions per group. This bounds the size of every window partition regardless of key distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
)

from pixelferry.sinks.tables import materialize

_BLOCK_BITS = 16
_REGION_BITS = 24


def with_row_index(
    df: DataFrame, group_col: str, order_col: str, index_col: str
) -> DataFrame:
    """Add a 0-based row index per group. ``order_col`` must be an integer, unique per group."""
    blocks = _compute_block_offsets(df, group_col, order_col).select(
        group_col, "_block", "_start"
    )
    joined_df = df.withColumn("_block", _block(order_col)).join(
        blocks, [group_col, "_block"]
    )
    return joined_df.select(
        *df.columns, _position([group_col], order_col).alias(index_col)
    )


def with_sorted_row_index(
    df: DataFrame, group_col: str, order_col: str, index_col: str
) -> DataFrame:
    """Like :func:`with_row_index`, for a sort key of any type. Requires a distributed sort."""
    sorted_df = df.orderBy(group_col, order_col).withColumn(
        "_ordinal", monotonically_increasing_id()
    )
    # The ordinals depend on sampled range partition boundaries, so materialize them before use.
    materialized_df = materialize(sorted_df, "sorted")
    return with_row_index(materialized_df, group_col, "_ordinal", index_col).drop(
        "_ordinal"
    )


def get_rows_at_positions(
    df: DataFrame, group_col: str, order_col: str, requests: Sequence[int] | DataFrame
) -> DataFrame:
    """Return the rows at the given positions in each group, with the position as ``requested``.

    Negative positions count from the end, and out-of-range positions return no row. Only blocks
    that contain a requested row are sorted.

    Args:
        requests: Positions to use for all groups, or a DataFrame with the group column and
            ``requested``.
    """
    blocks = _compute_block_offsets(df, group_col, order_col)
    if isinstance(requests, DataFrame):
        blocks = blocks.join(requests, group_col)
    else:
        positions = lit(sorted(set(requests))).cast("array<long>")
        blocks = blocks.withColumn("requested", explode(positions))
    requested = col("requested")
    start = col("_start")
    target = when(requested < 0, requested + col("_group_rows")).otherwise(requested)
    matching_blocks = blocks.where(
        (target >= start) & (target < start + col("_rows"))
    ).select(group_col, "_block", "_start", "requested", target.alias("_wanted"))
    return (
        df.withColumn("_block", _block(order_col))
        .join(matching_blocks, [group_col, "_block"])
        .withColumn("_position", _position([group_col, "requested"], order_col))
        .where(col("_position") == col("_wanted"))
        .select(*df.columns, "requested")
    )


def _block(order_col: str) -> Column:
    return shiftright(col(order_col).cast("long"), _BLOCK_BITS)


def _position(partition_cols: Sequence[str], order_col: str) -> Column:
    block_window = Window.partitionBy(*partition_cols, "_block").orderBy(order_col)
    return col("_start") + row_number().over(block_window) - 1


def _cumulative_row_offset(partition_cols: Sequence[str], order_col: str) -> Column:
    return F.sum("_rows").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - col("_rows")


def _compute_block_offsets(df: DataFrame, group_col: str, order_col: str) -> DataFrame:
    """Compute each block's size (``_rows``), offset (``_start``) and ``_group_rows``."""
    blocks = (
        df.groupBy(group_col, _block(order_col).alias("_block"))
        .agg(count("*").alias("_rows"))
        .withColumn("_region", shiftright("_block", _REGION_BITS))
    )
    regions = (
        blocks.groupBy(group_col, "_region")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            group_col,
            "_region",
            _cumulative_row_offset([group_col], "_region").alias("_start"),
            F.sum("_rows").over(Window.partitionBy(group_col)).alias("_group_rows"),
        )
    )
    start = col("_start") + _cumulative_row_offset([group_col, "_region"], "_block")
    return blocks.join(regions, [group_col, "_region"]).withColumn("_start", start)
