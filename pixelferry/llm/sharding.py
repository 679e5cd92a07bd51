"""Split a corpus into shards stratified by source, using only DataFrame functions.

The rows of each source are shuffled with a seed and ranked. Row r of n gets the fractional rank
(r + 1/2) / n, so a global sort on it spreads every source evenly. Any contiguous range of that
order, and therefore every shard and every slot range within it, preserves the source proportions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, isnull, lit, xxhash64

from pixelferry.llm.frames import (
    shuffle_hash_lookup_join,
    get_shuffle_partitions,
    unique_column_name,
    with_duplicate_index,
    with_running_sums,
)
from pixelferry.sources.tables import read_parquet


def interleave_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    Shard row counts differ by at most one. Only ids and sources are sorted, not full rows.

    Every row gets a unique (shard, slot) pair. Duplicate texts, duplicate rows and rows with null
    ids are distributed like any others, and a null source is treated as its own source. Ties in
    fractional rank are broken by a seeded hash. Some shards are empty if there are fewer rows than
    shards. Existing ``shard`` and ``slot`` columns are overwritten; all others pass through. The
    result does not depend on input order or partitioning.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    dup_index_col = unique_column_name(docs, "repeat")
    placement_col = unique_column_name(docs, "placement")
    indexed_df = with_duplicate_index(docs, id_column, dup_index_col)
    join_keys = {"id": col(id_column), "repeat": col(dup_index_col)}
    keys_df = indexed_df.select(
        *(column.alias(name) for name, column in join_keys.items()),
        col(source_column).alias("source"),
        xxhash64(lit(seed), isnull(id_column), *join_keys.values()).alias("draw"),
    )

    sort_keys = ["draw", *join_keys]
    ranked_df = with_running_sums(keys_df, ["source"], sort_keys, rank=lit(1))
    fractional_rank = ((col("rank.before") + 0.5) / col("rank.total")).alias("fraction")
    interleaved_df = with_running_sums(
        ranked_df.select(fractional_rank, *sort_keys),
        [],
        ["fraction", *sort_keys],
        position=lit(1),
    )

    position = col("position.before")
    n_rows = col("position.total")
    shard = _integer_divide(position * n_shards, n_rows)
    slot = position - _integer_divide(shard * n_rows + n_shards - 1, lit(n_shards))
    placements_df = interleaved_df.select(
        *join_keys, shard.cast("int").alias("shard"), slot.alias("slot")
    )
    joined_df = shuffle_hash_lookup_join(
        indexed_df, placements_df, join_keys, placement_col
    )
    new_columns = {name: col(placement_col)[name] for name in ("shard", "slot")}
    return joined_df.withColumns(new_columns).drop(dup_index_col, placement_col)


def write_shards(
    sharded_df: DataFrame, path: str, *, rows_per_file: int = 100_000
) -> DataFrame:
    """Write rows in slot order to a new path and return a DataFrame that reads them back.

    The output is partitioned as ``shard=S/_part=P``, with one file per ``rows_per_file`` slots, so
    multiple tasks can write each shard and readers can consume the files in part order.
    """
    part_col = unique_column_name(sharded_df, "part")
    with_part_df = sharded_df.withColumn(
        part_col, _integer_divide(col("slot"), lit(rows_per_file))
    )
    output_df = with_part_df.repartition(
        get_shuffle_partitions(with_part_df), "shard", part_col
    )
    output_df = output_df.sortWithinPartitions("shard", part_col, "slot")
    output_df.write.partitionBy("shard", part_col).parquet(path)
    return read_parquet(sharded_df.sparkSession, with_part_df.schema, path).drop(
        part_col
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
