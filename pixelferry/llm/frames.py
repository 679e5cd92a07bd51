"""Keyed DataFrame operations that stay parallel under heavy key skew.

These helpers use only DataFrame functions. Intermediate results that must be stable are
materialized to the cluster's shared storage, so recomputation after an executor loss cannot change
ids that have already been assigned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from pixelferry.sinks.tables import materialize

_SALTS_PER_TASK = 4
_MIN_ROWS_PER_SALT = 50


def sanitize_text(column: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already used in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Left join ``lookup`` on ``keys``, adding the matching row as the struct ``output_col``.

    The join is null-safe, and the struct is null for unmatched rows. Nesting the ``lookup`` columns
    prevents name collisions with the columns of ``rows``.
    """
    conditions = [
        col(output_col)[column].eqNullSafe(value) for column, value in keys.items()
    ]
    return rows.join(lookup.select(struct("*").alias(output_col)), conditions, "left")


def shuffle_hash_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Run :func:`lookup_join` against a narrow table with one row per input row.

    The table grows with the input, so it is never broadcast. A shuffle hash join avoids sorting
    the wide input rows.
    """
    return lookup_join(
        rows, materialize(lookup, "places").hint("shuffle_hash"), keys, output_col
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Mapping[str, Column],
    output_col: str,
    salt_by: Column,
) -> DataFrame:
    """Run :func:`lookup_join` with salting to handle skewed join keys.

    A key with more than a fraction of the average rows per task is split into salt buckets of that
    size, and its ``lookup`` row is replicated for each bucket. There can only be a few such hot
    keys per task, so the list of hot keys is broadcast.

    Args:
        lookup: One row per key, with the key's row count in ``rows`` as ``n_rows``.
        salt_by: Expression hashed to choose the salt. Should vary among rows with the same key.
    """
    rows_per_salt = max(
        rows.count() / (_SALTS_PER_TASK * get_shuffle_partitions(rows)),
        _MIN_ROWS_PER_SALT,
    )
    salted = lookup.withColumn("n_salts", ceil(col("n_rows") / rows_per_salt))
    salted = salted.withColumn("salt", explode(sequence(lit(0), col("n_salts") - 1)))
    salted = materialize(salted, "salted")
    hot_keys = salted.where(col("salt") == 1).select(*keys, "n_salts")

    key_col, hot_key_col, salt_col = (
        unique_column_name(rows, base_name) for base_name in ("key", "hot", "salt")
    )
    join_keys = {column: col(key_col)[column] for column in keys}
    keyed = rows.withColumn(
        key_col, struct(*(value.alias(column) for column, value in keys.items()))
    )
    keyed = lookup_join(keyed, broadcast(hot_keys), join_keys, hot_key_col).withColumn(
        salt_col, coalesce(pmod(xxhash64(salt_by), col(hot_key_col)["n_salts"]), lit(0))
    )
    return lookup_join(
        keyed, salted, {**join_keys, "salt": col(salt_col)}, output_col
    ).drop(key_col, hot_key_col, salt_col)


def with_running_sums(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a struct per amount with its exclusive running sum (``before``) and group ``total``.

    Rows are range-partitioned, which spreads a large group over many partitions, and summed within
    each partition. Only groups that cross a partition boundary need sums from other partitions.
    These take at most two rows per partition and are broadcast. ``order`` should uniquely identify
    the rows within a group.
    """
    partition_col, position_col, carry_col = (
        unique_column_name(rows, base_name)
        for base_name in ("part", "place", "outside")
    )
    sorted_rows = rows.repartitionByRange(*group, *order).sortWithinPartitions(
        *group, *order
    )
    positions = {
        partition_col: spark_partition_id(),
        position_col: monotonically_increasing_id(),
    }
    materialized = materialize(sorted_rows.withColumns(positions), "sorted")

    keys = {f"key_{index}": col(column) for index, column in enumerate(group)}
    partial_sums = materialized.groupBy(
        partition_col, *(value.alias(key) for key, value in keys.items())
    ).agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
    group_window = Window.partitionBy(*keys)
    preceding_partitions = group_window.orderBy(partition_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross_partition_sums = partial_sums.select(
        partition_col,
        *keys,
        count("*").over(group_window).alias("n_parts"),
        *(
            _running_sum_struct(col(name), preceding_partitions, group_window).alias(
                name
            )
            for name in amounts
        ),
    ).where(col("n_parts") > 1)

    local_window = Window.partitionBy(partition_col, *group)
    preceding_rows = local_window.orderBy(position_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_sums = materialized.repartitionById(
        get_shuffle_partitions(rows), partition_col
    ).withColumns(
        {
            name: _running_sum_struct(amount, preceding_rows, local_window)
            for name, amount in amounts.items()
        }
    )
    joined = lookup_join(
        local_sums,
        broadcast(cross_partition_sums),
        {partition_col: col(partition_col), **keys},
        carry_col,
    )

    def merge_sums(name: str) -> Column:
        local, carry = col(name), col(carry_col)[name]
        return struct(
            (local["before"] + coalesce(carry["before"], lit(0))).alias("before"),
            coalesce(carry["total"], local["total"]).alias("total"),
        )

    return joined.withColumns({name: merge_sums(name) for name in amounts}).drop(
        partition_col, position_col, carry_col
    )


def with_row_key(rows: DataFrame, output_col: str) -> DataFrame:
    """Add a surrogate key that is unique even across duplicate rows, and materialize the result."""
    return materialize(
        rows.withColumn(output_col, monotonically_increasing_id()), "keyed"
    )


def with_duplicate_index(rows: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add a zero-based index among rows with the same ``key``, ordered by content hash.

    In the common case where there are no duplicate keys, the only cost is checking for them.
    """
    if (
        rows.select(col(key).alias("key"))
        .groupBy("key")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return rows.withColumn(output_col, lit(0).cast("long"))
    hash_col = unique_column_name(rows, "content")
    row_key_col = unique_column_name(rows, "row")
    keyed = with_row_key(
        rows.withColumn(hash_col, xxhash64(to_json(struct("*")))), row_key_col
    )
    indexed = with_running_sums(
        keyed, [key], [hash_col, row_key_col], **{output_col: lit(1)}
    )
    return indexed.withColumn(output_col, col(output_col)["before"]).drop(
        hash_col, row_key_col
    )


def _running_sum_struct(
    amount: Column, preceding_window: Window, total_window: Window
) -> Column:
    return struct(
        coalesce(F.sum(amount).over(preceding_window), lit(0)).alias("before"),
        F.sum(amount).over(total_window).alias("total"),
    )
