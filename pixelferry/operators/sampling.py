"""Deterministic fixed-size sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from pixelferry.operators.frames import top_n_per_group


def sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` of the ``n_population`` rows, with a 1-based index in ``draw``.

    Sampling is uniform, and duplicate rows count separately. The result depends only on the seed
    and the row values, not on row order or partitioning.

    Each row gets an exponentially distributed sort key, and the rows with the smallest keys are
    selected. Duplicates are grouped first, and only their smallest keys are generated, as a
    cumulative sum: with ``n`` keys remaining, the gap to the next is exponential with rate ``n``.
    Even a heavily duplicated row therefore produces at most ``size`` candidates.
    """
    if size < 0:
        raise ValueError(f"cannot draw {size} rows")
    columns = df.columns
    copy_index = col("_copy")
    n_copies = col("_n_copies")
    candidates = (
        df.groupBy(columns)
        .agg(count("*").alias("_n_copies"))
        .withColumn("_copy", explode(sequence(lit(1), least(n_copies, lit(size)))))
    )
    gap = -log(_hash_to_uniform(seed, to_json(struct(columns)), copy_index)) / (
        n_copies - copy_index + 1
    )
    sort_key = F.sum(gap).over(Window.partitionBy(columns).orderBy(copy_index))
    order_cols = ["_ticket", *columns]
    sampled_df = (
        candidates.withColumn("_ticket", sort_key).orderBy(order_cols).limit(size)
    )
    # The sample has at most ``size`` rows, so it is safe to number them in a single task.
    sorted_df = sampled_df.agg(
        sort_array(collect_list(struct(order_cols))).alias("sample")
    )
    return sorted_df.select(posexplode("sample").alias("place", "row")).select(
        (col("place") + 1).alias("draw"),
        df.agg(count("*")).scalar().alias("n_population"),
        *(col("row")[name].alias(name) for name in columns),
    )


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], key_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows per group, with a 1-based index in ``draw``.

    ``key_col`` must be unique within each group.
    """
    order_by = [xxhash64(lit(seed), *group_cols, key_col), col(key_col)]
    return top_n_per_group(df, group_cols, order_by, size, "draw")


def _hash_to_uniform(seed: int, *values: Column) -> Column:
    """Hash the arguments to a deterministic uniform value in the open interval (0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *values), 12)
    return (bits + 0.5) / float(2**52)
