"""Tests for the key-based DataFrame helpers shared by the operators."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql.functions import col, count, spark_partition_id, when

from pixelferry.llm import frames
from tests.compare import get_physical_plan
from tests.llm.corpora import create_df, collect_sorted_rows


def make_skewed_df(spark):
    rare_key = when(col("id") % 2 == 0, (col("id") % 50).cast("string"))
    key = when(col("id") % 3 > 0, "hot").otherwise(rare_key)
    return spark.range(3000).select("id", key.alias("key"))


def test_running_sums_span_partitions_of_large_group(spark, large_plans):
    sums_df = frames.with_running_sums(
        make_skewed_df(spark), ["key"], ["id"], sums=col("id")
    )
    rows_by_key = {}
    for row in sorted(sums_df.withColumn("task", spark_partition_id()).collect()):
        rows_by_key.setdefault(row.key, []).append(row)
    for rows in rows_by_key.values():
        *prefix_sums, total = accumulate((row.id for row in rows), initial=0)
        assert [tuple(row.sums) for row in rows] == [
            (prefix_sum, total) for prefix_sum in prefix_sums
        ]
    assert None in rows_by_key and len({row.task for row in rows_by_key["hot"]}) >= 3


def test_salted_join_spreads_hot_key_across_partitions(spark, large_plans):
    skewed_df = make_skewed_df(spark)
    lookup_df = (
        skewed_df.where("key IS DISTINCT FROM '0'")
        .groupBy("key")
        .agg(count("*").alias("n_rows"))
    )
    joined_df = frames.salted_lookup_join(
        skewed_df, lookup_df, {"key": col("key")}, "found", col("id")
    )
    counts_by_key = dict(lookup_df.collect())
    expected = sorted(
        ((row.id, counts_by_key.get(row.key)) for row in skewed_df.collect()), key=repr
    )
    assert collect_sorted_rows(joined_df, "id", "found.n_rows") == expected
    joined_rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in joined_rows if row.key == "hot"}) >= 3


def test_duplicate_index_avoids_shuffle_for_unique_ids(spark):
    indexed_df = frames.with_duplicate_index(spark.range(10), "id", "repeat")
    assert "Exchange" not in get_physical_plan(indexed_df) and {
        row.repeat for row in indexed_df.collect()
    } == {0}


def test_duplicate_index_is_independent_of_input_order(spark):
    rows = [(1, "a"), (1, "b"), (1, "a"), (None, "c"), (None, "c"), (2, "d")]
    forward_result, reversed_result = (
        collect_sorted_rows(
            frames.with_duplicate_index(
                create_df(spark, input_rows), "doc_id", "repeat"
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    id_index_pairs = {(row[0], row[-1]) for row in forward_result}
    assert id_index_pairs == {(1, 0), (1, 1), (1, 2), (None, 0), (None, 1), (2, 0)}
