"""Tests for stratified interleaving of documents into shards."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from pixelferry.llm import interleave_shards, write_shards
from tests.llm import corpora
from tests.llm.corpora import create_df, collect_sorted_rows

SOURCE_COUNTS = {"hot": 700, "mid": 200, "rare": 20, None: 83}
ROWS = [
    (n, f"t{n}", s)
    for n, s in enumerate(s for s, c in SOURCE_COUNTS.items() for _ in range(c))
]


def assert_balanced_shards(assignments, n_shards):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (s, slot) for s in range(n_shards) for slot in range(shard_sizes[s])
    ]
    assert (
        max(shard_sizes.values()) - min(shard_sizes[shard] for shard in range(n_shards))
        <= 1
    )


def test_interleaves_sources_proportionally_without_python_udfs(
    spark, large_plans, written_plans
):
    rows = (
        interleave_shards(create_df(spark, ROWS), 7).orderBy("shard", "slot").collect()
    )
    assert_balanced_shards([(row.shard, row.slot) for row in rows], 7)
    assert sorted(row[:3] for row in rows) == ROWS
    seen_counts, fractional_ranks = Counter(), []
    for row in rows:
        fractional_ranks.append(
            (seen_counts[row.source] + 0.5) / SOURCE_COUNTS[row.source]
        )
        seen_counts[row.source] += 1
    assert fractional_ranks == sorted(fractional_ranks)
    shard_sizes = Counter(row.shard for row in rows)
    for (shard, source), count in Counter(
        (row.shard, row.source) for row in rows
    ).items():
        assert abs(count - shard_sizes[shard] * SOURCE_COUNTS[source] / len(ROWS)) < 2
    assert not re.search("Python|Pandas|InArrow", "".join(written_plans))


def test_assignment_depends_on_seed_not_input_order(spark):
    baseline, reordered, reseeded = (
        collect_sorted_rows(interleave_shards(create_df(spark, rows), 3, seed=seed))
        for rows, seed in ((ROWS, 0), (ROWS[::-1], 0), (ROWS, 1))
    )
    assert baseline == reordered != reseeded


def test_writes_shard_files_in_slot_order(spark, output):
    sharded_df = interleave_shards(create_df(spark, ROWS), 2)
    written_df = write_shards(sharded_df, output, rows_per_file=200)
    assert collect_sorted_rows(written_df, *sharded_df.columns) == collect_sorted_rows(
        sharded_df
    )
    files = sorted(Path(output, "shard=1").rglob("part-*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) == 3 and slots == list(range(501))


def test_handles_edge_case_rows(spark):
    docs_df = corpora.with_conflicting_columns(
        create_df(spark, corpora.make_edge_case_documents())
    )
    sharded_df = interleave_shards(docs_df.withColumn("SHARD", docs_df.text), 20)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert collect_sorted_rows(sharded_df, "doc_id", "text", "source") == sorted(
        corpora.make_edge_case_documents(), key=repr
    )
    assert_balanced_shards(collect_sorted_rows(sharded_df, "shard", "slot"), 20)
    corpora.assert_conflicting_columns_preserved(sharded_df)
    assert interleave_shards(create_df(spark, []), 8).count() == 0
