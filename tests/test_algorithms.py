"""Check row indexing, sampling, connected components and lineage against plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, rand, sort_array, when

from pixelferry.operators import lineage, positions, sampling, task_tags
from pixelferry.operators.components import connected_components
from pixelferry.operators.frames import union_all
from tests.compare import assert_rows_equal

ORDER_KEYS = (
    st.integers(-3, 3) | st.integers(65_530, 65_540) | st.integers(-(2**63), 2**63 - 1)
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.sets(st.tuples(st.sampled_from("ab"), ORDER_KEYS), min_size=8, max_size=60))
@example(
    {
        ("a", key)
        for key in (-(2**63), -1, 0, 2**16 - 1, 2**16, 2**40 - 1, 2**40, 2**63 - 1)
    }
)
def test_row_positions_match_sorted_list(spark, rows):
    df = spark.createDataFrame(list(rows), "name string, key long")
    groups = [sorted(row for row in rows if row[0] == name) for name in "ab"]
    expected_indexed = [
        (*row, index) for group in groups for index, row in enumerate(group)
    ]
    assert_rows_equal(
        positions.with_row_index(df, "name", "key", "place"), expected_indexed
    )
    requested = [0, 3, 7, 1000, -1, -7, -1000]
    expected_selected = [
        (*group[pos], pos)
        for group in groups
        for pos in requested
        if -len(group) <= pos < len(group)
    ]
    assert_rows_equal(
        positions.get_rows_at_positions(df, "name", "key", requested), expected_selected
    )


def test_row_index_is_contiguous_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    words = sorted(map(str, range(500)))
    rows = [(name, word) for word in words for name in "ab"]
    df = spark.createDataFrame(rows, "name string, word string")
    expected = [
        (name, word, index) for name in "ab" for index, word in enumerate(words)
    ]
    assert_rows_equal(
        positions.with_sorted_row_index(df.repartition(5), "name", "word", "place"),
        expected,
    )


def test_sample_depends_only_on_seed_and_row_values(spark):
    df = spark.range(3_000).select((col("id") % 700).alias("value"))
    sample = sampling.sample_rows(df, 50, seed=1).collect()
    assert_rows_equal(
        sampling.sample_rows(df.orderBy(rand()).repartition(3), 50, seed=1), sample
    )
    assert sampling.sample_rows(df, 50, seed=2).collect() != sample
    assert sampling.sample_rows(df, 0, seed=1).count() == 0


def test_duplicate_rows_are_sampled_at_same_rate_as_distinct_rows(spark):
    df = spark.range(300_000).select(when(col("id") % 3 > 0, col("id")).alias("value"))
    sampled_rows = union_all(
        *(sampling.sample_rows(df, 600, seed) for seed in range(3))
    ).collect()
    assert sum(row.value is None for row in sampled_rows) == pytest.approx(600, abs=80)


def test_per_group_sampling_is_uniform(spark):
    df = spark.range(20_000).selectExpr("id div 10 AS bundle", "id % 10 AS place")
    sampled_df = sampling.sample_per_group(df, ["bundle"], "place", size=5, seed=0)
    counts = Counter(row.place for row in sampled_df.collect())
    assert counts.total() == 10_000
    assert list(counts.values()) == pytest.approx([1_000] * 10, abs=100)


def test_connected_components_converge_quickly_on_chain_star_and_random_graphs(
    spark, tmp_path
):
    rng = random.Random(5)
    edges = [(f"chain {n}", f"chain {n + 1}") for n in range(600)]
    edges += [("hub", f"spoke {n}") for n in range(300)] + [("loop", "loop")]
    edges += [
        (f"knot {rng.randrange(200)}", f"knot {rng.randrange(200)}") for _ in range(130)
    ]
    rng.shuffle(edges)
    expected = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = expected[left] | expected[right]
        expected.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(edges, "left string, right string")
    components_df = connected_components(edges_df, str(tmp_path), edges_per_chunk=16)
    groups_df = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_rows_equal(
        groups_df, {(tuple(sorted(nodes)),) for nodes in expected.values()}
    )
    assert 2 < len(list(tmp_path.glob("stars-*"))) < 14


def test_lineage_matches_bfs_and_converges_quickly(spark, monkeypatch):
    rng = random.Random(7)
    sources = {f"chain {n}": [f"chain {n - 1}"] for n in range(300)}
    sources |= {
        f"ladder {n}": [f"ladder {n - 1}", f"ladder {n - 2}"] for n in range(120)
    }
    sources |= {f"ring {n}": [f"ring {(n + 1) % 7}"] for n in range(7)}
    sources |= {
        f"lasso {n}": [f"lasso {(n + 1) % 9}", "chain 40" * (n == 4)] for n in range(9)
    }
    sources |= {
        "fork": ["chain 299", "ring 0", "ladder 119"],
        "tie": ["ladder 10", "chain 5"],
    }
    for n in range(150):
        sources[f"web {n}"] = [
            f"web {rng.randrange(155)}" for _ in range(rng.randint(1, 2))
        ]
    parents = {
        key: set(source_ids) & set(sources) - {key}
        for key, source_ids in sources.items()
    }
    nearest_root = frontier = {key: (key, 0) for key in parents if not parents[key]}
    while frontier:
        candidates = {
            key: [frontier[parent] for parent in parents[key] if parent in frontier]
            for key in parents
        }
        best = {
            key: min(roots)
            for key, roots in candidates.items()
            if roots and key not in nearest_root
        }
        frontier = {key: (root, depth + 1) for key, (root, depth) in best.items()}
        nearest_root = nearest_root | frontier

    iterations = []
    original_advance = lineage._advance
    monkeypatch.setattr(
        lineage,
        "_advance",
        lambda state: iterations.append(1) or original_advance(state),
    )
    rows = [
        (key, [f"source_datasets:{name}" for name in source_ids])
        for key, source_ids in sources.items()
    ]
    lineage_df = lineage.trace_lineage(
        spark.createDataFrame(rows, "id string, tags array<string>")
    )
    assert_rows_equal(
        lineage_df,
        [
            (key, len(parents[key]), *nearest_root.get(key, (None, None)))
            for key in parents
        ],
    )
    assert len(iterations) < 16


@pytest.mark.parametrize("n_tagged", [0, 2, 200])
def test_task_prediction_excludes_task_tags_from_features(spark, tmp_path, n_tagged):
    rows = [
        (str(n), [f"task_categories:{n % 2}", f"my-TASK-{n % 2}"])
        for n in range(n_tagged)
    ]
    rows += [("-1", ["my-TASK-0"]), ("-2", ["my-TASK-1"]), ("-3", None)]
    catalog_df = spark.createDataFrame(rows, "id string, tags array<string>")
    untagged = (
        task_tags.predict_tasks(catalog_df, str(tmp_path))
        .where("true_task IS NULL")
        .collect()
    )
    assert len(untagged) == 3 and len({row[2:] for row in untagged}) == 1
    assert (untagged[0].predicted_task is None) == (n_tagged == 0)
