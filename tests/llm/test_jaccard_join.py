"""Tests for the shingle-based Jaccard join against a brute-force pairwise comparison."""

from __future__ import annotations

import logging
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pixelferry.llm import Forest, drop_near_duplicates, jaccard_classes, jaccard_join
from pixelferry.llm.forest import SYMBOL_DTYPE, binary_to_matrix
from tests.llm import corpora
from tests.llm.corpora import (
    apply_random_edits,
    create_df,
    generate_text,
    collect_sorted_rows,
)


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def similarity(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force_clusters(rows):
    """Return (id, cluster id, number of near-duplicate links) for each row."""
    shingle_sets = [shingles(row[1]) for row in rows]
    clusters = [{n} for n in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if similarity(shingle_sets[a], shingle_sets[b]) >= 0.8:
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in clusters
    ]
    return sorted(zip((row[0] for row in rows), cluster_ids, link_counts), key=repr)


def test_matches_brute_force_when_cluster_spans_many_blocks(spark, large_plans, caplog):
    texts = [
        apply_random_edits(generate_text("family", 200), n % 7, n) for n in range(150)
    ]
    texts += [
        generate_text("passage", 60) + " " + generate_text(n, 5 + 3 * n)
        for n in range(40)
    ]
    edit_chain = [generate_text("chain", 200)]
    for step in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    boundary_text = generate_text("exact", 104)
    texts += [
        *edit_chain,
        boundary_text,
        " ".join(boundary_text.split()[:84]),
        " ".join(boundary_text.split()[21:]),
    ]
    rows = list(
        enumerate(texts + [generate_text(n) for n in range(50)] + [edit_chain[4]] * 100)
    )
    assert similarity(shingles(texts[-3]), shingles(texts[-2])) == 0.8

    with caplog.at_level(logging.INFO, "pixelferry.llm.jaccard_join"):
        actual = collect_sorted_rows(
            jaccard_classes(create_df(spark, rows), block_characters=50_000)
        )
    assert actual == brute_force_clusters(rows)
    depths = [record.args[1] for record in caplog.records if "depth" in record.msg]
    assert len(depths) > 1 and depths == sorted(set(depths), reverse=True)


@pytest.fixture
def routed(monkeypatch):
    """Record how many texts each pass sends to block-wise verification."""
    counts, original_verify = [], jaccard_join._verify

    def verify_spy(tiles_df, *args):
        counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    return counts


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, routed):
    texts = [
        apply_random_edits(generate_text("tight", 300), n % 3, n) for n in range(300)
    ]
    rows = list(enumerate(texts + texts[:20]))
    actual = collect_sorted_rows(
        jaccard_classes(create_df(spark, rows), block_characters=50_000)
    )
    assert actual == brute_force_clusters(rows)
    assert sum(routed) == 0


def test_deduplicates_sparse_cluster_in_linear_work_including_transitive_matches(
    spark, routed
):
    cluster = [
        apply_random_edits(generate_text("loose", 200), 4 * (n != 150), n)
        for n in range(300)
    ]
    transitive_match = apply_random_edits(cluster[7], 4, "far")
    non_match = apply_random_edits(cluster[150], 8, "apart")
    assert similarity(shingles(cluster[150]), shingles(transitive_match)) < 0.8
    rows = list(enumerate([*cluster, transitive_match, non_match]))
    assert {cluster_id for _, cluster_id, _ in brute_force_clusters(rows)} == {0, 301}

    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows), block_characters=50_000
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (301,)]
    assert max(routed) < 3 * len(rows)


def test_shorter_prefixes_find_pairs_missed_by_long_prefixes(spark):
    rows = [
        (2 * n + k, apply_random_edits(generate_text(n, 200), 4 * k, n))
        for n in range(60)
        for k in (0, 1)
    ]
    docs_df = create_df(spark, rows)
    expected = brute_force_clusters(rows)
    low_recall_df = jaccard_classes(
        docs_df, Forest(trees=16, depth=16, target_recall=0.3)
    )
    assert (
        0
        < sum(row.n_links for row in low_recall_df.collect())
        < 0.8 * sum(r[2] for r in expected)
    )
    assert (
        collect_sorted_rows(jaccard_classes(docs_df, Forest(trees=16, depth=16)))
        == expected
    )


def test_depth_adapts_to_observed_similarities():
    forest = Forest()
    worst_case_depth = forest.sufficient_depth({}, forest.depth)
    assert forest.match_chance(0.8, worst_case_depth) >= forest.target_recall
    assert forest.sufficient_depth({0.8: 10**4}, forest.depth) == worst_case_depth
    assert (
        worst_case_depth
        < forest.sufficient_depth({0.85: 10**4}, forest.depth)
        < forest.depth
    )
    assert forest.sufficient_depth({0.95: 10**4}, forest.depth) == forest.depth
    with pytest.raises(ValueError, match="cannot reach"):
        Forest(trees=2)


def test_signature_collision_rate_approximates_jaccard_similarity():
    texts = [
        apply_random_edits(generate_text(0, 300), n, n) for n in (0, 3, 10, 30, 100)
    ]
    signatures = binary_to_matrix(
        Forest(trees=256).signatures(pa.array(texts)), SYMBOL_DTYPE
    )
    exact_similarities = [
        similarity(shingles(texts[0]), shingles(text)) for text in texts
    ]
    assert np.mean(signatures == signatures[0], axis=1) == pytest.approx(
        exact_similarities, abs=0.04
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *corpora.make_edge_case_documents(),
        (20, apply_random_edits(generate_text(4, 60_000), 500, 0), "web"),
    ]
    docs_df = corpora.with_conflicting_columns(create_df(spark, rows))
    assert collect_sorted_rows(jaccard_classes(docs_df)) == brute_force_clusters(rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = [rows[n][:2] for n in (0, 3, 4, 5, 9, 10, 12)]
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sorted(
        expected, key=repr
    )
    corpora.assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_empty_table(spark):
    assert jaccard_classes(create_df(spark, [])).collect() == []
