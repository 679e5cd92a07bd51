"""Tests for top-k vector search against brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from pixelferry.llm import build_approximation_files, top_k, vector_search
from pixelferry.llm.vector_search import search_top_k
from tests.llm import corpora


def make_vectors_df(spark, rows, element_type):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return corpora.create_df(spark, rows, schema)


def brute_force_top_k(rows, queries, k, skip_own_id):
    result = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id or not skip_own_id
        ]
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(result)


@pytest.mark.parametrize("bits", [1, 6])
def test_matches_brute_force_across_blocks_with_ties(spark, large_plans, bits):
    vectors = np.random.default_rng(bits).integers(-9, 10, (900, 12))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = make_vectors_df(spark, rows, pa.int32())
    index = build_approximation_files(vectors_df, bits=bits, block_bytes=10_000)
    result_df = top_k(
        index,
        vectors_df.where("vec_id % 10 = 0"),
        7,
        skip_own_id=True,
        queries_per_task=25,
    )
    assert index.n_blocks > 5
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        rows, rows[::10], 7, True
    )


def test_supports_float_vectors_and_external_queries(spark):
    rng = np.random.default_rng(0)
    rows, queries = (
        list(enumerate(rng.normal(size=(n, 32)).tolist())) for n in (3000, 10)
    )
    index = build_approximation_files(
        make_vectors_df(spark, rows, pa.float64()), bits=4
    )
    actual = sorted(
        top_k(index, make_vectors_df(spark, queries, pa.float64()), 5).collect()
    )
    assert np.array(actual) == pytest.approx(
        np.array(brute_force_top_k(rows, queries, 5, False))
    )
    block = index.blocks.first()
    assert 16 * len(block.cells) == len(block.vectors)


def test_search_stops_early_once_top_k_is_final():
    scores = np.random.default_rng(0).permutation(10_000)
    requested_indices = []

    def read_scores(indices):
        requested_indices.extend(indices)
        return scores[indices]

    _, top_scores = search_top_k(scores + 8.0, np.arange(10_000), read_scores, 3)
    assert top_scores.tolist() == [9999, 9998, 9997]
    assert (
        11 <= len(requested_indices) <= 21
        and (np.diff(scores[requested_indices]) < 0).all()
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [(n, [1.0, 2.0]) for n in (1, 4, -(2**63))] + [
        (2, []),
        (3, [0.5, 0.5, 4.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], (3, [0.0])], pa.float32()
    )
    vectors_df = corpora.with_conflicting_columns(vectors_df)
    index = build_approximation_files(vectors_df)
    result_df = top_k(index, vectors_df, 20, skip_own_id=True)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        valid_rows, valid_rows, 20, True
    )

    empty_df = vectors_df.limit(0)
    assert top_k(index, empty_df, 3).count() == 0
    assert top_k(build_approximation_files(empty_df), vectors_df, 3).count() == 0


def test_large_integer_scores_stay_exact(spark):
    rows = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**31, 3]), (4, [2**62, 0])]
    vectors_df = make_vectors_df(spark, rows, pa.int64())
    result_df = top_k(
        build_approximation_files(vectors_df), vectors_df.where("vec_id = 1"), 3
    )
    expected = [(1, 1, 4, 2**63 - 1), (1, 2, 3, 2**62 + 3), (1, 3, 2, 2**62 + 2)]
    assert sorted(map(tuple, result_df.collect())) == expected


def make_vector_table(vectors):
    vector_array = pa.array(vectors.tolist())
    return pa.table(
        {"id": range(len(vectors)), "block": [0] * len(vectors), "vector": vector_array}
    )


def encode_block(vectors):
    return vector_search._encode_block(make_vector_table(vectors), 6).to_pylist()[0]


def search_one_block(vectors, queries, k):
    """Run the scan and refine phases on one block without Spark. Vector and query IDs start at 0."""
    block = encode_block(vectors)
    query_table = make_vector_table(queries)
    thresholds = [
        *map(
            min,
            vector_search._scan_block(query_table, block, k)["guaranteed"].to_pylist(),
        )
    ]
    result = vector_search._refine_block(
        query_table.append_column("floor", [thresholds]), block, k, False
    )
    return [tuple(row.values()) for row in result.to_pylist()]


def brute_force_block_top_k(vectors, queries, k):
    indexed_inputs = (list(enumerate(matrix.tolist())) for matrix in (vectors, queries))
    return [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(*indexed_inputs, k, False)
    ]


def test_batches_exact_scoring_across_queries_in_a_task(monkeypatch):
    vectors = np.random.default_rng(0).integers(-30, 30, (300, 8))
    calls = []
    original_exact = vector_search._exact
    monkeypatch.setattr(
        vector_search, "_exact", lambda *args: calls.append(1) or original_exact(*args)
    )
    assert search_one_block(vectors, vectors, 5) == brute_force_block_top_k(
        vectors, vectors, 5
    )
    assert len(calls) < 10


def test_score_bounds_use_float32_for_typical_vectors():
    vectors = np.random.default_rng(0).normal(size=(60, 300))
    ((_, lower, upper),) = vector_search._iter_score_bounds(
        make_vector_table(vectors), encode_block(vectors)
    )
    assert lower.dtype == upper.dtype == np.float32
    assert (lower <= vectors @ vectors.T).all() and (vectors @ vectors.T <= upper).all()


@pytest.mark.parametrize("offset", [0, 2**25, -(2**25), 2**29])
@pytest.mark.parametrize("unit", [1, 1.0, 2.0**-28, 2.0**-80, 2.0**80])
def test_preserves_order_of_scores_indistinguishable_in_float32(offset, unit):
    vectors = (offset + np.random.default_rng(0).integers(-3, 4, (60, 2))) * unit
    assert search_one_block(vectors, vectors, 4) == brute_force_block_top_k(
        vectors, vectors, 4
    )


def test_scores_include_components_that_underflow_float32():
    vectors = np.array([[1.0, 0.0], *([0.0, n * 1e-50] for n in range(1, 9))])
    queries = np.array([[-1.0, 1.0], [0.0, 1e-50], [1e-50, 0.0], [0.0, 0.0]])
    assert search_one_block(vectors, queries, 3) == brute_force_block_top_k(
        vectors, queries, 3
    )


def test_handles_heavily_duplicated_vector(spark):
    rows = [(n, [3, -2] if n % 10 else [n % 7, 0]) for n in range(400)]
    vectors_df = make_vectors_df(spark, rows, pa.int64())
    result_df = top_k(
        build_approximation_files(vectors_df), vectors_df, 30, skip_own_id=True
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        rows, rows, 30, True
    )
