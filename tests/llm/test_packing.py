"""Tests for length bucketing and token-budget batching."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from pixelferry.llm import batch_by_length, collate, load_tokenizer, tokenize_documents
from pixelferry.llm.packing import optimal_boundaries, token_dtype
from tests.llm import corpora
from tests.llm.corpora import create_df, generate_text


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def assert_valid_batches(rows, token_budget):
    boundaries = sorted({row.padded_length for row in rows})
    slots_by_batch = {}
    for row in rows:
        eligible_boundaries = [
            boundary for boundary in boundaries if boundary >= (row.n_tokens or 1)
        ]
        assert row.padded_length == eligible_boundaries[0] == boundaries[row.bucket]
        slots_by_batch.setdefault((row.batch_id, row.padded_length), []).append(
            row.slot
        )
    assert [batch_id for batch_id, _ in sorted(slots_by_batch)] == list(
        range(len(slots_by_batch))
    )
    for (batch_id, length), slots in slots_by_batch.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) <= token_budget // length
        )
        assert (
            len(slots) == token_budget // length
            or (batch_id + 1, length) not in slots_by_batch
        )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    def count_padded_tokens(boundaries):
        return sum(
            n * min(b for b in boundaries if b >= length)
            for length, n in histogram.items()
        )

    lengths = sorted(histogram)
    counts = np.array([histogram[length] for length in lengths], np.int64)
    actual = optimal_boundaries(np.array(lengths, np.int64), counts, n_buckets)
    candidates = (c for n in range(n_buckets) for c in combinations(lengths[:-1], n))
    assert len(actual) <= n_buckets
    assert count_padded_tokens(actual) == min(
        count_padded_tokens([*candidate, *lengths[-1:]]) for candidate in candidates
    )


def test_batches_fill_token_budget_with_skewed_lengths(spark, large_plans):
    length = when(col("id") % 2 == 0, 40).otherwise(1 + col("id") % 97)
    sequences_df = spark.range(2000).withColumn("n_tokens", length)
    rows, repartitioned_rows = (
        sorted(batch_by_length(df, n_buckets=4, token_budget=500).collect())
        for df in (sequences_df, sequences_df.repartition(3))
    )
    assert (
        rows == repartitioned_rows
        and len(rows) == 2000
        and len({row.bucket for row in rows}) == 4
    )
    assert_valid_batches(rows, 500)


def test_texts_round_trip_through_collated_batches(spark, tokenizer):
    texts = {
        1: generate_text(1, 700),
        2: "<|endoftext|> is text here",
        3: "",
        4: "日本語 \U0001f600",
    }
    sequences_df = tokenize_documents(
        create_df(spark, texts.items()), tokenizer, max_length=64
    )
    batched_df = batch_by_length(sequences_df, n_buckets=2, token_budget=256)
    batches = {row.batch_id: row for row in collate(batched_df, tokenizer).collect()}
    tokens_by_doc = {doc_id: [] for doc_id in texts}
    for row in sorted(batched_df.collect()):
        batch = batches[row.batch_id]
        matrix = np.frombuffer(batch.tokens, token_dtype(tokenizer)).reshape(
            -1, batch.padded_length
        )
        sequence_tokens, padding = np.split(matrix[row.slot], [batch.lengths[row.slot]])
        assert (padding == tokenizer.eot_token).all()
        tokens_by_doc[row.doc_id] += sequence_tokens.tolist()
    decoded = {
        doc_id: tokenizer.decode(token_ids)
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert decoded == {doc_id: text + "<|endoftext|>" for doc_id, text in texts.items()}


def test_handles_edge_case_rows(spark, tokenizer):
    rows = corpora.make_edge_case_documents()
    sequences_df = tokenize_documents(
        corpora.with_conflicting_columns(create_df(spark, rows)), tokenizer
    )
    null_length_df = sequences_df.limit(1).withColumn("n_tokens", lit(None))
    batched_df = batch_by_length(
        corpora.with_conflicting_columns(sequences_df.union(null_length_df))
    )
    actual, expected = Counter(), Counter()
    for row in batched_df.collect():
        actual[row.doc_id] += row.n_tokens or 0
    for doc_id, text, _ in rows:
        expected[doc_id] += len(tokenizer.encode_ordinary(text or "")) + 1
    assert actual == expected
    assert_valid_batches(batched_df.collect(), 65_536)
    corpora.assert_conflicting_columns_preserved(batched_df)
    assert (
        batch_by_length(tokenize_documents(create_df(spark, []), tokenizer)).count()
        == 0
    )


def test_tokenizes_long_character_runs_losslessly(spark, tokenizer):
    text = " " * 1_500_000 + "a" * 300_000
    chunks = sorted(
        tokenize_documents(create_df(spark, [(1, text)]), tokenizer).collect()
    )
    token_ids = np.frombuffer(
        b"".join(chunk.tokens for chunk in chunks), token_dtype(tokenizer)
    )
    assert tokenizer.decode(token_ids[:-1].tolist()) == text


def test_rejects_sequence_longer_than_token_budget(spark):
    with pytest.raises(ValueError, match="longer than the budget"):
        batch_by_length(spark.range(20).toDF("n_tokens"), token_budget=10)
