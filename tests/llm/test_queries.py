"""Tests for each named query on the sample tables, against SQL, brute force or held-out labels."""

from __future__ import annotations

import html
import re
import zlib

import duckdb
import pytest

from pixelferry import llm
from pixelferry.llm import queries
from pixelferry.llm.tables import read_corpus_table
from pixelferry.plans import load_reference_sql
from tests.compare import assert_rows_equal
from tests.llm.corpora import collect_sorted_rows
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.llm.test_mixing import assert_meets_targets, count_words
from tests.llm.test_packing import assert_valid_batches
from tests.llm.test_sharding import assert_balanced_shards
from tests.tables import load


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def documents(tables):
    return {row["doc_id"]: row for row in load(tables, "documents")}


@pytest.mark.parametrize("query", [queries.archive_round_trip, queries.nearest_vectors])
def test_matches_reference_sql(spark, tables, query):
    with duckdb.connect() as connection:
        for name in ("pages", "embeddings"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
        assert_rows_equal(
            query(spark, tables),
            connection.execute(load_reference_sql(query)).fetchall(),
        )


def test_main_texts(spark, tables):
    expected = []
    for page in load(tables, "pages"):
        article = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(
        queries.main_texts(spark, tables).drop("template_subtrees"), expected
    )


def test_source_mixture(spark, tables, documents):
    rows = queries.source_mixture(spark, tables).collect()
    sizes = {doc_id: count_words(row["text"]) for doc_id, row in documents.items()}
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    weights = dict(
        zip(sorted({row["source"] for row in documents.values()}), [5, 2, 1] * 99)
    )
    plan_rows = [
        (documents[r.doc_id]["source"], r.size, r.taken / r.size, r.target)
        for r in rows
    ]
    assert_meets_targets(plan_rows, weights)


def test_interleaved_shards(spark, tables, documents):
    result_df = queries.interleaved_shards(spark, tables)
    texts = {doc_id: row["text"].encode() for doc_id, row in documents.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(result_df.drop("shard", "slot"), expected)
    assert_balanced_shards(collect_sorted_rows(result_df, "shard", "slot"), 8)


def test_quality_on_held_out_labels(spark, tables):
    predictions = dict(
        queries.quality_scores(spark, tables).select("doc_id", "keep").collect()
    )
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        doc_ids = [
            row["doc_id"] for row in load(tables, "labels") if row["quality"] == label
        ]
        assert sum(
            predictions[doc_id] == label for doc_id in doc_ids
        ) >= min_recall * len(doc_ids)


def test_length_batches(spark, tables, documents):
    rows = queries.length_batches(spark, tables).collect()
    tokenizer = llm.load_tokenizer()
    assert_valid_batches(rows, 65_536)
    n_tokens = sum(
        len(tokenizer.encode_ordinary(row["text"])) + 1 for row in documents.values()
    )
    assert (
        sum(row.n_tokens for row in rows)
        == n_tokens
        > 0.9 * sum(r.padded_length for r in rows)
    )


def test_near_duplicate_classes(spark, tables, documents):
    expected = brute_force_clusters(
        [(doc_id, row["text"]) for doc_id, row in documents.items()]
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_classes(spark, tables)) == expected
    )


def test_toxicity_scores_cover_every_document(spark, tables, documents):
    rows = queries.toxicity_scores(spark, tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    assert all(row.is_toxic == (row.p_toxic > 0.5) for row in rows)


def test_toxicity_on_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = llm.fit_toxicity(docs_df, labels_df.where("doc_id % 4 > 0"))
    held_out_df = llm.score_toxicity(
        docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id"), model
    )
    confusion_matrix = {
        row[:2]: row[2]
        for row in held_out_df.groupBy("toxic", "is_toxic").count().collect()
    }
    assert confusion_matrix[1, True] >= 9 * confusion_matrix.get((1, False), 0)
    assert confusion_matrix[0, False] >= 199 * confusion_matrix.get((0, True), 0)
