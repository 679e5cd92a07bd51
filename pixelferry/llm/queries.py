"""Queries that run each corpus operator on a full table, called as ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding). Queries that can be expressed in SQL have a matching ``<name>.sql`` in this directory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    transform,
    when,
)

from pixelferry.llm.extraction import extract_main_text
from pixelferry.llm.jaccard_join import jaccard_classes
from pixelferry.llm.mixing import cyclic_weights, plan_mixture
from pixelferry.llm.packing import batch_by_length, load_tokenizer, tokenize_documents
from pixelferry.llm.quality import fit_quality, score_quality
from pixelferry.llm.sharding import interleave_shards
from pixelferry.llm.tables import read_corpus_table
from pixelferry.llm.toxicity import fit_toxicity, score_toxicity
from pixelferry.llm.vector_search import build_approximation_files, top_k
from pixelferry.llm.warc import write_archive
from pixelferry.plans import resolve_output_path

# Mixture weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing its site template."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "template_subtrees")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mixture the size of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mixture(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), keep=["doc_id"]
    ).select(
        "doc_id",
        "mixture.size",
        "mixture.source_size",
        "mixture.target",
        (col("mixture.size") * col("mixture.copies")).alias("taken"),
        "mixture.copies",
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Archive all pages, then look up every URL in the index and read its records back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = write_archive(pages, resolve_output_path(spark, output, "web-archive"))
    return archive.records(archive.captures(pages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def interleaved_shards(
    spark: SparkSession, data_dir: str, *, n_shards: int = 8
) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum for auditing the shards.

    ``law`` is ``rows``, meaning shards are balanced by row count. Rows are reassigned when the
    shard count grows, so ``grown_shard`` is always null.
    """
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    return interleave_shards(
        read_corpus_table(spark, data_dir, "documents"), n_shards
    ).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, learned only from heuristics, and its keep flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs)).select("doc_id", "quality", "keep")


def length_batches(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize the whole corpus and assign each sequence to a length bucket and batch."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return batch_by_length(tokenize_documents(docs, load_tokenizer(vocabulary)))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_classes(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and per-category probabilities."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chain = fit_toxicity(docs, read_corpus_table(spark, data_dir, "labels"))
    probabilities = [
        col("toxicity")[name].alias(f"p_{name}") for name in reversed(chain.links)
    ]
    return score_toxicity(docs, chain).select("doc_id", "is_toxic", *probabilities)


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top ``k`` neighbors of each vector whose id is a multiple of ``query_every``.

    Self-matches are excluded. Components are scaled and floored first so scores are exact integers.
    """

    def to_fixed_point(component):
        value = component.cast("double")
        return when(F.abs(value) < math.inf, floor(value * scale))

    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", transform("embedding", to_fixed_point).alias("embedding")
    )
    queries = vectors.where(col("vec_id") % query_every == 0)
    return top_k(build_approximation_files(vectors), queries, k, skip_own_id=True)
