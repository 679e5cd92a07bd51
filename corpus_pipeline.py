"""Pipeline that turns raw documents into training batches: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing the corpus
tables. All stages except the last return the retained rows of ``docs`` with the schema unchanged.
Every stage accepts nulls, duplicate rows, extra columns and empty input; see the underlying
operator for how each case is handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelferry import llm
from pixelferry.llm.queries import SOURCE_WEIGHTS
from pixelferry.llm.tables import read_corpus_table
from pixelferry.session import new_work_folder
from pixelferry.sinks.tables import save_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labelled data. Blank texts are kept."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return llm.drop_toxic(docs, llm.fit_toxicity(training_docs, labels))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and blank texts using a quality scorer fitted on ``docs``."""
    return llm.drop_low_quality(docs, llm.fit_quality(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return llm.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources by weight. Each document appears zero to three times in the result."""
    return llm.mix_sources(docs, llm.cyclic_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each sequence a length bucket, batch and slot."""
    return llm.batch_by_length(llm.tokenize_documents(docs, llm.load_tokenizer()))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each stage's output as Parquet."""
    work_folder = new_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{work_folder}/{name}")
    return docs
