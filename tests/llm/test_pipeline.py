"""End-to-end tests for the document-to-batch pipeline, using synthetic texts."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    create_df,
    generate_text,
)
from tests.llm.test_classifiers import (
    LABELS_SCHEMA,
    make_toxicity_sample,
    make_low_quality_text,
)
from tests.llm.test_packing import assert_valid_batches


def write_corpus(output_dir, documents, labels):
    for name, rows, schema in (
        ("documents", documents, DOCUMENTS_SCHEMA),
        ("labels", labels, LABELS_SCHEMA),
    ):
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    rows = [(n, make_toxicity_sample(n), "abc"[n % 3]) for n in range(100, 400)]
    rows += [(n, make_low_quality_text(n), "a") for n in range(400, 440)]
    rows += [
        (n, apply_random_edits(generate_text("family", 300), n % 2, n), "b")
        for n in range(440, 460)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(100, 300)]
    sf_dir = write_corpus(tmp_path, rows, labels)
    docs_df = corpora.with_conflicting_columns(
        create_df(spark, rows + corpora.make_edge_case_documents()[:12])
    )

    columns = docs_df.columns
    id_counts_by_stage = [Counter(row.doc_id for row in docs_df.collect())]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, sf_dir).write.parquet(f"{sf_dir}/{name}")
        docs_df = spark.read.parquet(f"{sf_dir}/{name}")
        assert name == "packing" or docs_df.columns == columns
        doc_level_df = docs_df.where("piece = 0") if name == "packing" else docs_df
        id_counts_by_stage.append(Counter(row.doc_id for row in doc_level_df.collect()))

    raw, non_toxic, high_quality, deduplicated, mixed, packed = id_counts_by_stage
    assert set(raw - non_toxic) == set(range(100, 400, 4))
    assert set(non_toxic - high_quality) == {1, 2, 3, None, *range(400, 440)}
    assert high_quality - deduplicated == Counter([6, 6, 7, *range(441, 460)])
    assert (
        set(mixed) <= set(deduplicated) and max(mixed.values()) == 3 and packed == mixed
    )
    assert_valid_batches(docs_df.collect(), 65_536)


def test_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).count() == 0
