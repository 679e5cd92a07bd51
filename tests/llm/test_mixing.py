"""Tests for mixing sources according to target weights."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from pixelferry.llm import cyclic_weights, mix_sources, plan_mixture
from pixelferry.llm.queries import source_mixture
from tests.compare import get_physical_plan
from tests.llm import corpora
from tests.llm.corpora import create_df, collect_sorted_rows


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_targets(sizes, weights, budget, max_epochs=3):
    """Allocate the budget by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        remaining = budget - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in shares
            if shares[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(plan_rows, weights):
    """Assert that each source meets its target, given (source, size, copies, target) per document."""
    sizes, sampled_sizes = Counter(), Counter()
    for source, size, copies, _ in plan_rows:
        sizes[source] += size
        sampled_sizes[source] += size * copies
    targets = compute_expected_targets(sizes, weights, sizes.total())
    for source, size, copies, target in plan_rows:
        assert target == pytest.approx(targets[source])
        assert (
            size == 0 or 0 <= copies - int(target / sizes[source]) <= 1 and copies <= 3
        )
    for source, target in targets.items():
        max_doc_size = max(
            size for doc_source, size, _, _ in plan_rows if doc_source == source
        )
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2 + 1e-6


def collect_mixture_plan(docs_df, weights, **options):
    columns = ("source", "mixture.size", "mixture.copies", "mixture.target")
    return collect_sorted_rows(plan_mixture(docs_df, weights, **options), *columns)


def test_targets_are_capped_redistributed_and_met_without_python_udfs(
    spark, large_plans, written_plans
):
    counts = {"hot": 900, "mid": 120, "rare": 45, "tiny": 3, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs_df = create_df(
        spark, [(n, "w " * (1 + n % 9), source) for n, source in enumerate(sources)]
    )
    weights = {"hot": 1, "mid": 1, "rare": 1, "tiny": 9, None: 0.3}
    assert_meets_targets(collect_mixture_plan(docs_df, weights), weights)
    assert not re.search("Python|Pandas|InArrow", "".join(written_plans))


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = spark.range(20_000).select(
        col("id").alias("doc_id"), lit("s").alias("source")
    )
    options = {"budget": 1000, "size": lit(1), "quality": 1 + 3 * (col("doc_id") % 2)}

    def sample_ids(df, seed):
        return {
            row.doc_id
            for row in mix_sources(df, {"s": 1}, seed=seed, **options).collect()
        }

    sampled_ids = sample_ids(docs_df, 0)
    assert len(sampled_ids) == 1000 and sum(
        n % 2 for n in sampled_ids
    ) == pytest.approx(795, abs=45)
    assert (
        sample_ids(docs_df.repartition(7), 0) == sampled_ids != sample_ids(docs_df, 1)
    )


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["Z", "a", "a10", "a2", "￿", "\U00010000", None]
    docs_df = create_df(spark, [(1, "", source) for source in sources[::-1] * 2])
    assert dict(cyclic_weights(docs_df, [5, 2, 1]).collect()) == dict(
        zip(sources, [5, 2, 1] * 3)
    )


def test_excludes_sources_with_missing_or_zero_weight(spark):
    docs_df = create_df(
        spark, [(1, "a b", "in"), (2, "c d e f g h i j", "out"), (3, "k", "zero")]
    )
    mixed_df = mix_sources(docs_df, {"in": 1, "zero": 0, "absent": 4})
    assert collect_sorted_rows(mixed_df) == [
        (1, "a b", "in")
    ] * 3 and "SortMergeJoin" not in get_physical_plan(mixed_df)


def test_handles_edge_case_rows(spark):
    rows = corpora.make_edge_case_documents()
    docs_df = corpora.with_conflicting_columns(create_df(spark, rows))
    weights = {source: 1 for _, _, source in rows}
    plan_rows = collect_mixture_plan(docs_df, weights)
    assert Counter(row[:2] for row in plan_rows) == Counter(
        (s, count_words(t)) for _, t, s in rows
    )
    assert_meets_targets(plan_rows, weights)
    mixed_df = mix_sources(docs_df, weights)
    assert mixed_df.columns == docs_df.columns and mixed_df.count() == sum(
        row[2] for row in plan_rows
    )
    corpora.assert_conflicting_columns_preserved(mixed_df)


def test_handles_empty_table(spark):
    docs_df = create_df(spark, [])
    assert mix_sources(docs_df, cyclic_weights(docs_df, [1])).count() == 0


def test_source_mixture_computes_text_size_only_once(spark, tmp_path, written_plans):
    docs_df = create_df(
        spark, [(n, corpora.generate_text(n), "ab"[n % 2]) for n in range(20)]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    final_plan = get_physical_plan(source_mixture(spark, str(tmp_path)))
    (text_scan_plan,) = [
        plan for plan in (*written_plans, final_plan) if "text:string" in plan
    ]
    assert (
        text_scan_plan.count("regexp_extract_all(")
        == text_scan_plan.count("regexp_replace(")
        == 1
    )


def test_column_pruning_preserves_mixture_for_edge_case_rows(spark, large_plans):
    docs_df = corpora.with_conflicting_columns(
        create_df(spark, corpora.make_edge_case_documents())
    )
    docs_df = docs_df.withColumn("_source", lit("own"))
    weights = {"web": 5, "books": 2, None: 1, "": 1}
    keep_columns = ["doc_id", "source", "_source", "`a.b`"]
    expected_df = plan_mixture(docs_df, weights, budget=1000).select(
        *keep_columns, "mixture"
    )
    pruned_df = plan_mixture(docs_df, weights, budget=1000, keep=keep_columns)
    assert pruned_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        pruned_df
    ) == collect_sorted_rows(expected_df)
    assert plan_mixture(docs_df.limit(0), weights, keep=keep_columns).count() == 0
