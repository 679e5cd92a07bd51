"""Tests for the toxicity classifier chain and quality scorer, on synthetic abuse and junk text."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from pixelferry import llm
from pixelferry.llm import linear, quality, toxicity
from tests.llm import corpora
from tests.llm.corpora import create_df, generate_text, collect_sorted_rows

LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "toxic": pa.int32(), "rude": pa.int32()}
)
RUDE = ["idiot", "moron", "loser"]
HATEFUL = ["grobnak", "grobnaken", "zurrix"]


def make_toxicity_sample(seed):
    """Generate a text that is toxic for every fourth seed, using rude words for every eighth."""
    words = random.Random(seed).choices(
        HATEFUL if seed % 8 else RUDE, k=3 * (seed % 4 == 0)
    )
    return " ".join([generate_text(seed, 60), *words])


def make_low_quality_text(seed):
    words = generate_text(seed).split()
    return [
        " ".join(word + "###" for word in words),
        " ".join(word.upper() + "!!" for word in words[:30] * 4),
        " | ".join(word for word in words if len(word) > 4),
        " ".join([words[0]] * 60 + [words[1]] * 60),
    ][seed % 4]


@pytest.fixture(scope="module")
def chain(spark):
    docs_df = create_df(
        spark,
        [(n, make_toxicity_sample(n)) for n in range(400)]
        + corpora.make_edge_case_documents()[10:],
    )
    labels = [(n, int(n % 4 == 0), int(n % 8 == 0)) for n in range(400)]
    labels += [labels[0], (None, 1, 1), (1, None, 1), (4, 1, None), (9999, 1, 1)]
    training_dfs = (
        corpora.with_conflicting_columns(df)
        for df in (docs_df, create_df(spark, labels, LABELS_SCHEMA))
    )
    return llm.fit_toxicity(*training_dfs, ["rude", "toxic"])


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [
        (n, make_low_quality_text(n // 5) if n % 5 == 0 else generate_text(n))
        for n in range(500)
    ]
    rows += [(0, make_low_quality_text(1))] * 1000 + corpora.make_edge_case_documents()
    return llm.fit_quality(corpora.with_conflicting_columns(create_df(spark, rows)))


def test_logistic_fit_recovers_known_weights():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(2000, 4))
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    rows, columns = np.nonzero(matrix[:, :3])
    features = linear.SparseRows(2000, rows, columns, matrix[rows, columns])
    targets = linear.sigmoid(matrix @ weights - 0.7)
    options = {
        "columns": np.arange(3),
        "scales": np.array([2.0, 1, 3]),
        "penalty": 1e-3,
    }
    model = linear.fit_logistic(
        features, targets, np.ones(2000), [matrix[:, 3]], **options
    )
    coefficients = [*model.weights, *model.dense_weights, model.bias]
    assert coefficients == pytest.approx([*weights, -0.7], abs=0.01)


def test_sample_respects_text_and_character_limits(spark):
    length = when(col("id") == 0, 10**6).otherwise(10)
    candidates_df = spark.range(100).select(
        col("id").alias("draw"), length.alias("length")
    )
    assert (
        len(
            linear.collect_bounded_sample(
                candidates_df, llm.SampleBound(texts=7, characters=500)
            )
        )
        == 7
    )
    assert (
        len(
            linear.collect_bounded_sample(
                candidates_df, llm.SampleBound(texts=70, characters=55)
            )
        )
        == 5
    )


def test_chain_predicts_each_category_of_unseen_texts(spark, chain):
    assert list(chain.links) == [*toxicity.CATEGORY_KEYWORDS, "rude", "toxic"]
    unseen_df = create_df(
        spark, [(n, make_toxicity_sample(n)) for n in range(1000, 1200)]
    )
    for row in llm.score_toxicity(unseen_df, chain).collect():
        assert row.is_toxic == (row.doc_id % 4 == 0)
        assert (
            (row.toxicity.rude > 0.5)
            == (row.toxicity.insult > 0.5)
            == (row.doc_id % 8 == 0)
        )


def test_detects_toxicity_at_end_of_long_text(spark, chain):
    docs_df = create_df(
        spark,
        [
            (1, generate_text(1, 3000) + " idiot moron loser" * 15),
            (2, generate_text(1, 3000)),
        ],
    )
    assert collect_sorted_rows(llm.drop_toxic(docs_df, chain), "doc_id") == [(2,)]


def test_chain_weights_upstream_predictions_only_if_they_generalize():
    """Both targets can be memorized from duplicate text pairs, but only one generalizes."""
    pair_ids = np.arange(600) // 2
    signal = pair_ids % 2
    noise = np.random.default_rng(0).integers(0, 2, 300)[pair_ids]
    texts = [
        f"{t}a {t}b {t}c {t}d {t}e {t}f " + "sign" * flag
        for t, flag in zip(pair_ids, signal)
    ]
    features = toxicity.word_features(pa.array(texts))

    def fit_upstream_weight(target):
        targets = {"first": target, "second": target}
        model = toxicity.fit_chain(
            features, targets, np.ones(600), pair_ids % 3, np.ones(600)
        )
        assert ((model.predict(features)[0] > 0.5) == target).mean() > 0.95
        return model.links["second"].dense_weights[0]

    assert fit_upstream_weight(signal) > 0.2 > fit_upstream_weight(noise)


def test_toxicity_scoring_handles_edge_cases(spark, chain):
    docs_df = corpora.with_conflicting_columns(
        create_df(spark, corpora.make_edge_case_documents())
    )
    scored_df = llm.score_toxicity(docs_df.withColumn("is_toxic", lit("old")), chain)
    assert collect_sorted_rows(scored_df, "is_toxic") == [(False,)] * docs_df.count()
    assert (
        collect_sorted_rows(scored_df.where("doc_id IN (1, 2, 3)"), "toxicity.toxic")
        == [(0.0,)] * 3
    )
    corpora.assert_conflicting_columns_preserved(scored_df)
    assert llm.drop_toxic(docs_df, chain).columns == docs_df.columns


def test_untrained_toxicity_model_flags_nothing(spark):
    untrained_model = llm.fit_toxicity(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        llm.drop_toxic(
            create_df(spark, [(1, make_toxicity_sample(0))]), untrained_model
        ).count()
        == 1
    )
    assert llm.score_toxicity(create_df(spark, []), untrained_model).collect() == []


def test_expectation_maximization_recovers_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.97, 0.6])
    accuracy_on_bad = np.array([0.9, 0.7, 0.85, 0.5, 0.6])
    is_good = rng.random((40_000, 1)) < 0.75
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = quality.fit_label_model(patterns, counts, max_accuracy_on_bad=1)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_label_model_flags_rare_defect_despite_majority_vote():
    clean = [1] * 8
    noisy = [1] * 7 + [-1]
    common_defect = [-1] * 5 + [1] * 3
    rare_defect = [1] * 5 + [-1, -1, 1]
    patterns = np.array([clean, noisy, common_defect, rare_defect])
    model = quality.fit_label_model(patterns, np.array([9000, 300, 1000, 40]))
    assert (model.posterior(patterns) > 0.5).tolist() == [True, True, False, False]


def test_quality_filter_drops_unseen_low_quality_texts(spark, quality_model):
    rows = [
        (n, make_low_quality_text(n) if n < 1040 else generate_text(n, n - 1039))
        for n in range(1000, 1200)
    ]
    filtered_df = llm.drop_low_quality(create_df(spark, rows), quality_model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(1040, 1200)
    )


@pytest.mark.parametrize("n_texts", [1, 200])
def test_quality_filter_keeps_all_rows_of_clean_corpus(spark, n_texts):
    docs_df = create_df(spark, [(n, generate_text(n, 3 + n)) for n in range(n_texts)])
    assert llm.drop_low_quality(docs_df, llm.fit_quality(docs_df)).count() == n_texts


def test_quality_scoring_handles_edge_cases(spark, quality_model):
    docs_df = corpora.with_conflicting_columns(
        create_df(spark, corpora.make_edge_case_documents())
    )
    scored_df = llm.score_quality(
        docs_df.withColumn("quality", lit("old")), quality_model
    )
    expected = [(1, False), (2, False), (3, False), (4, True), *[(6, True)] * 3]
    assert (
        collect_sorted_rows(
            scored_df.where("doc_id IN (1, 2, 3, 4, 6)"), "doc_id", "keep"
        )
        == expected
    )
    corpora.assert_conflicting_columns_preserved(scored_df)
    untrained_model = llm.fit_quality(create_df(spark, []))
    assert (
        llm.score_quality(create_df(spark, [(1, "a")]), untrained_model).first().quality
        == 0.5
    )
    assert llm.drop_low_quality(create_df(spark, []), untrained_model).count() == 0
