"""Tests for spot signatures against a pure-Python reference implementation."""

from __future__ import annotations

import re
from itertools import combinations

import pytest
from pyspark.sql.functions import size

from pixelferry.llm import SpotRule, match_fingerprints, pruned_jaccard, spot_signatures
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm import corpora
from tests.llm.corpora import (
    apply_random_edits,
    create_df,
    generate_text,
    collect_sorted_rows,
)


def spots(text, rule=SpotRule()):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchors = set(rule.anchors)
    window_size = rule.distance * rule.chain_length

    def get_next_words(pos, stopwords):
        next_words = []
        for word in words[pos + 1 : pos + 200]:
            next_words += [word] * (word not in stopwords)
            if len(next_words) == window_size:
                break
        return next_words

    def build_signature(pos, stopwords):
        return (
            words[pos],
            *get_next_words(pos, stopwords)[rule.distance - 1 :: rule.distance],
        )

    anchor_positions = [
        pos
        for pos, word in enumerate(words)
        if word in anchors and get_next_words(pos, anchors)
    ]
    anchored_signatures = frozenset(
        build_signature(pos, anchors) for pos in anchor_positions
    )
    return anchored_signatures or frozenset(
        build_signature(pos, ()) for pos in range(len(words))
    )


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


@pytest.mark.parametrize(
    "rule", [SpotRule(), SpotRule(("the", "of"), chain_length=2, distance=2)]
)
def test_similarities_match_reference_implementation(spark, rule):
    texts = [
        None,
        "",
        "?!",
        "the",
        "of the",
        "no-one here",
        "THE cat, of the hat; sat on a mat",
    ]
    texts += [
        "the cat hat sat mat",
        *(apply_random_edits(generate_text(0), n, n) for n in (0, 2, 30)),
    ]
    pairs_df = spark.createDataFrame([*combinations(texts, 2)], "a string, b string")
    left = spot_signatures("a", rule)
    right = spot_signatures("b", rule)
    result_df = pairs_df.select(
        "a",
        "b",
        size(left),
        pruned_jaccard(left, right),
        pruned_jaccard(left, right, 0.5),
    )
    expected = []
    for a, b in combinations(texts, 2):
        similarity = jaccard_similarity(spots(a, rule), spots(b, rule))
        expected.append(
            (
                a,
                b,
                len(spots(a, rule)),
                similarity,
                similarity if similarity >= 0.5 else None,
            )
        )
    assert_rows_equal(result_df, expected)
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", get_physical_plan(result_df).split("(1)")[0]
    )


def test_fingerprint_ignores_navigation_menus(spark):
    docs_df = create_df(
        spark,
        [
            (1, generate_text(1)),
            (2, "Home | Sport | Weather | Login\n" + generate_text(1)),
        ],
    )
    assert docs_df.select(spot_signatures()).distinct().count() == 1


@pytest.mark.parametrize("threshold", [0.4, 0.8])
def test_matches_brute_force_without_python_udfs(
    spark, large_plans, written_plans, threshold
):
    texts = [
        apply_random_edits(generate_text(n % 5, 60 + 3 * n), n % 4, n)
        for n in range(80)
    ]
    rows = list(enumerate(texts + texts[:1] * 60))
    class_ids = {}
    for doc_id, text in rows:
        class_ids.setdefault(spots(text), doc_id)
    pairs = [
        (class_ids[a], class_ids[b], jaccard_similarity(a, b))
        for a, b in combinations(class_ids, 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= threshold]

    matches = match_fingerprints(create_df(spark, rows), threshold)
    assert_rows_equal(
        matches.members, [(doc_id, class_ids[spots(text)]) for doc_id, text in rows]
    )
    assert_rows_equal(matches.links, expected)
    assert expected and not re.search("Python|Pandas|InArrow", "".join(written_plans))


def test_handles_edge_case_rows(spark):
    rows = [
        *corpora.make_edge_case_documents(),
        (20, apply_random_edits(generate_text(4, 60_000), 500, 0)),
    ]
    matches = match_fingerprints(
        corpora.with_conflicting_columns(create_df(spark, rows))
    )
    expected_class_ids = [1, 1, 1, 4, 5, 6, 6, 6, 6, 7, None, 1, -(2**63), -(2**63), 20]
    assert_rows_equal(
        matches.members, zip((row[0] for row in rows), expected_class_ids)
    )
    assert collect_sorted_rows(matches.links, "left_class", "right_class") == [(4, 20)]
    empty_matches = match_fingerprints(create_df(spark, []))
    assert empty_matches.members.count() == empty_matches.links.count() == 0
