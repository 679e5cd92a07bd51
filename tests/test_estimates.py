"""Tests for approximate aggregations on inputs large enough to make their sketches lossy."""

from __future__ import annotations

from dataclasses import replace

import pytest

from pixelferry.operators import estimates
from tests.tables import store

N_BOXES = 600_000


@pytest.fixture(scope="module")
def large_store(spark):
    """Return a store with skewed box labels: 1/3 cat, 1% dog, 0.4% newt and the rest unique."""
    labels_df = spark.range(N_BOXES, numPartitions=5).selectExpr(
        "string(id) AS id",
        "string(id % 2) AS dataset_id",
        "string(id div 4) AS image_id",
        "'OBJECT' AS type",
        """CASE WHEN id % 3000 < 1000 THEN 'cat' WHEN id % 3000 < 1030 THEN 'dog'
                WHEN id % 3000 < 1042 THEN 'newt' ELSE string(id) END AS category_display_name""",
        "array(0L, 0L, id + 1, 1L) AS bounding_box",
    )
    return replace(store(spark), labels=labels_df)


def test_overall_distinct_counts_deduplicate_across_datasets(large_store):
    counts_by_dataset = {
        row.dataset_id: row for row in estimates.distinct_counts(large_store).collect()
    }
    for row in counts_by_dataset.values():
        assert row.approx_images == pytest.approx(N_BOXES / 4, rel=0.05)
    assert counts_by_dataset[""].approx_names == pytest.approx(
        N_BOXES * 1958 / 3000, rel=0.05
    )
    assert counts_by_dataset[""].n_labels == N_BOXES


def test_frequent_labels_finds_heavy_hitters_in_long_tailed_data(large_store):
    actual = dict(estimates.frequent_labels(large_store).drop("n_total").collect())
    assert actual == pytest.approx(
        {"cat": N_BOXES / 3, "dog": N_BOXES / 100}, abs=N_BOXES / 500
    )


def test_box_area_quantiles_for_most_frequent_label(large_store):
    rows = estimates.box_area_quantiles(large_store).where("label = 'cat'").collect()
    expected = [probability * N_BOXES for probability in (0.05, 0.5, 0.95)]
    assert [list(row[3:]) for row in rows] == [
        pytest.approx(expected, abs=N_BOXES / 100)
    ] * 2
