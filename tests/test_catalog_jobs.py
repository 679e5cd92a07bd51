"""Tests for the catalog snapshot upsert and task tag suggestion jobs."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from pixelferry.jobs import catalog
from pixelferry.plans.catalog.queries import catalog_snapshot_upsert
from tests.compare import assert_rows_equal
from tests.tables import at, make_table_df


def test_upsert_rerun_reports_same_changes(spark, awkward_dir, output):
    initial_changes = catalog_snapshot_upsert(
        spark, awkward_dir, output=output
    ).collect()
    assert len({row.change_kind for row in initial_changes}) > 1
    assert_rows_equal(
        catalog_snapshot_upsert(spark, awkward_dir, output=output), initial_changes
    )


def test_stale_listing_does_not_overwrite_newer_listing(spark, output):
    for hours, expected in ((5, "at 5"), (1, "at 5"), (5, "at 5"), (9, "at 9")):
        listing = {"id": "a", "sha": f"at {hours}", "listed_at": at(hours)}
        merged_df = catalog.merge_listings(
            make_table_df(spark, "hub_catalog", [listing]), output
        )
        assert_rows_equal(merged_df.select("sha"), [(expected,)])


def test_task_classifier_supports_many_classes_and_writes_accuracy(spark, output):
    entries = [
        {"id": str(i), "tags": [f"task_categories:{i % 300}", f"hint-{i % 300}"]}
        for i in range(3_000)
    ]
    result = catalog.suggest_task_tags(
        make_table_df(spark, "hub_catalog", entries), output
    )
    rows = result.rows.collect()
    assert all(row.predicted_task == row.true_task for row in rows)
    assert len({row.predicted_task for row in rows}) > 256
    report = pq.read_table(Path(result.folder, "accuracy")).to_pylist()
    assert report == [{"n_held_out": len(rows), "accuracy": 1.0}]
