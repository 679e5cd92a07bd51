"""Queries over the ``hub_catalog`` table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pixelferry.functions.tags import CLASSIFICATION_TAG, DETECTION_TAG
from pixelferry.jobs import catalog as jobs
from pixelferry.operators import catalog
from pixelferry.operators.catalog import Search
from pixelferry.operators.lineage import trace_lineage
from pixelferry.plans import DEFAULT_CUTOFF, resolve_output_path
from pixelferry.sources.tables import read_table

SAVED_SEARCHES = (
    Search(CLASSIFICATION_TAG),
    Search(DETECTION_TAG, "HARBOR"),
    Search("modality:image", "_"),
    Search(None, "reef"),
    Search("task_categories:image-segmentation", "-lab/"),
    Search("modality:image", "."),
)


def search_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    tag: str | None = CLASSIFICATION_TAG,
    term: str | None = "leaf",
) -> DataFrame:
    """Return metadata for datasets that have ``tag`` and whose ID contains ``term``."""
    return catalog.search(_read_current_entries(spark, data_dir), Search(tag, term))


def catalog_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata for every dataset by running an unfiltered search."""
    return catalog.search(_read_current_entries(spark, data_dir), Search(tag=None))


def search_catalog_batch(
    spark: SparkSession, data_dir: str, *, searches: Sequence[Search] = SAVED_SEARCHES
) -> DataFrame:
    """Run multiple searches in a single scan and return their matches."""
    return catalog.search_many(_read_current_entries(spark, data_dir), searches)


def catalog_tag_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count datasets per tag to show available filters and how they narrow the default search."""
    return catalog.tag_facets(_read_current_entries(spark, data_dir))


def catalog_top_by_task(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the most downloaded open-access datasets for each task."""
    return catalog.top_by_task(_read_current_entries(spark, data_dir), count)


def catalog_transfer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each image dataset is in the store and has changed since its transfer."""
    queued_df = read_table(spark, data_dir, "hub_datasets")
    stored_df = read_table(spark, data_dir, "store_datasets")
    return catalog.transfer_status(
        _read_current_entries(spark, data_dir), queued_df, stored_df
    )


def catalog_snapshot_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Update the snapshot to ``cutoff``, upsert the later listings and return the changes."""
    listings_df = read_table(spark, data_dir, "hub_catalog")
    output = resolve_output_path(spark, output, "catalog-snapshot")
    baseline_df = listings_df.where(col("listed_at") < cutoff)
    jobs.merge_listings(baseline_df, output)
    merged_df = jobs.merge_listings(
        listings_df.where(col("listed_at") >= cutoff), output
    )
    columns = ["id", "sha", "downloads", "likes", "tags", "listed_at"]
    return catalog.snapshot_changes(
        catalog.current_entries(baseline_df), merged_df.select(columns)
    )


def catalog_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset with the nearest original dataset in its lineage."""
    return trace_lineage(_read_current_entries(spark, data_dir))


def suggest_task_tags(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Predict a task for datasets without a task tag and for a holdout set of tagged datasets."""
    output = resolve_output_path(spark, output, "task-tags")
    return jobs.suggest_task_tags(_read_current_entries(spark, data_dir), output).rows


def _read_current_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.current_entries(read_table(spark, data_dir, "hub_catalog"))
