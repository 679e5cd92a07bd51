"""Queries over the ``store_*`` tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, sort_array

from pixelferry import schemas
from pixelferry.jobs import publish
from pixelferry.model import IMAGE_KEY
from pixelferry.operators import duplicates, enrichment, estimates, issues
from pixelferry.plans import DEFAULT_CUTOFF, resolve_output_path
from pixelferry.sinks.tables import materialize
from pixelferry.sinks.versions import VersionedOutput
from pixelferry.sources.published import read_published
from pixelferry.sources.tables import read_store, read_table


def enrich_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored image with its label, bounding boxes and issues."""
    return enrichment.enrich(read_store(spark, data_dir))


def publish_datasets(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish every dataset as Parquet shards in the export schema and read them back."""
    output = resolve_output_path(spark, output, "published")
    publish.publish(enrichment.enrich(read_store(spark, data_dir)), output)
    return read_published(spark, output)


def publish_user_labels(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish every dataset without store-generated labels and return a summary of each row."""
    store = read_store(spark, data_dir).with_user_labels()
    enriched_df = enrichment.conform_to_schema(
        enrichment.enrich(store), schemas.EXPORT_BY_IMAGE
    )
    # The published files have no image IDs, so the result cannot be read back from them.
    enriched_df = materialize(enriched_df, "user-labels")
    publish.publish(enriched_df, resolve_output_path(spark, output, "published"))
    return enriched_df.select(
        "dataset_id",
        "image_id",
        "image_label",
        sort_array("object_labels.bbox_id").alias("bbox_ids"),
        size("image_issues").cast("long").alias("n_image_issues"),
        size("object_issues").cast("long").alias("n_object_issues"),
    )


def republish_changed_images(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update a table published at ``cutoff`` and report each image's change type.

    If no table exists at ``output``, it is first published from rows created before the cutoff.
    """
    store = read_store(spark, data_dir)
    output = resolve_output_path(spark, output, "published-images")
    if not VersionedOutput(spark, output).folders():
        publish.publish_images(store.where(col("created_at") < cutoff), output)
    changes_df = publish.republish_changes(store, output, since=cutoff)
    images_df = publish.summarize_published_images(spark, output)
    return images_df.join(changes_df.drop("image_uri"), IMAGE_KEY, "left").select(
        "image_id",
        "dataset_id",
        coalesce("change_kind", lit("unchanged")).alias("change_kind"),
        size("image_labels").cast("long").alias("n_rows"),
        "n_boxes",
        "n_image_issues",
        "n_object_issues",
    )


def store_to_coco_rows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the store's boxes in the hub's detection format and return each image's objects."""
    output = resolve_output_path(spark, output, "detection-rows")
    detection_df = publish.export_detection_rows(
        read_store(spark, data_dir), output
    ).rows
    bbox_ids = col("objects.id").alias("bbox_id")
    return detection_df.select(
        "image_id",
        "dataset_id",
        bbox_ids,
        "objects.bbox",
        "objects.area",
        "objects.category",
    )


def image_uri_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored image with its human-readable ID, the stem of its original filename."""
    return enrichment.with_readable_image_id(read_store(spark, data_dir))


def image_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all image-level labels."""
    return enrichment.image_labels(read_store(spark, data_dir))


def object_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bounding boxes with their labels."""
    return enrichment.object_labels(read_store(spark, data_dir))


def image_level_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all image-level issues with their issue type names."""
    return enrichment.image_issues(read_store(spark, data_dir))


def object_level_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all object-level issues with their issue type names."""
    return enrichment.object_issues(read_store(spark, data_dir))


def collect_object_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect bounding boxes into an array per image, omitting images with none."""
    return enrichment.collect_per_image(object_labels(spark, data_dir), "object_labels")


def collect_image_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect image-level issues into an array per image, omitting images with none."""
    return enrichment.collect_per_image(
        image_level_issues(spark, data_dir), "image_issues"
    )


def collect_object_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect object-level issues into an array per image, omitting images with none."""
    return enrichment.collect_per_image(
        object_level_issues(spark, data_dir), "object_issues"
    )


def box_issue_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object-level issue with its bounding box and source image."""
    return issues.box_issue_details(read_store(spark, data_dir))


def issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues by dataset, level and type, with the fraction of images affected."""
    return issues.summarize_issues(read_store(spark, data_dir))


def issue_rates_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the issue rate of each class and object label, per issue type."""
    return issues.issue_rates_by_label(read_store(spark, data_dir))


def top_issues_for_review(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the highest-priority images to review for each dataset and issue type."""
    return issues.review_queue(read_store(spark, data_dir), count)


def duplicate_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each duplicate group and whether its images have conflicting labels."""
    return duplicates.summarize_groups(read_store(spark, data_dir))


def merge_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping duplicate groups and return each image with its connected component."""
    return duplicates.merge_groups(read_store(spark, data_dir))


def approx_store_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of annotated images and label names, per dataset and overall."""
    return estimates.distinct_counts(read_store(spark, data_dir))


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence quantiles per issue type and level to help choose thresholds."""
    return estimates.confidence_quantiles(read_store(spark, data_dir))


def approx_box_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bounding box area quantiles per dataset and object label."""
    return estimates.box_area_quantiles(read_store(spark, data_dir))


def approx_frequent_labels(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Return the most frequent object labels in the store with approximate counts."""
    return estimates.frequent_labels(read_store(spark, data_dir), min_share)
