"""Reports on the data quality issues recorded in the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, lit, try_divide, when

from pixelferry.functions.boxes import finite_or_null, is_finite
from pixelferry.model import IMAGE_KEY, IMAGE_LABEL, OBJECT_LABEL, Store
from pixelferry.operators.enrichment import object_issues, object_labels
from pixelferry.operators.frames import top_n_per_group


def issue_level() -> Column:
    """Return ``image`` for image-level issues and ``object`` for box-level issues."""
    return when(col("cause").isNull(), "image").otherwise("object").alias("issue_level")


def box_issue_details(store: Store) -> DataFrame:
    """Left-join each box-level issue to its bounding box and image URI."""
    boxes = object_labels(store, lit(True).alias("box_found"))
    return (
        object_issues(store)
        .join(boxes, [*IMAGE_KEY, "bbox_id"], "left")
        .join(store.keyed_images("image_uri"), IMAGE_KEY, "left")
        .select(
            "dataset_id",
            "image_id",
            "bbox_id",
            "issue_type",
            "confidence",
            "image_uri",
            col("box_found").isNotNull().alias("box_found"),
            "label",
            "bbox",
        )
    )


def summarize_issues(store: Store) -> DataFrame:
    """Aggregate stored images' issues by dataset, level and type, with the affected image share."""
    confidence = finite_or_null(col("confidence"))
    image_stats = (
        store.typed_issues()
        .groupBy(*IMAGE_KEY, issue_level(), "issue_type")
        .agg(
            count("*").alias("n_issues"),
            count(confidence).alias("n_scored"),
            F.sum(confidence).alias("sum_confidence"),
            F.max(confidence).alias("max_confidence"),
        )
        .join(store.keyed_images(), IMAGE_KEY, "semi")
    )
    summary = image_stats.groupBy("dataset_id", "issue_level", "issue_type").agg(
        F.sum("n_issues").alias("n_issues"),
        count("*").alias("n_images"),
        try_divide(F.sum("sum_confidence"), F.sum("n_scored")).alias("mean_confidence"),
        F.max("max_confidence").alias("max_confidence"),
    )
    dataset_sizes = store.images.groupBy("dataset_id").agg(
        count("*").alias("dataset_size")
    )
    return summary.join(dataset_sizes, "dataset_id").select(
        "dataset_id",
        "issue_level",
        "issue_type",
        "n_issues",
        "n_images",
        (col("n_images") / col("dataset_size")).alias("image_share"),
        "mean_confidence",
        "max_confidence",
    )


def issue_rates_by_label(store: Store) -> DataFrame:
    """Compute the fraction of labels flagged for each label name and issue type.

    Image labels are flagged by image-level issues, and boxes by the issues that reference them.
    """
    labels = store.labels.where(
        col("type").isin(IMAGE_LABEL, OBJECT_LABEL)
        & col("category_display_name").isNotNull()
    ).select(
        *IMAGE_KEY,
        col("type").alias("label_type"),
        col("category_display_name").alias("label"),
        when(col("type") == OBJECT_LABEL, col("id")).otherwise("").alias("box"),
    )
    flagged_type = when(col("cause").isNull(), IMAGE_LABEL).otherwise(OBJECT_LABEL)
    flags = (
        store.typed_issues()
        .select(
            *IMAGE_KEY,
            flagged_type.alias("label_type"),
            coalesce("cause", lit("")).alias("box"),
            "issue_type",
        )
        .distinct()
    )
    label_key = ["dataset_id", "label_type", "label"]
    label_counts = labels.groupBy(label_key).agg(count("*").alias("n_labels"))
    return (
        labels.join(flags, [*IMAGE_KEY, "label_type", "box"])
        .groupBy(*label_key, "issue_type")
        .agg(count("*").alias("n_flagged"))
        .join(label_counts, label_key)
        .withColumn("rate", col("n_flagged") / col("n_labels"))
    )


def review_queue(store: Store, limit: int = 10) -> DataFrame:
    """Return the top images to review per dataset and issue type, by confidence then count."""
    candidates = (
        store.typed_issues()
        .where(is_finite(col("confidence")))
        .groupBy(*IMAGE_KEY, "issue_type")
        .agg(F.max("confidence").alias("confidence"), count("*").alias("n_issues"))
        .join(store.keyed_images("image_uri"), IMAGE_KEY)
    )
    group_cols = ["dataset_id", "issue_type"]
    order_by = [desc("confidence"), desc("n_issues"), asc("image_id")]
    ranked = top_n_per_group(candidates, group_cols, order_by, limit, "review_rank")
    return ranked.select(
        *group_cols, "review_rank", "image_id", "image_uri", "confidence", "n_issues"
    )
