"""Statistics on the class labels and object categories of hub datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    bool_or,
    col,
    count,
    explode,
    inline,
    lit,
    posexplode,
    when,
)

from pixelferry.functions import labels
from pixelferry.functions.boxes import box_values, is_finite_box
from pixelferry.model import Hub
from pixelferry.operators.frames import union_all


def category_counts(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Count the occurrences of each non-null ``category`` per dataset, as ``n_objects``."""
    return (
        rows.withColumn("category", explode("objects.category"))
        .where(col("category").isNotNull())
        .groupBy("dataset_id", "category")
        .agg(count("*").alias("n_objects"), *aggregates)
    )


def category_stats(counts: DataFrame) -> DataFrame:
    """Compute each dataset's category id range and ``index_base`` from its category counts."""
    n_distinct = count("*")
    min_id = F.min("category")
    max_id = F.max("category")
    has_zero = bool_or(col("category") == 0)
    return counts.groupBy("dataset_id").agg(
        F.sum("n_objects").alias("n_ids"),
        n_distinct.alias("n_distinct"),
        min_id.alias("min_id"),
        max_id.alias("max_id"),
        labels.index_base(has_zero, min_id, max_id, n_distinct).alias("index_base"),
    )


def with_index_base(datasets: DataFrame, counts: DataFrame) -> DataFrame:
    """Add :func:`category_stats` and ``object_names``, the lookup array for category names.

    Datasets without categories get ``unclear``, which, like ``zero``, leaves the names unchanged.
    """
    aligned_names = labels.align_names_to_index_base(
        col("bbox_label_names"), col("index_base")
    )
    return (
        datasets.join(category_stats(counts), "dataset_id", "left")
        .fillna({"n_ids": 0, "n_distinct": 0, "index_base": "unclear"})
        .withColumn("object_names", aligned_names)
    )


def class_distribution(hub: Hub) -> DataFrame:
    """Count images per class and split for classification datasets, including empty classes.

    Null and out-of-range labels are counted under ``class_id`` -1.
    """
    classification_datasets = hub.datasets.where(col("label_key") != "").select(
        "dataset_id", "class_names"
    )
    split_key = ["dataset_id", "split"]
    label = col("label")
    label_counts = (
        hub.rows.groupBy(*split_key, label)
        .agg(count("*").alias("n_images"))
        .join(classification_datasets, "dataset_id")
    )
    class_id = when(
        (label >= 0) & (label < array_size("class_names")), label
    ).otherwise(-1)
    observed_classes = label_counts.select(
        *split_key, class_id.alias("class_id"), "n_images"
    )
    declared_classes = (
        label_counts.select(split_key)
        .distinct()
        .join(classification_datasets, "dataset_id")
        .select(*split_key, posexplode("class_names").alias("class_id", "class_name"))
    )
    class_counts = (
        union_all(observed_classes, declared_classes.withColumn("n_images", lit(0)))
        .groupBy(*split_key, "class_id")
        .agg(
            F.max("class_name").alias("class_name"), F.sum("n_images").alias("n_images")
        )
    )
    # Window partitions stay small: they hold one row per class, not per image.
    split_size = F.sum("n_images").over(Window.partitionBy(split_key))
    return class_counts.withColumn("share", col("n_images") / split_size)


def category_profile(hub: Hub) -> DataFrame:
    """Return the name, box and image counts, and mean box size per category with finite boxes."""
    pairs = arrays_zip(
        col("objects.bbox").alias("bbox"), col("objects.category").alias("category")
    )
    _, _, width, height = box_values(col("bbox"))
    size_metrics = {
        "mean_width": width,
        "mean_height": height,
        "mean_area": width * height,
    }
    per_image = (
        hub.rows.select("dataset_id", "row_id", inline(pairs))
        .where(col("category").isNotNull() & is_finite_box(col("bbox")))
        .groupBy("dataset_id", "category", "row_id")
        .agg(
            count("*").alias("n"),
            *(F.sum(size).alias(name) for name, size in size_metrics.items()),
        )
    )
    profile = per_image.groupBy("dataset_id", "category").agg(
        F.sum("n").alias("n_boxes"),
        count("*").alias("n_images"),
        F.max("n").alias("max_per_image"),
        *((F.sum(name) / F.sum("n")).alias(name) for name in size_metrics),
    )
    datasets_with_names = hub.datasets.where(
        labels.is_non_empty_array(col("bbox_label_names"))
    )
    name_lookup = with_index_base(
        datasets_with_names, category_counts(hub.rows)
    ).select("dataset_id", "object_names")
    category_name = labels.category_name(col("object_names"), col("category")).alias(
        "category_name"
    )
    return profile.join(name_lookup, "dataset_id").select(
        "dataset_id",
        "category",
        category_name,
        "n_boxes",
        "n_images",
        "max_per_image",
        *size_metrics,
    )
