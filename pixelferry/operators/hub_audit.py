"""Pre-export checks for hub datasets that run without decoding any images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    forall,
    lit,
    octet_length,
    sha2,
    when,
)

from pixelferry.functions import labels, names
from pixelferry.functions.boxes import is_whole_box
from pixelferry.functions.images import content_format
from pixelferry.model import Hub
from pixelferry.operators import dataset_settings, preparation
from pixelferry.operators.categories import category_counts, with_index_base
from pixelferry.operators.frames import explode_matching_keys, total
from pixelferry.scale import broadcast_if_small


def list_rows(hub: Hub) -> DataFrame:
    """List the rows of datasets read from folders, with class names but without image bytes."""
    n_bytes = octet_length("image.bytes").cast("long").alias("n_bytes")
    rows = hub.rows.select(
        "dataset_id", "row_id", "split", "image.path", n_bytes, "label"
    )
    return rows.join(hub.datasets, "dataset_id").select(
        "dataset_id",
        col("row_id").alias("row_position"),
        "config_name",
        "split",
        "path",
        "n_bytes",
        "label",
        labels.class_name(col("class_names"), col("label")).alias("label_name"),
    )


def planned_paths(hub: Hub) -> DataFrame:
    """Resolve each row's folder, archive, upload name and file path from its export arguments."""
    folder = names.images_folder(dataset_settings.requested_subfolder())
    targets = hub.datasets.select(
        "dataset_id",
        folder.alias("folder"),
        concat(folder, lit(".tar")).alias("archive_path"),
        dataset_settings.upload_name().alias("upload_name"),
    )
    original_name = names.kept_name(col("image.path"))
    return hub.rows.join(targets, "dataset_id").select(
        "row_id",
        *targets.columns,
        names.join_path(col("folder"), original_name).alias("file_path"),
        original_name.isNull().alias("generated"),
        preparation.has_invalid_filename().alias("unsafe"),
    )


def find_row_errors(hub: Hub) -> DataFrame:
    """Return one row per hub row and ``fault`` that would fail its export or drop its boxes."""
    settings = with_index_base(hub.datasets, category_counts(hub.rows))
    boxes = col("objects.bbox")
    categories = col("objects.category")
    object_names = col("object_names")
    requests_boxes = dataset_settings.requests_boxes()
    has_unknown_class = labels.class_name(col("class_names"), col("label")).isNull()
    has_unknown_category = labels.contains_null(
        labels.category_names(object_names, categories)
    )
    error_conditions = {
        "unknown_dataset": col("index_base").isNull(),
        "no_bytes": col("no_bytes"),
        "bad_name": col("bad_name"),
        "bad_label": dataset_settings.requests_classes() & has_unknown_class,
        "no_names": requests_boxes & object_names.isNull(),
        "no_objects": requests_boxes & (boxes.isNull() | categories.isNull()),
        "unequal_lists": requests_boxes & (array_size(boxes) != array_size(categories)),
        "bad_box": requests_boxes & ~forall(boxes, is_whole_box),
        "bad_category": object_names.isNotNull() & has_unknown_category,
    }
    # Evaluate these before the join so that image bytes are not shuffled if it is not broadcast.
    image_error_conditions = {
        "no_bytes": preparation.has_empty_image(),
        "bad_name": preparation.has_invalid_filename(),
    }
    return (
        hub.rows.withColumns(image_error_conditions)
        .join(
            broadcast_if_small(settings, bounded_by=hub.datasets), "dataset_id", "left"
        )
        .select(
            "row_id",
            explode_matching_keys(error_conditions).alias("fault"),
            "dataset_id",
            "split",
        )
    )


def filename_collisions(df: DataFrame) -> DataFrame:
    """Find duplicate filenames within each dataset and flag those that would lose an image.

    Contents are compared by SHA-256 hash to avoid shuffling image bytes.
    """
    named_rows = df.where(names.has_image_suffix(col("image.path")))
    return (
        named_rows.groupBy("dataset_id", col("image.path").alias("filename"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("split").alias("n_splits"),
            count_distinct(sha2("image.bytes", 256)).alias("n_contents"),
            count_distinct("label").alias("n_labels"),
            F.max("row_id").alias("last_row_id"),
        )
        .where(col("n_rows") > 1)
        .withColumn("loses_content", col("n_contents") > 1)
    )


def suffix_formats(df: DataFrame) -> DataFrame:
    """Count images by suffix and detected format, and classify the filename after JPEG export."""
    suffix = col("suffix")
    after_export = (
        when(suffix == "other", "renamed")
        .when(suffix.isin("jpg", "jpeg"), "fitting")
        .otherwise("misleading")
    )
    return (
        df.groupBy(
            "dataset_id",
            coalesce(names.image_suffix(col("image.path")), lit("other")).alias(
                "suffix"
            ),
            content_format(col("image.bytes")).alias("content_format"),
        )
        .agg(
            count("*").alias("n_images"),
            total(octet_length("image.bytes")).alias("total_bytes"),
        )
        .withColumn("after_export", after_export)
    )
