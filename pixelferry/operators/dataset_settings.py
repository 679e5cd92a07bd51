"""Resolve the per-dataset settings that are needed before any image is processed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    nullif,
    regexp_replace,
    split,
    transform,
    when,
)

from pixelferry.functions import labels, names
from pixelferry.model import ROW_KEY, Hub
from pixelferry.operators.categories import category_counts, with_index_base
from pixelferry.operators.positions import get_rows_at_positions

# Suffixes that an export appends to a folder path for its tar archives and the files inside it.
_TAR_SUFFIX = r"(\.\d{5,}-\d+)?\.tar\z"
_FILE_SUFFIX = (
    rf"/([^/]*\.(?i:{'|'.join(names.IMAGE_SUFFIXES)})|\w+_annotations\.parquet)\z"
)
_LONGEST_TAR_SUFFIX = ".00000-000.tar"


def requests_classes() -> Column:
    """Return whether a dataset requests class labels by setting ``label_key``."""
    return names.null_if_empty(col("label_key")).isNotNull()


def requests_boxes() -> Column:
    """Return whether a dataset requests bounding boxes by setting ``bbox_key``."""
    return names.null_if_empty(col("bbox_key")).isNotNull()


def has_category_names() -> Column:
    """Return whether a dataset provides object category names in ``bbox_label_names``."""
    return labels.is_non_empty_array(col("bbox_label_names"))


def requested_subfolder() -> Column:
    """Return a dataset's requested folder: its ``save_path``, falling back to its id."""
    return coalesce(names.null_if_empty(col("save_path")), "dataset_id")


def upload_name() -> Column:
    """Return ``dataset_name``, falling back to the basename of the requested folder."""
    return coalesce("dataset_name", names.path_basename(requested_subfolder()))


def is_within_limit() -> Column:
    """Return whether a row, joined with its dataset's settings, is within the row limit."""
    return col("num_images").isNull() | (col("row_id") <= col("last_row_id"))


def check_limits(hub: Hub) -> DataFrame:
    """Return the datasets with ``last_row_id``, the last row within their ``num_images`` limit.

    A limit that is negative or exceeds the dataset's row count is flagged as ``refused``.
    """
    if "num_images" in hub.ignored:
        no_limit_columns = {
            "last_row_id": lit(None).cast("long"),
            "refused": lit(False),
        }
        return hub.datasets.withColumns(no_limit_columns)
    limit = col("num_images")
    positions = hub.datasets.where(limit > 0).select(
        "dataset_id", (limit - 1).alias("requested")
    )
    last_rows = get_rows_at_positions(
        hub.rows.select(ROW_KEY), "dataset_id", "row_id", positions
    )
    last_rows = last_rows.select("dataset_id", col("row_id").alias("last_row_id"))
    is_invalid_limit = limit.isNotNull() & (limit != 0) & col("last_row_id").isNull()
    return hub.datasets.join(last_rows, "dataset_id", "left").withColumn(
        "refused", is_invalid_limit
    )


def resolve_folders(datasets: DataFrame) -> DataFrame:
    """Add each dataset's ``subfolder``, and ``is_substitute`` to flag the use of a fallback.

    A requested folder is rejected if its path is invalid, if another dataset also requests it, or
    if it could collide with another dataset's tar, image or annotation files. Collisions depend on
    the full dataset list, so resolve folders before exporting a list in batches. Input that is
    already resolved is returned unchanged.
    """
    if "subfolder" in datasets.columns:
        return datasets
    path = col("subfolder")
    requested = datasets.withColumn(
        "subfolder", names.normalize_path(requested_subfolder())
    )
    segments = split(path, "/")
    path_prefixes = transform(
        segments, lambda _, i: array_join(F.slice(segments, 1, i + 1), "/")
    )
    owner_folder = regexp_replace("leading", f"{_TAR_SUFFIX}|{_FILE_SUFFIX}", "")
    collisions = (
        requested.select("dataset_id", explode(path_prefixes).alias("leading"))
        .select("dataset_id", nullif(owner_folder, col("leading")).alias("subfolder"))
        .join(requested.select("subfolder"), "subfolder", "semi")
        .select("dataset_id", lit(True).alias("in_the_way"))
        .distinct()
    )
    is_usable = (
        names.is_valid_relative_path(path)
        & names.is_valid_relative_path(concat(path, lit(_LONGEST_TAR_SUFFIX)))
        & (count("*").over(Window.partitionBy(path)) == 1)
        & col("in_the_way").isNull()
    )
    resolved_path = when(is_usable, path).otherwise(
        names.sanitize_name(col("dataset_id"))
    )
    return requested.join(collisions, "dataset_id", "left").select(
        *datasets.columns,
        resolved_path.alias("subfolder"),
        (~is_usable).alias("is_substitute"),
    )


def resolve_settings(hub: Hub) -> DataFrame:
    """Return one row per dataset with its folder, upload name, limit, index base and label names.

    The index base is inferred from the rows within the limit. ``problem`` explains why a dataset
    will not be processed as requested. Only ids and categories are read.
    """
    datasets_with_limits = check_limits(
        replace(hub, datasets=resolve_folders(hub.datasets))
    )
    # A category is within the limit if its first row is, so aggregate before the join.
    categories_within_limit = (
        category_counts(hub.rows, F.min("row_id").alias("row_id"))
        .join(datasets_with_limits.where(has_category_names()), "dataset_id")
        .where(is_within_limit())
    )
    problem = (
        when(col("refused"), "num_images is negative or exceeds the number of images")
        .when(
            requests_boxes() & ~has_category_names(),
            "bbox_key is set without bbox_label_names",
        )
        .when(
            col("is_substitute"),
            "the requested folder is illegal or used by another dataset",
        )
    )
    return with_index_base(datasets_with_limits, categories_within_limit).select(
        "dataset_id",
        names.images_folder(col("subfolder")).alias("folder"),
        upload_name().alias("upload_name"),
        "num_images",
        "last_row_id",
        "refused",
        requests_classes().alias("has_classes"),
        when(requests_classes(), col("class_names")).alias("class_names"),
        (requests_boxes() & has_category_names()).alias("has_boxes"),
        when(has_category_names(), col("index_base")).alias("index_base"),
        "object_names",
        problem.alias("problem"),
    )
