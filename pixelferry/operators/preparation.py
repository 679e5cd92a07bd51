"""Prepare hub rows for export: assign filenames, label names and statuses, and convert images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exists,
    lit,
    octet_length,
    when,
)

from pixelferry.functions import labels, names
from pixelferry.functions.boxes import is_whole_box, zip_boxes_with
from pixelferry.functions.images import (
    DEFAULT_JPEG_QUALITY,
    ImageCodec,
    prevent_inlining,
    conversion_error_reason,
)
from pixelferry.model import ROW_KEY
from pixelferry.operators.dataset_settings import is_within_limit
from pixelferry.scale import broadcast_if_small, is_broadcastable, push_down_join_keys
from pixelferry.sinks.tables import materialize
from pixelferry.sources.picking import lookup_join

SAVED = "saved"
OVERWRITTEN = "overwritten"


def is_saved() -> Column:
    """Check whether a row's ``status`` indicates that its image is saved to a file."""
    return col("status") == SAVED


def is_accepted() -> Column:
    """Check whether a row's ``status`` marks it as valid, so its annotations are included."""
    return col("status").isin(SAVED, OVERWRITTEN)


def has_invalid_filename() -> Column:
    """Check whether a hub row would keep a filename that is invalid in its dataset's folder."""
    path = col("image.path")
    return names.has_image_suffix(path) & ~names.is_legal_name(path)


def has_empty_image() -> Column:
    """Check whether a hub row's image is null or empty."""
    return coalesce(octet_length("image.bytes"), lit(0)) == 0


def default_folder() -> Column:
    """Return a dataset's default folder: its id, sanitized if it could clash with another's tar."""
    path = col("dataset_id")
    subfolder = when(path.rlike(r"\.tar(/|\z)"), names.sanitize_name(path))
    return names.images_folder(subfolder.otherwise(names.safe_path(path)))


def find_overwritten_rows(df: DataFrame) -> DataFrame:
    """Return the keys of rows whose filename is reused by a later row in the same dataset."""
    path = col("image.path")
    named_rows = df.where(names.has_image_suffix(path) & names.is_legal_name(path))
    latest_rows = named_rows.groupBy(path, "dataset_id").agg(
        F.max("row_id").alias("row_id")
    )
    return named_rows.select(ROW_KEY).join(latest_rows, ROW_KEY, "anti")


def clear_duplicate_paths(df: DataFrame) -> DataFrame:
    """Null out the path of each row that would be overwritten, so it gets a generated filename."""
    path = col("image.path")
    overwritten_keys = materialize(find_overwritten_rows(df), "displaced")
    flags = broadcast_if_small(overwritten_keys.withColumn("displaced", lit(True)))
    image = col("image").withField("path", when(col("displaced").isNull(), path))
    return df.join(flags, ROW_KEY, "left").withColumn("image", image).drop("displaced")


def assign_filenames(df: DataFrame) -> DataFrame:
    """Add the default ``folder``, ``kept_name``, ``filename``, and a ``fault`` for bad names."""
    path = col("image.path")
    return df.withColumns(
        {
            "folder": default_folder(),
            "kept_name": names.kept_name(path),
            "filename": names.image_filename(path, col("dataset_id"), col("row_id")),
            "fault": when(has_invalid_filename(), "bad_name"),
        }
    )


def assign_original_filenames(df: DataFrame) -> DataFrame:
    """Like :func:`assign_filenames`, for a raw copy that uses each image's path as its filename.

    The bytes of valid rows move to ``content``; only invalid rows keep their ``image``.
    """
    path = col("image.path")
    error_reason = when(~names.is_legal_name(path), "bad_name").when(
        has_empty_image(), "no_bytes"
    )
    return df.withColumns(
        {
            "folder": default_folder(),
            "filename": path,
            "fault": error_reason,
            "content": when(error_reason.isNull(), col("image.bytes")),
            "n_bytes": octet_length("image.bytes"),
            "image": when(error_reason.isNotNull(), col("image")),
        }
    )


def resolve_labels(
    df: DataFrame, settings: DataFrame, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Filter rows by the dataset settings, apply :func:`assign_filenames` and resolve label names.

    Adds ``label_name`` and ``objects.category_name``, and records annotation errors in ``fault``.

    Args:
        bounded_by: The datasets that the settings are derived from. Pass this if the settings are
            not materialized, so that they are computed only once.
    """
    active_settings = settings.where(
        col("num_images").isNull() | col("last_row_id").isNotNull()
    )
    datasets = active_settings if bounded_by is None else bounded_by
    named_df = assign_filenames(push_down_join_keys(df, datasets, "dataset_id")).drop(
        "folder"
    )
    joined_df = named_df.join(
        broadcast_if_small(active_settings, datasets), "dataset_id"
    )
    has_names = col("object_names").isNotNull()
    categories = labels.category_names(col("object_names"), col("objects.category"))
    labelled_df = joined_df.where(is_within_limit()).withColumns(
        {
            "label_name": labels.class_name(col("class_names"), col("label")),
            "objects": col("objects").withField(
                "category_name", when(has_names, categories)
            ),
        }
    )
    boxes = col("objects.bbox")
    category_names = col("objects.category_name")
    has_unknown_category = category_names.isNull() | labels.contains_null(
        category_names
    )
    pairs = zip_boxes_with(boxes, category_names, "label")
    has_malformed_box = boxes.isNull() | exists(
        pairs, lambda pair: ~is_whole_box(pair["bbox"])
    )
    error_reason = coalesce(
        "fault",
        when(col("has_classes") & col("label_name").isNull(), "bad_label")
        .when(has_names & has_unknown_category, "bad_category")
        .when(col("has_boxes") & has_malformed_box, "bad_box"),
    )
    added_cols = [
        "folder",
        "kept_name",
        "filename",
        "label_name",
        "has_classes",
        "has_boxes",
    ]
    return labelled_df.select(*df.columns, *added_cols, error_reason.alias("fault"))


def convert_to_jpeg(df: DataFrame, quality: int = DEFAULT_JPEG_QUALITY) -> DataFrame:
    """Add each valid row's image as an RGB ``jpeg``, with ``width``, ``height`` and ``n_bytes``.

    Rows that are already invalid are not decoded. Only invalid rows keep their source ``image``.
    """
    content = when(col("fault").isNull(), col("image.bytes"))
    encoded = prevent_inlining(ImageCodec(df.sparkSession).to_jpeg(content, quality))
    converted_df = (
        df.withColumn("encoded", encoded).select("*", "encoded.*").drop("encoded")
    )
    return converted_df.withColumns(
        {
            "fault": coalesce(
                "fault", conversion_error_reason(col("width"), col("jpeg"))
            ),
            "image": when(col("jpeg").isNull(), col("image")),
            "n_bytes": octet_length("jpeg"),
        }
    )


def with_status(df: DataFrame) -> DataFrame:
    """Replace ``fault`` with ``status``: the error reason, or else ``saved`` or ``overwritten``.

    When valid rows in a dataset share a ``filename``, the last one is saved. It is found with an
    aggregation and joined back on the row key, so heavily duplicated filenames do not cause skew.
    """
    latest_rows = (
        df.where(col("fault").isNull())
        .groupBy("dataset_id", "filename")
        .agg(F.max("row_id").alias("row_id"))
        .select(*ROW_KEY, lit(SAVED).alias("status"))
    )
    status = coalesce("fault", "status", lit(OVERWRITTEN))
    return (
        df.join(latest_rows, ROW_KEY, "left").withColumn("status", status).drop("fault")
    )


def select_saved_rows(
    df: DataFrame, statuses: DataFrame, *columns: str, is_scan: bool = True
) -> DataFrame:
    """Select the key and ``columns`` of rows whose image is saved, without shuffling images.

    Args:
        is_scan: See :func:`pixelferry.sources.picking.lookup_join`.
    """
    df = df.select(*ROW_KEY, *columns)
    unsaved_keys = statuses.where(~is_saved()).select(ROW_KEY)
    if is_broadcastable(unsaved_keys):
        return df.join(broadcast(unsaved_keys), ROW_KEY, "anti")
    return lookup_join(
        df, statuses.where(is_saved()).select(ROW_KEY), ROW_KEY, is_scan=is_scan
    )


def file_path() -> Column:
    """Return a row's image path relative to the output directory."""
    return names.join_path(col("folder"), col("filename"))


def select_jpeg_files(df: DataFrame) -> DataFrame:
    """Select the file ``path`` and ``content`` of each converted row."""
    return df.select(file_path().alias("path"), col("jpeg").alias("content"))


def select_quarantined_rows(df: DataFrame) -> DataFrame:
    """Select invalid rows in their input form, with a ``reason``, to be fixed and reprocessed."""
    invalid_df = df.where(col("fault").isNotNull())
    reason = col("fault").alias("reason")
    return invalid_df.select(
        "row_id", "dataset_id", "split", "image", "label", "objects", reason
    )
