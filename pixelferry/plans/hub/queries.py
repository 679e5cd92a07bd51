"""Queries over the ``hub_images`` and ``hub_datasets`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, when

from pixelferry.jobs import convert, export, issue_feedback, pack, prepare
from pixelferry.jobs.transfer import transfer
from pixelferry.model import FILE_KEY, ROW_KEY, Hub
from pixelferry.operators import (
    annotations,
    bundle_contents,
    categories,
    dataset_settings,
    hub_audit,
    images,
    positions,
    preparation,
)
from pixelferry.operators.frames import union_all
from pixelferry.plans import resolve_output_path
from pixelferry.scale import broadcast_if_small, prevent_auto_broadcast
from pixelferry.schemas import BOX_COLUMNS
from pixelferry.sources.tables import read_hub, read_store, read_table


def prepare_plain_images(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Assign each image a filename and save it as an RGB JPEG in its dataset's folder."""
    output = resolve_output_path(spark, output, "images")
    prepared_df = prepare.prepare_images(_rows(spark, data_dir), output).rows
    is_saved = preparation.is_saved()
    size_columns = [when(is_saved, col(dim)).alias(dim) for dim in ("width", "height")]
    return prepared_df.select(
        "row_id", "dataset_id", "kept_name", "filename", "status", *size_columns
    )


def prepare_classification_datasets(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save the images of classification datasets and map their class IDs to names."""
    output = resolve_output_path(spark, output, "images")
    prepared_df = prepare.prepare_datasets(
        _read_classification_hub(spark, data_dir), output
    ).rows
    return prepared_df.select(
        "row_id", "dataset_id", "split", "kept_name", "filename", "label_name", "status"
    )


def prepare_detection_datasets(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save the images of detection datasets and map zero- or one-based category IDs to names."""
    output = resolve_output_path(spark, output, "images")
    prepared_df = prepare.prepare_datasets(
        _read_detection_hub(spark, data_dir), output
    ).rows
    return prepared_df.select(
        "row_id",
        "dataset_id",
        "kept_name",
        "filename",
        "objects.category_name",
        "status",
    )


def prepare_first_images(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save each dataset's first ``num_images``. An invalid limit yields one ``refused`` row."""
    output = resolve_output_path(spark, output, "images")
    result = prepare.prepare_datasets(read_hub(spark, data_dir), output)
    selected_df = result.rows.select(
        *ROW_KEY, "kept_name", "label_name", "objects.category_name"
    )
    selected_df = positions.with_row_index(
        selected_df, "dataset_id", "row_id", "row_position"
    )
    sentinel_position = lit(-1).cast("long").alias("row_position")
    rejected_df = result.datasets.where("refused").select(
        "dataset_id", sentinel_position, "refused"
    )
    return union_all(rejected_df, selected_df.withColumn("refused", lit(False)))


def export_classification_bundles(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the classification datasets as bundles and read their annotations back."""
    output = resolve_output_path(spark, output, "bundles")
    export_result = export.export_bundles(
        _read_classification_hub(spark, data_dir), output
    )
    labels_df = bundle_contents.read_archive_labels_with_sizes(
        _select_shards(export_result)
    )
    return _join_kept_names(labels_df, export_result).select(
        "dataset_id", "kept_name", "filename", "label", "image_width", "image_height"
    )


def export_detection_bundles(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the detection datasets as bundles and read their bounding boxes back.

    Datasets that request boxes but define no category names are reported and skipped.
    """
    hub = read_hub(spark, data_dir).where(dataset_settings.requests_boxes())
    output = resolve_output_path(spark, output, "bundles")
    options = export.ExportOptions(annotated_only=True)
    export_result = export.export_bundles(
        hub.ignoring("num_images", "label_key"), output, options
    )
    boxes_df = bundle_contents.read_archive_annotations(
        _select_shards(export_result), "object"
    )
    boxes_df = _join_kept_names(boxes_df, export_result)
    return boxes_df.select("dataset_id", "kept_name", "filename", *BOX_COLUMNS, "label")


def export_many_datasets(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export every dataset in full, resuming any interrupted run, and return the manifest."""
    hub = read_hub(spark, data_dir).ignoring("num_images")
    manifest_df = export.export_many(hub, resolve_output_path(spark, output, "bundles"))
    return manifest_df.select(
        "dataset_id",
        "n_rejected",
        "n_files",
        "n_image_annotations",
        "n_object_annotations",
    )


def export_splits_locally(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Copy and archive every dataset without conversion, and checksum each archived file."""
    output = resolve_output_path(spark, output, "copies")
    copy_result = pack.copy_splits(_rows(spark, data_dir), output, is_scan=True)
    archives_df = copy_result.archives.select("folder", "location", "file_bytes")
    checksums_df = bundle_contents.compute_archive_checksums(archives_df)
    is_saved = preparation.is_saved()
    checksums_df = prevent_auto_broadcast(checksums_df.select(*FILE_KEY, "file_md5"))
    saved_df = copy_result.rows.where(is_saved).join(checksums_df, FILE_KEY, "left")
    image_filename = col("filename").alias("image_filename")
    return union_all(saved_df, copy_result.rows.where(~is_saved)).select(
        "row_id", "dataset_id", "split", image_filename, "label", "status", "file_md5"
    )


def hub_to_published_round_trip(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export, load, enrich and publish every dataset, then reconcile files, labels and boxes."""
    hub = read_hub(spark, data_dir).ignoring("num_images")
    return transfer(hub, resolve_output_path(spark, output, "transfer"))


def attach_issues_to_hub_rows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the hub datasets with the issues detected by the store, joined on filename."""
    store = read_store(spark, data_dir)
    uploads_df = read_table(spark, data_dir, "store_datasets")
    output = resolve_output_path(spark, output, "flagged-datasets")
    images_df = _rows(spark, data_dir)
    return issue_feedback.attach_issues(
        images_df, store, uploads_df, output, is_scan=True
    ).rows


def first_n_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's first ``num_images`` rows, or one ``refused`` row for a bad limit."""
    hub = read_hub(spark, data_dir)
    limits_df = dataset_settings.check_limits(hub)
    limits_df = limits_df.select("dataset_id", "num_images", "last_row_id", "refused")
    # Safe to collect to the driver: one narrow row per dataset listed by the caller.
    limits_df = spark.createDataFrame(limits_df.toArrow(), limits_df.schema)
    selected_df = hub.rows.join(broadcast_if_small(limits_df), "dataset_id")
    selected_df = selected_df.where(dataset_settings.is_within_limit())
    rejected_df = limits_df.where("refused").select("dataset_id", "refused")
    return union_all(
        selected_df.select(*ROW_KEY, "split", "image.path", "refused"), rejected_df
    )


def assign_image_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's output filename, either the original or a generated one."""
    return preparation.assign_filenames(_rows(spark, data_dir)).select(
        *ROW_KEY, "kept_name", "filename"
    )


def decode_class_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class ID and class name, if any, for each row of the classification datasets."""
    labelled_df = _get_labelled_rows(_read_classification_hub(spark, data_dir))
    return labelled_df.select(*ROW_KEY, "label", "label_name")


def decode_object_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category IDs and names for each row of the detection datasets."""
    labelled_df = _get_labelled_rows(_read_detection_hub(spark, data_dir))
    return labelled_df.select(*ROW_KEY, "objects.category", "objects.category_name")


def image_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image annotations of each classification dataset, before image validation.

    No images are read. An export writes these rows, except those whose image is quarantined.
    """
    valid_df = _get_valid_rows(_read_classification_hub(spark, data_dir))
    return annotations.image_annotations(valid_df, *ROW_KEY)


def object_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per bounding box for each detection dataset, before image validation.

    No images are read. An export writes these rows, except those whose image is quarantined.
    """
    hub = _read_detection_hub(spark, data_dir).where(dataset_settings.requests_boxes())
    return annotations.object_annotations(_get_valid_rows(hub), *ROW_KEY)


def plan_output_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned folder, file path, archive and upload name for each image."""
    return hub_audit.planned_paths(read_hub(spark, data_dir))


def validate_hub_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find errors that would reject a row or drop its boxes, without decoding images."""
    return hub_audit.find_row_errors(read_hub(spark, data_dir))


def filename_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate filenames within a dataset that would cause images to be overwritten."""
    return hub_audit.filename_collisions(_rows(spark, data_dir))


def suffix_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare file extensions with the actual image formats for each dataset."""
    return hub_audit.suffix_formats(_rows(spark, data_dir))


def category_index_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each dataset's category IDs are zero-based, one-based or ambiguous."""
    hub = read_hub(spark, data_dir)
    index_bases_df = categories.with_index_base(
        hub.datasets, categories.category_counts(hub.rows)
    )
    one_indexed = (col("index_base") == "one").alias("one_indexed")
    return index_bases_df.select(
        "dataset_id",
        "n_ids",
        "n_distinct",
        "min_id",
        "max_id",
        "index_base",
        one_indexed,
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images per class and split, including classes with no images."""
    return categories.class_distribution(read_hub(spark, data_dir))


def object_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, box count, image count and typical box size of each object category."""
    return categories.category_profile(read_hub(spark, data_dir))


def rows_at_position(
    spark: SparkSession, data_dir: str, *, requested: Sequence[int] = (0, 11, 1000, -1)
) -> DataFrame:
    """Return each dataset's rows at the given positions; negative values count from the end."""
    n_boxes = array_size("objects.bbox").alias("n_boxes")
    images_df = _rows(spark, data_dir).select(
        *ROW_KEY, "split", "image.path", "label", n_boxes
    )
    matched_df = positions.get_rows_at_positions(
        images_df, "dataset_id", "row_id", requested
    )
    return matched_df.select(
        "dataset_id", "requested", "row_id", "split", "path", "label", "n_boxes"
    )


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual format, colour mode and dimensions of each image."""
    return images.describe_images(_rows(spark, data_dir))


def convert_images_rgb(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write every image as lossless RGB and return the pixel checksums."""
    result = convert.write_rgb_table(
        _rows(spark, data_dir), resolve_output_path(spark, output, "rgb")
    )
    return result.images.select("row_id", "width", "height", "converted", "pixel_md5")


def transcode_images_jpeg(
    spark: SparkSession,
    data_dir: str,
    *,
    quality: int = images.HIGH_JPEG_QUALITY,
    output: str | None = None,
) -> DataFrame:
    """Re-encode every image as an RGB JPEG and return its size and channel means."""
    output = resolve_output_path(spark, output, "jpeg")
    result = convert.write_jpeg_table(_rows(spark, data_dir), output, quality)
    return result.images.drop("dataset_id")


def boxes_outside_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boxes that are malformed, empty or outside the bounds of the decoded image."""
    return images.find_invalid_boxes(_rows(spark, data_dir))


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hub_images")


def _read_classification_hub(spark: SparkSession, data_dir: str) -> Hub:
    hub = read_hub(spark, data_dir).where(dataset_settings.requests_classes())
    return hub.ignoring("num_images", "bbox_key", "bbox_label_names")


def _read_detection_hub(spark: SparkSession, data_dir: str) -> Hub:
    hub = read_hub(spark, data_dir).where(dataset_settings.has_category_names())
    return hub.ignoring("num_images", "label_key")


def _get_labelled_rows(hub: Hub) -> DataFrame:
    return preparation.resolve_labels(
        hub.rows, dataset_settings.resolve_settings(hub), hub.datasets
    )


def _get_valid_rows(hub: Hub) -> DataFrame:
    return _get_labelled_rows(hub).where(col("fault").isNull())


def _select_shards(export_result: prepare.PrepareResult) -> DataFrame:
    return export_result.archives.select(
        "dataset_id", "shard", "location", "file_bytes"
    )


def _join_kept_names(
    annotations_df: DataFrame, export_result: prepare.PrepareResult
) -> DataFrame:
    saved_df = export_result.rows.where(preparation.is_saved())
    filenames_df = saved_df.select("dataset_id", "filename", "kept_name")
    return annotations_df.join(filenames_df, ["filename", "dataset_id"], "left")
