"""Queries over the ``saved_files``, ``saved_boxes`` and ``bundle_archives`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from pixelferry.jobs import load, overlays, pack
from pixelferry.operators import annotations, archive_audit, bundle_contents, sampling
from pixelferry.plans import resolve_output_path
from pixelferry.scale import prevent_auto_broadcast
from pixelferry.schemas import ANNOTATION_FILES
from pixelferry.sinks.tar_shards import ShardSize
from pixelferry.sources.tables import read_table


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each bundle, its images and its annotation files are readable and consistent."""
    return archive_audit.audit_archives(_read_archives(spark, data_dir))


def load_archives_to_store(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the bundles into image and label tables, and list each file's latest upload."""
    output = resolve_output_path(spark, output, "store")
    load.load_archives(read_table(spark, data_dir, "bundle_archives"), output)
    return load.summarize_loaded_files(load.read_loaded_store(spark, output))


def review_archived_boxes(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 5,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Spot-check each bundle by rendering a random sample of its boxes."""
    output = resolve_output_path(spark, output, "spot-check")
    sampled_df = overlays.spot_check_archives(
        _read_archives(spark, data_dir), output, size, seed
    ).rows
    box_cols = [f"box.{name}" for name in ("label", "x1", "y1", "x2", "y2")]
    return sampled_df.select(
        "archive_path", "draw", "n_boxes", "row_index", "filename", *box_cols, "painted"
    )


def pack_folder_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    max_files: int = 500,
    output: str | None = None,
) -> DataFrame:
    """Pack the saved folders into independently uploadable shards, and read them back."""
    output = resolve_output_path(spark, output, "shards")
    files = _read_saved_files(spark, data_dir)
    boxes = _read_saved_boxes(spark, data_dir)
    pack_result = pack.pack_folders(files, boxes, output, ShardSize(max_files))
    shards = pack_result.archives.select("folder", "shard", "location", "file_bytes")
    box_counts = (
        bundle_contents.read_archive_annotations(shards, "object")
        .groupBy("filename", "shard")
        .agg(count("*").alias("n_boxes"))
    )
    return (
        bundle_contents.compute_archive_checksums(shards)
        .where(col("filename") != ANNOTATION_FILES["object"])
        .join(prevent_auto_broadcast(box_counts), ["filename", "shard"], "left")
        .select("folder", "filename", "shard", "n_bytes", "file_md5", "n_boxes")
        .fillna({"n_boxes": 0})
    )


def sample_annotations(
    spark: SparkSession, data_dir: str, *, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a random sample of exactly ``size`` box rows, deterministic for a given seed."""
    return sampling.sample_rows(_read_saved_boxes(spark, data_dir), size, seed)


def attach_boxes_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group box rows by image, adding corners, caption anchors and the image file."""
    return annotations.attach_boxes_to_files(
        _read_saved_boxes(spark, data_dir), _read_saved_files(spark, data_dir)
    )


def render_box_overlays(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Render each saved image with its bounding boxes and labels overlaid."""
    output = resolve_output_path(spark, output, "overlays")
    files = _read_saved_files(spark, data_dir)
    boxes = _read_saved_boxes(spark, data_dir)
    render_result = overlays.render_overlays(files, boxes, output, is_scan=True)
    return render_result.rows.select(
        "folder",
        "filename",
        "n_boxes",
        "image_width",
        "image_height",
        "outline_pixels",
        "overlay",
    )


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bundle_archives").select(
        "archive_path", "content"
    )


def _read_saved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_files")


def _read_saved_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_boxes")
