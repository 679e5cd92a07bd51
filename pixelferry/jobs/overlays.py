"""Render bounding box overlays for entire folders or for a sample of boxes from each bundle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    lit,
    sort_array,
    when,
)

from pixelferry.functions import names
from pixelferry.functions.boxes import box_corners, is_drawable, is_finite
from pixelferry.model import FILE_KEY
from pixelferry.operators.annotations import missing_files
from pixelferry.operators.frames import union_all
from pixelferry.operators.images import draw_overlays
from pixelferry.operators.sampling import sample_per_group
from pixelferry.scale import (
    broadcast_if_small,
    prevent_auto_broadcast,
    repartition_if_small,
)
from pixelferry.session import run_concurrently, scratch_folder, limit_arrow_batch_size
from pixelferry.sinks.files import write_files, writing_files
from pixelferry.sinks.tables import save_table
from pixelferry.sinks.versions import VersionedOutput
from pixelferry.sources import archives as tars
from pixelferry.sources.picking import broadcast_or_lookup_join

PICTURES_FOLDER = "pictures"


@dataclass(frozen=True)
class OverlayResult:
    """Output ``folder`` (with images under ``pictures``), result ``rows`` and any ``problems``."""

    folder: str
    rows: DataFrame
    problems: DataFrame


def render_overlays(
    files: DataFrame, boxes: DataFrame, output: str, *, is_scan: bool = False
) -> OverlayResult:
    """Render every drawable box on its image and save each overlay as a PNG.

    In the result, ``rows`` holds the overlays and ``problems`` holds the skipped boxes with a
    ``reason``. Boxes are joined to the files by broadcast or lookup to avoid shuffling images.

    Args:
        is_scan: Whether ``files`` is a direct Parquet scan with unmodified columns. If so, a large
            box table can be joined to it without an intermediate copy.
    """
    spark = files.sparkSession
    # Duplicate boxes render identically, so deduplicate the list but include them in the count.
    distinct_boxes = sort_array(collect_set(box_corners())).alias("boxes")
    grouped = boxes.where(is_drawable()).groupBy(FILE_KEY)
    boxes_by_file = grouped.agg(count("*").alias("n_boxes"), distinct_boxes)
    files = files.select(*FILE_KEY, "content")
    files_with_boxes = repartition_if_small(
        broadcast_or_lookup_join(files, boxes_by_file, FILE_KEY, is_scan=is_scan),
        like=files,
    )
    path = _overlay_path(names.safe_path(col("folder")))
    is_rendered = col("image_width").isNotNull()
    with VersionedOutput(spark, output).write() as folder:
        results = save_table(
            draw_overlays(files_with_boxes).withColumn("path", path),
            f"{folder}/overlays",
        )
        overlays = results.where(is_rendered)
        failed_files = union_all(
            missing_files(boxes, files).withColumn("reason", lit("file_missing")),
            results.where(~is_rendered).select(
                *FILE_KEY, lit("file_unreadable").alias("reason")
            ),
        )
        problems, _ = run_concurrently(
            spark,
            lambda: _write_skipped_boxes(boxes, failed_files, folder),
            lambda: write_files(
                overlays.withColumnRenamed("overlay", "content"), folder
            ),
        )
        return OverlayResult(folder, overlays, problems)


def spot_check_archives(
    archives: DataFrame, output: str, size: int = 5, seed: int = 0
) -> OverlayResult:
    """Randomly sample ``size`` boxes from each archive and render them on their images.

    In the result, ``rows`` holds the sampled boxes with a ``painted`` flag and ``problems`` holds
    corrupt archives and unreadable annotation files. Archives are read twice, first for the box
    tables and then for the sampled images, which is cheaper than materializing every image.
    """
    spark = archives.sparkSession
    with (
        VersionedOutput(spark, output).write() as folder,
        scratch_folder(spark, "spot-check") as scratch,
        limit_arrow_batch_size(spark),
    ):
        is_relevant = (col("kind") == "object") | tars.is_broken_archive()
        entries = save_table(
            tars.read_archive_entries(archives).where(is_relevant), f"{scratch}/entries"
        )
        samples, problems = run_concurrently(
            spark,
            lambda: save_table(_sample_boxes(entries, size, seed), f"{folder}/draws"),
            lambda: save_table(tars.select_entry_errors(entries), f"{folder}/problems"),
        )
        overlays = save_table(
            _render_sampled_boxes(archives, samples, folder), f"{folder}/painted"
        )
    rows = samples.join(overlays, ["archive_path", "filename"], "left")
    is_rendered = col("is_finite") & col("path").isNotNull()
    return OverlayResult(
        folder, rows.withColumn("painted", is_rendered).drop("is_finite"), problems
    )


def _write_skipped_boxes(
    boxes: DataFrame, failed_files: DataFrame, folder: str
) -> DataFrame:
    """Write the boxes that are not drawable or whose file failed to render, with a ``reason``."""
    failed_files = broadcast_if_small(
        save_table(failed_files, f"{folder}/unpainted_files")
    )
    reason = when(is_drawable(), col("reason")).otherwise("not_drawable")
    skipped = boxes.join(failed_files, FILE_KEY, "left").withColumn("reason", reason)
    return save_table(skipped.dropna(subset="reason"), f"{folder}/problems")


def _sample_boxes(entries: DataFrame, size: int, seed: int) -> DataFrame:
    boxes = entries.where(tars.is_annotation()).select(
        "archive_path", "row_index", "filename", box_corners().alias("box")
    )
    box_counts = boxes.groupBy("archive_path").agg(count("*").alias("n_boxes"))
    corners = (col("box")[name] for name in ("x1", "y1", "x2", "y2"))
    samples = sample_per_group(boxes, ["archive_path"], "row_index", size, seed)
    return samples.join(box_counts, "archive_path").withColumn(
        "is_finite", is_finite(*corners)
    )


def _render_sampled_boxes(
    archives: DataFrame, samples: DataFrame, folder: str
) -> DataFrame:
    join_keys = ["archive_path", "filename"]
    boxes = sort_array(collect_list("box")).alias("boxes")
    boxes_by_image = samples.where("is_finite").groupBy(join_keys).agg(boxes)
    members = tars.read_archive_members(archives).where("is_last")
    members = members.select(
        "archive_path", col("member_name").alias("filename"), "content"
    )
    sampled_images = prevent_auto_broadcast(members).join(
        broadcast_if_small(boxes_by_image, bounded_by=samples), join_keys
    )
    overlays = (
        draw_overlays(sampled_images)
        .where(col("overlay").isNotNull())
        .select(
            *join_keys,
            _overlay_path(names.sanitize_name(col("archive_path"))).alias("path"),
            col("overlay").alias("content"),
        )
    )
    return writing_files(overlays, folder)


def _overlay_path(subfolder: Column) -> Column:
    """Build the overlay path from the source file name plus ``.png``, sanitizing invalid names."""
    suffix = lit(".png")
    raw_name = concat("filename", suffix)
    sanitized_name = concat(names.sanitize_name(col("filename")), suffix)
    name = when(names.is_legal_name(raw_name), raw_name).otherwise(sanitized_name)
    return concat_ws("/", lit(PICTURES_FOLDER), subfolder, name)
