"""Decode, convert and draw on DataFrames of images, decoding each image once per step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, md5, octet_length, posexplode

from pixelferry.functions.boxes import box_error_reason, visible_share
from pixelferry.functions.images import ImageCodec, prevent_inlining
from pixelferry.functions.labels import is_non_empty_array
from pixelferry.functions.names import has_image_suffix
from pixelferry.scale import repartition_if_small

# Chroma subsampling is disabled at this quality, which preserves colour even in tiny images.
HIGH_JPEG_QUALITY = 90


def describe_images(df: DataFrame) -> DataFrame:
    """Return the detected format, colour mode and size of each hub image, if ``readable``."""
    content = col("image.bytes")
    metadata_df = repartition_if_small(df).select(
        "row_id",
        "dataset_id",
        octet_length(content).cast("long").alias("n_bytes"),
        prevent_inlining(ImageCodec(df.sparkSession).describe(content)).alias(
            "picture"
        ),
    )
    readable = col("picture").isNotNull().alias("readable")
    return metadata_df.select("row_id", "dataset_id", "n_bytes", readable, "picture.*")


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's size, checksum and, if decodable regardless of suffix, dimensions."""
    content = col("content")
    metadata_df = files.select(
        "folder",
        "filename",
        octet_length(content).cast("long").alias("n_bytes"),
        md5(content).alias("file_md5"),
        has_image_suffix(col("filename")).alias("has_image_suffix"),
        prevent_inlining(ImageCodec(files.sparkSession).describe(content)).alias(
            "picture"
        ),
    )
    return metadata_df.select("*", "picture.width", "picture.height").drop("picture")


def convert_to_rgb(df: DataFrame) -> DataFrame:
    """Convert each hub image to a lossless RGB ``png``. Unreadable images have a null size."""
    rgb = ImageCodec(df.sparkSession).to_rgb(col("image.bytes"))
    converted_df = repartition_if_small(df).select(
        "row_id", "dataset_id", prevent_inlining(rgb).alias("rgb")
    )
    return converted_df.select("row_id", "dataset_id", "rgb.*")


def transcode_to_jpeg(df: DataFrame, quality: int = HIGH_JPEG_QUALITY) -> DataFrame:
    """Transcode each hub image to an RGB ``jpeg`` and compute that JPEG's channel means."""
    jpeg = ImageCodec(df.sparkSession).to_checked_jpeg(col("image.bytes"), quality)
    encoded_df = repartition_if_small(df).select(
        "row_id", "dataset_id", prevent_inlining(jpeg).alias("encoded")
    )
    return encoded_df.select("row_id", "dataset_id", "encoded.*")


def find_invalid_boxes(df: DataFrame) -> DataFrame:
    """Find boxes that are malformed, empty or extend beyond the bounds of the decoded image."""
    image_metadata = ImageCodec(df.sparkSession).describe(col("image.bytes"))
    box = col("box")
    width = col("picture.width")
    height = col("picture.height")
    return (
        repartition_if_small(df.where(is_non_empty_array(col("objects.bbox"))))
        .select(
            "row_id",
            "dataset_id",
            "objects.bbox",
            prevent_inlining(image_metadata).alias("picture"),
        )
        .where(col("picture").isNotNull())
        .select("*", posexplode("bbox").alias("box_index", "box"))
        .select(
            "row_id",
            "box_index",
            "dataset_id",
            width.alias("image_width"),
            height.alias("image_height"),
            box_error_reason(box, width, height).alias("fault"),
            visible_share(box, width, height).alias("visible_share"),
        )
        .where(col("fault").isNotNull())
    )


def draw_overlays(files: DataFrame) -> DataFrame:
    """Replace ``content`` and ``boxes`` with the rendered ``overlay`` (null if unreadable)."""
    overlay = ImageCodec(files.sparkSession).paint_boxes(col("content"), col("boxes"))
    rendered_df = files.withColumn("painting", prevent_inlining(overlay))
    return rendered_df.select("*", "painting.*").drop("content", "boxes", "painting")
