"""Inspect the contents of written bundles by reading their tar archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from pixelferry.functions.images import ImageCodec
from pixelferry.schemas import ANNOTATION_COLUMNS
from pixelferry.sources import archives as tars


def read_archive_annotations(archives: DataFrame, kind: str) -> DataFrame:
    """Read each archive's annotations of the given kind, passing through its other columns."""
    annotation_rows = tars.read_archive_entries(archives, [kind]).where(
        tars.is_annotation()
    )
    return annotation_rows.select(
        *_passthrough_columns(archives), *ANNOTATION_COLUMNS[kind]
    )


def compute_archive_checksums(archives: DataFrame) -> DataFrame:
    """Return ``filename``, ``n_bytes`` and ``file_md5`` for every file in each archive."""
    members = tars.read_archive_members(
        archives, max_content_bytes=tars.STREAMING_THRESHOLD_BYTES
    ).where("is_last")
    filename = col("member_name").alias("filename")
    checksum = tars.member_md5().alias("file_md5")
    return members.select(
        *_passthrough_columns(archives), filename, "n_bytes", checksum
    )


def read_archive_labels_with_sizes(archives: DataFrame) -> DataFrame:
    """Read image annotations with their ``image_width`` and ``image_height`` in a single pass."""
    dimensions = ImageCodec(archives.sparkSession).measure(col("content"))
    members = tars.read_archive_members(archives).select(
        *_passthrough_columns(archives),
        "member_name",
        "content",
        nullif(tars.annotation_kind(), lit("object")).alias("kind"),
        when(tars.is_bundled_image(), dimensions).alias("picture"),
    )
    filename = when(tars.is_annotation(), col("filename")).otherwise(col("member_name"))
    file_window = Window.partitionBy(filename, *_passthrough_columns(archives))
    entries = tars.with_annotation_rows(members)
    with_dimensions = entries.withColumn("picture", F.max("picture").over(file_window))
    return with_dimensions.where(tars.is_annotation()).select(
        *_passthrough_columns(archives),
        *ANNOTATION_COLUMNS["image"],
        col("picture.width").alias("image_width"),
        col("picture.height").alias("image_height"),
    )


def _passthrough_columns(archives: DataFrame) -> list[str]:
    return archives.drop("content", "location", "file_bytes").columns
