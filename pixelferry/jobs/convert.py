"""Converts a table of images in mixed formats and colour modes to a single RGB format."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pixelferry.functions.images import conversion_error_reason
from pixelferry.operators import images
from pixelferry.sinks.tables import save_and_count
from pixelferry.sinks.versions import VersionedOutput

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConversionResult:
    """A run's output ``folder``, its converted ``images``, and the ids of the ``unreadable`` rows.

    Both DataFrames read from the ``images`` table in that folder, where ``reason`` is set only for
    rows that failed to convert.
    """

    folder: str
    images: DataFrame
    unreadable: DataFrame


def write_rgb_table(rows: DataFrame, output: str) -> ConversionResult:
    """Write the image of every hub row as lossless RGB PNG."""
    return _write_converted_images(images.convert_to_rgb(rows), "png", output)


def write_jpeg_table(
    rows: DataFrame, output: str, quality: int = images.HIGH_JPEG_QUALITY
) -> ConversionResult:
    """Write the image of every hub row as RGB JPEG."""
    return _write_converted_images(
        images.transcode_to_jpeg(rows, quality), "jpeg", output
    )


def _write_converted_images(
    converted: DataFrame, image_col: str, output: str
) -> ConversionResult:
    has_error = col("reason").isNotNull()
    with_reason = converted.withColumn(
        "reason", conversion_error_reason(col("width"), col(image_col))
    )
    with VersionedOutput(converted.sparkSession, output).write() as folder:
        table, n_failed = save_and_count(with_reason, f"{folder}/images", has_error)
    if n_failed:
        logger.warning(
            "%d rows could not be converted; see %s/images", n_failed, folder
        )
    unreadable = table.where(has_error).select("row_id", "dataset_id", "reason")
    return ConversionResult(folder, table.where(~has_error).drop("reason"), unreadable)
