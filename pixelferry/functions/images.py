"""Functions over encoded images, backed by the JDK's JPEG, PNG, GIF, BMP and TIFF codecs.

They run in the executor JVMs, so pixel data is never serialized to Python. Each returns a struct,
or null if the bytes cannot be decoded. RGB conversion replicates the grey channel, expands palettes
and drops alpha; it applies no gamma correction, colour profile or rotation.

An image is never reported as unreadable because of its size. A valid image that does not fit in
memory fails the task.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    explode,
    lit,
    substring,
    when,
)

from pixelferry.functions.codec_jar import locate_jar
from pixelferry.schemas import (
    BINARY,
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    STRING,
    extend_struct,
    make_struct,
)

DEFAULT_JPEG_QUALITY = 75

# Conversion error reasons: decoding failed, or a dimension exceeds JPEG's 65,500-pixel limit.
BAD_IMAGE = "bad_image"
TOO_LARGE_FOR_JPEG = "too_large_for_jpeg"

# Magic bytes of each supported file format, in hex.
FORMAT_SIGNATURES = {
    "FFD8FF": "jpeg",
    "89504E47": "png",
    "47494638": "gif",
    "424D": "bmp",
    "49492A00": "tiff",
    "4D4D002A": "tiff",
}

_JPEG_RESULT_TYPE = make_struct(width=INT, height=INT, jpeg=BINARY)
_RESULT_TYPES = {
    "Describe": make_struct(
        image_format=STRING, color_mode=STRING, width=INT, height=INT
    ),
    "Measure": make_struct(width=INT, height=INT),
    "ToRgb": make_struct(
        width=INT, height=INT, converted=BOOLEAN, pixel_md5=STRING, png=BINARY
    ),
    "ToJpeg": _JPEG_RESULT_TYPE,
    "ToCheckedJpeg": extend_struct(
        _JPEG_RESULT_TYPE, mean_red=DOUBLE, mean_green=DOUBLE, mean_blue=DOUBLE
    ),
    "PaintBoxes": make_struct(
        image_width=INT, image_height=INT, outline_pixels=LONG, overlay=BINARY
    ),
}
# Set once the UDFs are registered. A streaming query's session inherits both this flag and the UDFs
# from its parent session.
_LOADED_CONFIG_KEY = "spark.pixelferry.codecLoaded"


def register_codec(spark: SparkSession) -> None:
    """Register the image UDFs with the session, unless they are already registered."""
    if not spark.conf.get(_LOADED_CONFIG_KEY, None):
        spark.sql(f'ADD JAR "{locate_jar(spark)}"')
        for name, return_type in _RESULT_TYPES.items():
            java_class = f"pixelferry.codec.ImageFunctions${name}"
            spark.udf.registerJavaFunction(
                f"pixelferry_{name}", java_class, return_type
            )
        spark.conf.set(_LOADED_CONFIG_KEY, "true")


class ImageCodec:
    """Wrapper around a session's image UDFs, which are registered on first instantiation."""

    def __init__(self, spark: SparkSession) -> None:
        register_codec(spark)

    def describe(self, content: Column) -> Column:
        """Read the whole image; return ``image_format``, ``color_mode``, ``width``, ``height``."""
        return call_function("pixelferry_Describe", content)

    def measure(self, content: Column) -> Column:
        """Read ``width`` and ``height`` from the header only. Use on files known to be valid."""
        return call_function("pixelferry_Measure", content)

    def to_rgb(self, content: Column) -> Column:
        """Convert to RGB; return ``width``, ``height``, ``converted``, ``pixel_md5`` and ``png``.

        ``pixel_md5`` is null for JPEG, CMYK and high-bit-depth sources, whose pixel values vary
        between decoders.
        """
        return call_function("pixelferry_ToRgb", content)

    def to_jpeg(self, content: Column, quality: int = DEFAULT_JPEG_QUALITY) -> Column:
        """Encode as three-channel JPEG; return ``width``, ``height`` and ``jpeg``.

        ``jpeg`` is null if a dimension exceeds the JPEG size limit.
        """
        return call_function("pixelferry_ToJpeg", content, _quality_literal(quality))

    def to_checked_jpeg(
        self, content: Column, quality: int = DEFAULT_JPEG_QUALITY
    ) -> Column:
        """Like :meth:`to_jpeg`, adding the output's ``mean_red``, ``mean_green`` and ``mean_blue``.

        Falls back to maximum quality if a channel mean differs from the source by more than 3 on
        the 0-255 scale.
        """
        return call_function(
            "pixelferry_ToCheckedJpeg", content, _quality_literal(quality)
        )

    def paint_boxes(self, content: Column, boxes: Column) -> Column:
        """Draw bounding boxes on the image.

        Returns ``image_width``, ``image_height``, ``outline_pixels`` and the ``overlay`` as PNG.
        ``boxes`` is an array of :func:`pixelferry.functions.boxes.box_corners` without nulls.
        """
        return call_function("pixelferry_PaintBoxes", content, boxes)


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression so the optimizer cannot inline and recompute it in filters."""
    return explode(array(value))


def conversion_error_reason(width: Column, encoded: Column) -> Column:
    """Derive a conversion's error reason from its ``width`` and output bytes. Null on success."""
    return when(width.isNull(), BAD_IMAGE).when(encoded.isNull(), TOO_LARGE_FOR_JPEG)


def content_format(content: Column) -> Column:
    """Detect the format from the magic bytes without decoding. Returns ``unknown`` if no match."""
    magic_hex = F.hex(substring(content, 1, 4))
    matches = [
        when(magic_hex.startswith(signature), name)
        for signature, name in FORMAT_SIGNATURES.items()
    ]
    return coalesce(*matches, lit("unknown"))


def _quality_literal(quality: int) -> Column:
    if not 1 <= quality <= 100:
        raise ValueError(f"JPEG quality must be 1 to 100, not {quality}")
    return lit(quality)
