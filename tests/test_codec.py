"""Tests for the image codec, using files built byte by byte. Corrupt files are synthetic."""

from __future__ import annotations

import hashlib
import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, lit

from pixelferry.functions.boxes import box_corners
from pixelferry.functions.images import ImageCodec
from tests import pictures
from tests.awkward_tables import PALETTE, VALID_IMAGES
from tests.pictures import bmp, gif, jpeg, random_pixels, png, tiff

RED, WHITE = [255, 0, 0], [255, 255, 255]
RGBA = random_pixels(5, 3, 4)
RGB, GREY = RGBA[..., :3], RGBA[..., :1]
GREY_AS_RGB = GREY.repeat(3, axis=2)
PALETTE_INDEXES = GREY // 2
PALETTE_RGB = PALETTE[0][PALETTE_INDEXES[..., 0]]
CMYK_ZERO_BLACK = np.dstack([255 - RGB, 0 * GREY])
GREY_16BIT = (GREY * np.uint16(257)).astype(">u2")

LOSSLESS_CASES = {
    "png rgb": (png(RGB), "rgb", RGB),
    "png rgb with gamma": (png(RGB, gAMA=struct.pack(">I", 100_000)), "rgb", RGB),
    "png rgb with a transparent colour": (png(RGB, tRNS=bytes(6)), "rgb", RGB),
    "png rgba": (png(RGBA, 6), "rgba", RGB),
    "png grey": (png(GREY, 0), "grey", GREY_AS_RGB),
    "png grey with alpha": (png(RGBA[..., :2], 4), "grey_alpha", GREY_AS_RGB),
    "png palette": (
        png(PALETTE_INDEXES, 3, PLTE=PALETTE.tobytes(), tRNS=bytes(90)),
        "palette",
        PALETTE_RGB,
    ),
    "png one bit": (
        png(np.packbits(GREY > 99, 1), 0, 1, width=5),
        "other",
        255 * (GREY_AS_RGB > 99),
    ),
    "png sixteen bits": (png(GREY_16BIT, 0, 16), "other", GREY_AS_RGB),
    "gif": (gif(PALETTE_INDEXES, PALETTE), "palette", PALETTE_RGB),
    "bmp rgb": (bmp(RGB), "rgb", RGB),
    "bmp grey palette": (
        bmp(GREY, [(level,) * 3 for level in range(256)]),
        "palette",
        GREY_AS_RGB,
    ),
    "tiff rgb": (tiff(RGB, 2), "rgb", RGB),
    "tiff grey": (tiff(GREY, 1), "grey", GREY_AS_RGB),
    "tiff white is zero": (tiff(255 - GREY, 0), "grey", GREY_AS_RGB),
    "tiff cmyk": (tiff(CMYK_ZERO_BLACK, 5), "other", RGB),
}


def channel_means(content):
    return pictures.rgb(content).mean(axis=(0, 1)).tolist()


def make_adobe_transform_marker(transform_code):
    return [(0xEE, b"Adobe\0d" + bytes(4) + bytes([transform_code]))]


@pytest.fixture
def call(spark):
    def call_codec(method_name, content, *args):
        column = getattr(ImageCodec(spark), method_name)(lit(content), *args)
        return spark.range(1).select(column).first()[0]

    return call_codec


@pytest.fixture
def paint(spark):
    def render_boxes(pixels, *boxes):
        schema = "col_x double, row_y double, width double, height double, label string"
        corners = collect_list(box_corners()).alias("all")
        corners_df = spark.createDataFrame(boxes, schema).agg(corners)
        overlay_col = ImageCodec(spark).paint_boxes(lit(png(pixels)), col("all"))
        result = corners_df.select(overlay_col).first()[0]
        return result.outline_pixels, pictures.rgb(result.overlay)

    return render_boxes


@pytest.mark.parametrize("case", LOSSLESS_CASES)
def test_lossless_files_convert_exactly(call, case):
    file, mode, expected = LOSSLESS_CASES[case]
    assert call("describe", file) == (case.split()[0], mode, 5, 3)
    assert call("measure", file) == (5, 3)
    result = call("to_rgb", file)
    assert result.converted == (mode != "rgb")
    assert np.array_equal(pictures.rgb(result.png), expected)
    digest = hashlib.md5(expected.astype(np.uint8).tobytes()).hexdigest()
    assert result.pixel_md5 == (
        None if case in ("png sixteen bits", "tiff cmyk") else digest
    )


@pytest.mark.parametrize(
    ("file", "mode", "colour"),
    [
        (jpeg(20, 9, (10,)), "grey", (10, 10, 10)),
        (jpeg(20, 9, (76, 85, 255)), "rgb", (255, 0, 0)),
        (
            jpeg(20, 9, (250, 100, 0, 255), make_adobe_transform_marker(0)),
            "other",
            (250, 100, 0),
        ),
        (
            jpeg(20, 9, (76, 85, 255, 128), make_adobe_transform_marker(2)),
            "other",
            (0, 128, 128),
        ),
    ],
    ids=["grey", "ycc", "cmyk", "ycck"],
)
def test_jpeg_to_rgb_conversion_preserves_colour(call, file, mode, colour):
    assert call("describe", file) == ("jpeg", mode, 20, 9)
    encoded = call("to_jpeg", file)
    assert pictures.facts(encoded.jpeg) == ("jpeg", "rgb", 20, 9)
    assert channel_means(call("to_rgb", encoded.jpeg).png) == pytest.approx(
        colour, abs=3
    )


def test_embedded_icc_profile_is_ignored(spark, call):
    awt_color = spark._jvm.java.awt.color
    linear_profile = awt_color.ICC_Profile.getInstance(
        awt_color.ColorSpace.CS_LINEAR_RGB
    ).getData()
    file = jpeg(
        8, 8, (60, 128, 128), [(0xE2, b"ICC_PROFILE\0\1\1" + bytes(linear_profile))]
    )
    assert call("describe", file) == ("jpeg", "rgb", 8, 8)
    assert channel_means(call("to_rgb", file).png) == [60, 60, 60]


def test_checked_jpeg_preserves_channel_means_of_tiny_saturated_images(spark):
    rows = [
        (png(255 * random_pixels(1 + seed % 5, 1 + seed % 3, 3, seed, 2)),)
        for seed in range(300)
    ]
    codec = ImageCodec(spark)
    source_col = col("source")
    encoded_col = codec.to_checked_jpeg(source_col)
    files_df = spark.createDataFrame(rows, "source binary")
    results_df = files_df.select(
        source_col, encoded_col, codec.to_rgb(encoded_col.jpeg)
    )
    for file, result, decoded in results_df.collect():
        assert result[3:] == pytest.approx(channel_means(decoded.png))
        assert result[3:] == pytest.approx(channel_means(file), abs=3.001)


def test_truncated_files_are_unreadable_and_corrupt_files_do_not_fail_tasks(spark):
    rng = random.Random(3)
    truncated = [
        file[: len(file) * tenths // 10]
        for file in VALID_IMAGES
        for tenths in (0, 1, 5, 7)
    ]
    truncated.append(jpeg(400, 400)[:-900])
    corrupted = [bytearray(file) for file in VALID_IMAGES for _ in range(40)]
    for file in corrupted:
        file[rng.randrange(min(len(file), 120))] = rng.randrange(256)
    rows = [(True, file) for file in truncated] + [(False, file) for file in corrupted]
    files_df = spark.createDataFrame(rows, "cut boolean, content binary")
    is_readable = ImageCodec(spark).to_jpeg(col("content")).isNotNull()
    assert (True, True) not in files_df.select("cut", is_readable).collect()


def with_fake_dimensions(content, width, height):
    """Overwrite the dimensions in a PNG's IHDR chunk, leaving the pixel data unchanged."""
    header = b"IHDR" + struct.pack(">II", width, height) + content[24:29]
    return content[:12] + header + struct.pack(">I", zlib.crc32(header)) + content[33:]


def test_very_large_image_is_readable_and_converted(call):
    file = png(np.broadcast_to(np.uint8(90), (13_500, 13_500, 1)), colour_type=0)
    assert call("describe", file) == ("png", "grey", 13_500, 13_500)
    assert pictures.facts(call("to_jpeg", file).jpeg) == ("jpeg", "rgb", 13_500, 13_500)


def test_file_with_incorrect_header_dimensions_is_unreadable(call):
    partial_png = with_fake_dimensions(
        png(random_pixels(13_500, 40, 1), colour_type=0), 13_500, 13_500
    )
    huge_jpeg = jpeg(8, 8).replace(
        struct.pack(">HH", 8, 8), struct.pack(">HH", 60_000, 60_000), 1
    )
    tiny_pngs = [
        with_fake_dimensions(png(RGB), *size) for size in ((13_500, 13_500), (2**30, 1))
    ]
    for file in (*tiny_pngs, partial_png, huge_jpeg):
        assert call("describe", file) is None and call("to_jpeg", file) is None


def test_valid_image_too_large_for_memory_raises_clear_error(call):
    file = png(
        np.broadcast_to(np.uint8(0), (30_000, 3_750)),
        colour_type=0,
        depth=1,
        width=30_000,
    )
    assert call("describe", file)[2:] == (30_000, 30_000)
    with pytest.raises(Exception, match="30000 x 30000 pixels does not fit"):
        call("to_rgb", file)


def test_rejects_out_of_range_jpeg_quality(spark):
    with pytest.raises(ValueError, match="1 to 100"):
        ImageCodec(spark).to_jpeg(lit(b""), 0)


def test_outlines_are_three_pixels_wide_and_other_pixels_are_unchanged(paint):
    source = random_pixels(30, 20, 3)
    n_outline_pixels, overlay = paint(
        source, (2.9, 4.0, 10.2, 9.0, None), (-1e300, 18.0, 2e300, 50.0, None)
    )
    expected = source.copy()
    expected[4:14, 2:14] = expected[18:] = RED
    expected[7:11, 5:11] = source[7:11, 5:11]
    assert np.array_equal(overlay, expected)
    assert n_outline_pixels == 10 * 12 - 4 * 6 + 2 * 30


def test_caption_is_white_on_red_above_the_box(paint):
    source = np.zeros((90, 120, 3), np.uint8)
    _, uncaptioned = paint(source, (30.0, 40.0, 60.0, 30.0, None))
    _, captioned = paint(source, (30.0, 40.0, 60.0, 30.0, "cat"))
    rows, columns = np.nonzero((uncaptioned != captioned).any(axis=2))
    assert (columns.min(), rows.min()) == (25, 25)
    assert columns.max() < 60 and rows.max() < 50
    assert np.unique(captioned[rows, columns], axis=0).tolist() == [RED, WHITE]
