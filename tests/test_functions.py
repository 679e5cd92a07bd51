"""Tests for column expressions using literal inputs."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql.functions import col, lit, struct

from pixelferry.functions import boxes, labels, names, tags
from pixelferry.functions.images import content_format


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    configure({"spark.sql.ansi.enabled": request.param})

    def run(column_fn, data_type, values):
        df = spark.createDataFrame(
            [(value,) for value in values], f"value {data_type}"
        ).coalesce(1)
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return run


def test_only_filenames_with_image_extensions_are_preserved(evaluate):
    valid = ["a.jpg", "A.PNG", "a.tiff", ".gif", "x/y.JpEg", "a\nb.bmp"]
    invalid = [None, "", "a", "a.tif", "a.webp", "a.jpg ", "a.jpg\n", "ajpg"]
    assert evaluate(names.kept_name, "string", valid + invalid) == valid + [None] * len(
        invalid
    )


def test_generated_filenames_are_unique_deterministic_uuids(evaluate):
    def generate_filename(row_id):
        return names.image_filename(lit("a.webp"), lit("ann/cats"), row_id)

    first, second, repeated = evaluate(generate_filename, "long", [1, 2, 1])
    assert first == repeated != second
    assert first == f"{uuid.UUID(first.removesuffix('.jpg'), version=3)}.jpg"


def test_uri_stem(evaluate):
    stems = {
        "s3://b/d/cat_01.jpg": "cat_01",
        "a/b/x.tar.gz": "x",
        "a/v1.2/noext": "v1",
        "blob://host.example/noext": "host",
        "a\n/b\nc.\n": "b\nc",
    }
    unchanged = [
        "cat.jpg",
        "/cat.jpg",
        "a/b/noext",
        "a/.hidden",
        "a/x.",
        "a\\b.jpg",
        "",
        None,
    ]
    assert evaluate(names.uri_stem, "string", [*stems, *unchanged]) == [
        *stems.values(),
        *unchanged,
    ]


def test_safe_path_replaces_invalid_and_traversal_paths(evaluate):
    valid = ["a", "a/b (2)/.c", "é" * 127]
    invalid = ["", "/a", "a/", "a//b", "./a", "..", "a/../b", "a\0", "é" * 128]
    actual = evaluate(names.safe_path, "string", valid + invalid)
    replacements = actual[len(valid) :]
    assert actual[: len(valid)] == valid
    assert len(set(replacements)) == len(invalid)
    assert all(evaluate(names.is_legal_name, "string", replacements))


def test_negative_indexing_applies_to_categories_but_not_classes(evaluate):
    vocabulary = lit(["a", "b"])
    ids = [0, 1, 2, -1, -2, -3, None, 2**32, -(2**63)]
    classes = evaluate(lambda value: labels.class_name(vocabulary, value), "long", ids)
    categories = evaluate(
        lambda value: labels.category_name(vocabulary, value), "long", ids
    )
    assert classes == ["a", "b"] + [None] * 7
    assert categories == ["a", "b", None, "b", "a"] + [None] * 4


def test_box_error_reason_and_visible_fraction(evaluate):
    def validate_box(box):
        image_size = lit(10), lit(20)
        return struct(
            boxes.box_error_reason(box, *image_size),
            boxes.visible_share(box, *image_size),
        )

    cases = [
        ([0.0, 0.0, 10.0, 20.0], (None, 1.0)),
        ([5.0, -10.0, 10.0, 20.0], ("overhanging", 0.25)),
        ([10.0, 0.0, 1.0, 1.0], ("outside", 0.0)),
        ([1.0, 1.0, 0.0, 1.0], ("empty", None)),
        ([1.0, 1.0, float("nan"), 1.0], ("malformed", None)),
        ([1.0, 1.0, 1.0], ("malformed", None)),
        (None, ("malformed", None)),
    ]
    values, expected = zip(*cases)
    assert evaluate(validate_box, "array<double>", values) == list(expected)


def test_join_tags(evaluate):
    tag_lists = [["a", "b"], ["a", None, "", "a"], [""], [None], [], None]
    expected = ["a, b", "a, , a", "", None, None, None]
    assert evaluate(tags.join_tags, "array<string>", tag_lists) == expected


def test_content_format_reads_only_magic_bytes(evaluate):
    contents = [b"\xff\xd8\xff", b"BM", b"MM\0*rest", b"GIF", b"", None]
    assert (
        evaluate(content_format, "binary", contents)
        == ["jpeg", "bmp", "tiff"] + ["unknown"] * 3
    )
