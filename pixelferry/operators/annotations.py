"""Flatten nested rows into a bundle's annotation tables, and group annotations by file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)

from pixelferry.functions.boxes import box_columns, box_corners, zip_boxes_with
from pixelferry.model import FILE_KEY
from pixelferry.operators.frames import union_all
from pixelferry.operators.preparation import is_accepted


def image_annotations(prepared: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the ``filename`` and ``label`` of each prepared row."""
    return prepared.select(
        *passthrough_columns, "filename", col("label_name").alias("label")
    )


def object_annotations(prepared: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Zip boxes with category names, truncating to the shorter array, and explode the pairs."""
    pairs = zip_boxes_with(col("objects.bbox"), col("objects.category_name"), "label")
    boxes = prepared.select(
        *passthrough_columns, "filename", posexplode(pairs).alias("box_index", "pair")
    )
    return boxes.select(
        *passthrough_columns,
        "box_index",
        "filename",
        *box_columns(col("pair.bbox")),
        "pair.label",
    )


def bundle_annotations(prepared: DataFrame) -> DataFrame:
    """Union each dataset's image and object annotations, adding ``kind`` and ``ordinal``.

    A row keeps its annotations even if a later image with the same filename overwrote its image.
    """
    accepted = prepared.where(is_accepted())
    passthrough_columns = ("dataset_id", "folder", "row_id")
    labels = image_annotations(accepted.where("has_classes"), *passthrough_columns)
    boxes = object_annotations(accepted.where("has_boxes"), *passthrough_columns)
    kind = when(col("box_index").isNull(), "image").otherwise("object")
    derived_columns = {"kind": kind, "ordinal": struct("row_id", "box_index")}
    return (
        union_all(boxes, labels)
        .withColumns(derived_columns)
        .drop("row_id", "box_index")
    )


def group_boxes_by_file(boxes: DataFrame) -> DataFrame:
    """Aggregate ``n_boxes`` and a sorted ``boxes`` array (corners, caption, label) per file."""
    return boxes.groupBy(FILE_KEY).agg(
        count("*").alias("n_boxes"),
        sort_array(collect_list(box_corners())).alias("boxes"),
    )


def attach_boxes_to_files(boxes: DataFrame, files: DataFrame) -> DataFrame:
    """Extend :func:`group_boxes_by_file` with whether each file exists and its size in bytes."""
    file_sizes = files.select(
        *FILE_KEY, octet_length("content").cast("long").alias("n_bytes")
    )
    file_found = col("n_bytes").isNotNull().alias("file_found")
    boxes_by_file = group_boxes_by_file(boxes).join(file_sizes, FILE_KEY, "left")
    return boxes_by_file.select(
        "folder", "filename", "n_boxes", "boxes", file_found, "n_bytes"
    )


def missing_files(boxes: DataFrame, files: DataFrame) -> DataFrame:
    """Return referenced files that do not exist. Only file keys are shuffled, not the boxes."""
    return (
        boxes.select(FILE_KEY).distinct().join(files.select(FILE_KEY), FILE_KEY, "anti")
    )
