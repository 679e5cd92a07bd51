"""Column expressions for bounding boxes.

A box is ``[x, y, width, height]`` in pixels from the top left, stored as an array or four columns.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    get,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from pixelferry.schemas import BOX_COLUMNS

# Distance in pixels from the top of a caption to the top of its box.
CAPTION_OFFSET = 10


def is_finite(*values: Column) -> Column:
    """Return whether no value is null, NaN or infinite. Spark orders NaN above infinity."""
    conditions = (value.isNotNull() & (F.abs(value) < float("inf")) for value in values)
    return reduce(operator.and_, conditions)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregations ignore them."""
    return when(is_finite(value), value)


def box_values(box: Column) -> list[Column]:
    """Return the four values of a box array as doubles, with null for missing elements."""
    return [get(box, index).cast("double") for index in range(4)]


def box_columns(box: Column) -> list[Column]:
    """Return :func:`box_values` aliased to the annotation table's column names."""
    return [value.alias(name) for value, name in zip(box_values(box), BOX_COLUMNS)]


def is_whole_box(box: Column) -> Column:
    """Return whether the array has exactly four values, all non-null. False for a null array."""
    not_null_checks = (value.isNotNull() for value in box_values(box))
    return reduce(operator.and_, not_null_checks) & (array_size(box) == 4)


def is_finite_box(box: Column) -> Column:
    """Return whether the array has exactly four values, all finite. False for a null array."""
    return is_finite(*box_values(box)) & (array_size(box) == 4)


def zip_boxes_with(boxes: Column, values: Column, field_name: str) -> Column:
    """Zip boxes and values into ``(bbox, <field_name>)`` structs, up to the shorter length."""
    pairs = arrays_zip(boxes.alias("bbox"), values.alias(field_name))
    return F.slice(pairs, 1, least(array_size(boxes), array_size(values)))


def box_corners() -> Column:
    """Build the struct used to draw an annotation: two corners, caption y position and label."""
    x, y, width, height = map(col, BOX_COLUMNS)
    return struct(
        x.alias("x1"),
        y.alias("y1"),
        (x + width).alias("x2"),
        (y + height).alias("y2"),
        (y - CAPTION_OFFSET).alias("caption_y"),
        "label",
    )


def is_drawable() -> Column:
    """Return whether an annotation row has four finite values and a non-negative size."""
    x, y, width, height = map(col, BOX_COLUMNS)
    return is_finite(x, y, width, height) & (width >= 0) & (height >= 0)


def box_error_reason(box: Column, image_width: Column, image_height: Column) -> Column:
    """Return ``malformed``, ``empty``, ``outside`` or ``overhanging``, or null for a valid box."""
    x, y, width, height = box_values(box)
    right, bottom = x + width, y + height
    return (
        when(~is_finite_box(box), "malformed")
        .when((width <= 0) | (height <= 0), "empty")
        .when(
            (x >= image_width) | (y >= image_height) | (right <= 0) | (bottom <= 0),
            "outside",
        )
        .when(
            (x < 0) | (y < 0) | (right > image_width) | (bottom > image_height),
            "overhanging",
        )
    )


def visible_share(box: Column, image_width: Column, image_height: Column) -> Column:
    """Return the fraction of a box's area inside the image. Null for malformed or empty boxes."""
    x, y, width, height = box_values(box)

    def axis_fraction(start: Column, length: Column, limit: Column) -> Column:
        overlap = least(start + length, limit) - greatest(start, lit(0.0))
        return least(try_divide(greatest(overlap, lit(0.0)), length), lit(1.0))

    has_area = is_finite_box(box) & (width > 0) & (height > 0)
    return when(
        has_area,
        axis_fraction(x, width, image_width) * axis_fraction(y, height, image_height),
    )
