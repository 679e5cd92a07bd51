"""Column expressions that map class ids and object categories to label names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_prepend,
    array_size,
    exists,
    get,
    transform,
    when,
)

# Inserted at index 0 of the names array when category ids are one-based.
PLACEHOLDER_CATEGORY = "Unknown"


def is_non_empty_array(values: Column) -> Column:
    """Return whether the array is neither null nor empty."""
    return values.isNotNull() & (array_size(values) > 0)


def contains_null(values: Column) -> Column:
    """Return whether the array contains a null element. Null for a null array."""
    return exists(values, lambda value: value.isNull())


def class_name(names: Column, class_id: Column) -> Column:
    """Look up the name for a zero-based ``class_id``. Null if it is negative or out of range."""
    return get(names, class_id.try_cast("int"))


def category_name(names: Column, category: Column) -> Column:
    """Look up the name for a zero-based ``category``, or null if it is out of range.

    Negative values index from the end of the array.
    """
    index = when(category < 0, category + array_size(names)).otherwise(category)
    return class_name(names, index)


def category_names(names: Column, categories: Column) -> Column:
    """Map an array of categories to their names, preserving order."""
    return transform(categories, lambda category: category_name(names, category))


def index_base(
    has_zero: Column, min_id: Column, max_id: Column, n_distinct: Column
) -> Column:
    """Infer the index base: ``zero`` if 0 occurs, ``one`` for exactly 1..k, else ``unclear``."""
    is_one_based = (min_id == 1) & (max_id == n_distinct)
    return when(has_zero, "zero").when(is_one_based, "one").otherwise("unclear")


def align_names_to_index_base(names: Column, base: Column) -> Column:
    """Pad ``names`` for one-based ids so they index it directly. Null if it is null or empty."""
    shifted = when(base == "one", array_prepend(names, PLACEHOLDER_CATEGORY))
    return when(is_non_empty_array(names), shifted.otherwise(names))
