"""Column expressions for catalog tags, which are either free-form or ``facet:value`` pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    instr,
    lit,
    lower,
    substr,
    substring_index,
    transform,
    when,
)

TASK_PREFIX = "task_categories:"
SOURCE_PREFIX = "source_datasets:"
CLASSIFICATION_TAG = "task_categories:image-classification"
DETECTION_TAG = "task_categories:object-detection"


def has_tag(tags: Column, tag: str) -> Column:
    """Return whether the array contains an exact match for ``tag``. Never null."""
    return coalesce(array_contains(tags, tag), lit(False))


def contains_term(text: Column, term: str) -> Column:
    """Return whether the text contains ``term`` as a literal substring, ignoring case."""
    return lower(text).contains(term.lower())


def join_tags(tags: Column) -> Column:
    """Join the non-null tags with a comma and a space. Null if there are none."""
    return when(array_max(tags).isNotNull(), array_join(tags, ", "))


def tag_values(tags: Column, prefix: str) -> Column:
    """Return the distinct values that follow ``prefix`` in the tags. Empty for a null array."""
    matching_tags = F.filter(
        coalesce(tags, array()), lambda tag: tag.startswith(prefix)
    )
    values = transform(matching_tags, lambda tag: substr(tag, lit(len(prefix) + 1)))
    return array_distinct(values)


def tag_facet(tag: Column) -> Column:
    """Return the text before the first colon, or null for a free-form tag."""
    return when(tag.contains(":"), substring_index(tag, ":", 1))


def tag_value(tag: Column) -> Column:
    """Return the text after the first colon, or the whole tag if it is free-form."""
    return substr(tag, instr(tag, ":") + 1)
