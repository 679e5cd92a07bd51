"""Denormalize the store's tables into one nested table and conform it to the export schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode_outer,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from pixelferry import schemas
from pixelferry.functions.boxes import box_columns, is_whole_box
from pixelferry.functions.names import uri_stem
from pixelferry.model import IMAGE_KEY, IMAGE_LABEL, OBJECT_LABEL, Store

LIST_COLUMNS = ("image_issues", "object_labels", "object_issues")


def with_readable_image_id(store: Store) -> DataFrame:
    """Return the images with a human-readable ``image_id``, the stem of the original filename.

    Stems are not unique. Labels and issues reference ``id``, not this column.
    """
    stem = uri_stem(col("original_uri")).alias("image_id")
    return store.images.select("id", "dataset_id", stem, "image_uri")


def image_labels(store: Store) -> DataFrame:
    """Return the image-level labels as ``image_label``."""
    labels = store.labels.where(col("type") == IMAGE_LABEL)
    return labels.select(*IMAGE_KEY, col("category_display_name").alias("image_label"))


def object_labels(store: Store, *columns: str | Column) -> DataFrame:
    """Return the bounding boxes as ``label``, ``bbox`` and ``bbox_id``."""
    boxes = store.labels.where(col("type") == OBJECT_LABEL)
    return boxes.select(*IMAGE_KEY, *_box_fields(), *columns)


def image_issues(store: Store) -> DataFrame:
    """Return the image-level issues, using the published field names."""
    issues = store.typed_issues().where(col("cause").isNull())
    return issues.select(*IMAGE_KEY, *_issue_fields())


def object_issues(store: Store, *columns: str | Column) -> DataFrame:
    """Return the object-level issues, which reference their box by ``bbox_id``."""
    issues = store.typed_issues().where(col("cause").isNotNull())
    return issues.select(
        *IMAGE_KEY, *_issue_fields(), col("cause").alias("bbox_id"), *columns
    )


def collect_per_image(entries: DataFrame, column_name: str) -> DataFrame:
    """Build a single array column of :func:`enrich`, without checking that the image exists."""
    entry = struct([column for column in entries.columns if column not in IMAGE_KEY])
    return entries.groupBy(IMAGE_KEY).agg(
        sort_array(collect_list(entry)).alias(column_name)
    )


def enrich(store: Store) -> DataFrame:
    """Return one row per image and image label, with its boxes and issues as sorted arrays.

    An unlabeled image produces one row with a null ``image_label``, and empty arrays become null.
    Orphaned labels and issues, whose image is not in the store, are ignored.

    Labels and issues are aggregated per image before they are joined, which avoids fan-out between
    boxes and issues. They are scanned once and shuffled once by image key, which distributes a
    large dataset across all tasks.
    """
    return assemble_enriched_rows(
        store.keyed_images("image_uri"), label_entries(store), issue_entries(store)
    )


def label_entries(store: Store) -> DataFrame:
    """Return each label with its image key, as an ``image_labels`` or ``object_labels`` struct."""
    is_box = col("type") == OBJECT_LABEL
    return store.labels.where(col("type").isin(IMAGE_LABEL, OBJECT_LABEL)).select(
        *IMAGE_KEY,
        when(~is_box, struct("category_display_name")).alias("image_labels"),
        when(is_box, struct(_box_fields())).alias("object_labels"),
    )


def issue_entries(store: Store) -> DataFrame:
    """Return each issue with its image key, as an ``image_issues`` or ``object_issues`` struct."""
    is_box_issue = col("cause").isNotNull()
    box_issue = struct(*_issue_fields(), col("cause").alias("bbox_id"))
    return store.typed_issues().select(
        *IMAGE_KEY,
        when(~is_box_issue, struct(_issue_fields())).alias("image_issues"),
        when(is_box_issue, box_issue).alias("object_issues"),
    )


def assemble_enriched_rows(images: DataFrame, *entry_dfs: DataFrame) -> DataFrame:
    """Build the :func:`enrich` output from keyed images and DataFrames of all entry types."""
    joined = images
    for entry_df in entry_dfs:
        # Drop orphans before collecting arrays: any number of rows may reference a deleted image.
        matched_entries = entry_df.join(images.select(IMAGE_KEY), IMAGE_KEY, "semi")
        joined = joined.join(
            _collect_lists_per_image(matched_entries), IMAGE_KEY, "left"
        )
    sorted_arrays = {
        name: when(size(name) > 0, sort_array(name)) for name in LIST_COLUMNS
    }
    image_label = explode_outer("image_labels.category_display_name").alias(
        "image_label"
    )
    return joined.withColumns(sorted_arrays).select(
        "dataset_id", "image_id", "image_uri", image_label, *LIST_COLUMNS
    )


def conform_to_schema(
    enriched: DataFrame, schema: StructType = schemas.EXPORT
) -> DataFrame:
    """Conform an enriched table to an export schema, replacing null arrays with empty ones.

    Columns and nested fields are matched by name. Integer box coordinates are cast to double.

    Raises:
        ValueError: The table is missing a column or nested field of the schema.
    """
    schemas.require_fields(enriched.schema, schema, "the enriched table")
    non_null_arrays = {name: coalesce(name, array()) for name in LIST_COLUMNS}
    return enriched.to(schema).withColumns(non_null_arrays)


def flatten_published_boxes(published: DataFrame) -> DataFrame:
    """Flatten published datasets to one row per valid box, with its issue count and types.

    Published rows have no image id, and an image is repeated once per image label. Box ids are
    unique, so the minimum box id serves as a surrogate image key. Issues are deduplicated by their
    position in that image's array.
    """
    join_key = ["bbox_id", "image"]
    keyed_rows = published.withColumn("image", array_min("object_labels.bbox_id"))
    issues_by_box = (
        keyed_rows.select("image", posexplode("object_issues").alias("place", "issue"))
        .groupBy("issue.bbox_id", "image")
        .agg(
            count_distinct("place").alias("n_issues"),
            sort_array(collect_set("issue.issue_type")).alias("issue_types"),
        )
    )
    boxes = (
        keyed_rows.select("image", "dataset_id", "image_uri", inline("object_labels"))
        .where(is_whole_box(col("bbox")))
        .select(
            *join_key, "dataset_id", "image_uri", *box_columns(col("bbox")), "label"
        )
    )
    # Repartition by the join key so that deduplication and the join share one shuffle.
    boxes_with_issues = (
        boxes.repartition(*join_key)
        .distinct()
        .join(issues_by_box, join_key, "left")
        .drop("image")
    )
    issue_types_or_empty = coalesce("issue_types", array())
    return boxes_with_issues.fillna({"n_issues": 0}).withColumn(
        "issue_types", issue_types_or_empty
    )


def _collect_lists_per_image(entries: DataFrame) -> DataFrame:
    """Collect the non-null values of each column into an array per image."""
    aggregates = [
        collect_list(name).alias(name)
        for name in entries.columns
        if name not in IMAGE_KEY
    ]
    return entries.groupBy(IMAGE_KEY).agg(*aggregates)


def _box_fields() -> list[Column]:
    return [
        col("category_display_name").alias("label"),
        col("bounding_box").alias("bbox"),
        col("id").alias("bbox_id"),
    ]


def _issue_fields() -> list[Column]:
    group_id = col("issue_subject_id").alias("duplicate_group_id")
    return [col("confidence"), col("description"), group_id, col("issue_type")]
