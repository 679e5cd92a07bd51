"""Convert the store's bounding boxes back to the hub's COCO-style detection format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    sort_array,
    struct,
)

from pixelferry.functions.boxes import is_whole_box
from pixelferry.model import IMAGE_KEY, Store
from pixelferry.operators.enrichment import object_labels
from pixelferry.operators.positions import with_sorted_row_index
from pixelferry.scale import broadcast_if_small


def category_table(store: Store) -> DataFrame:
    """Map each ``label`` used in a dataset to its index in sorted order, as ``category``."""
    distinct_labels = (
        _get_labeled_boxes(store)
        .groupBy(IMAGE_KEY)
        .agg(collect_set("label").alias("labels"))
        .join(store.keyed_images(), IMAGE_KEY)
        .select("dataset_id", explode("labels").alias("label"))
        .distinct()
    )
    return with_sorted_row_index(distinct_labels, "dataset_id", "label", "category")


def detection_rows(store: Store, categories: DataFrame) -> DataFrame:
    """Return one row per image, with ``objects`` as parallel arrays ordered by box id."""
    bbox = col("bbox").cast("array<double>")
    box_struct = struct(
        "bbox_id", bbox.alias("bbox"), (bbox[2] * bbox[3]).alias("area"), "category"
    )
    boxes_by_image = (
        _get_labeled_boxes(store)
        .join(broadcast_if_small(categories), ["dataset_id", "label"])
        .join(store.keyed_images(), IMAGE_KEY, "semi")
        .groupBy(IMAGE_KEY)
        .agg(sort_array(collect_list(box_struct)).alias("boxes"))
    )
    box_array = coalesce("boxes", array())
    objects = struct(
        box_array["bbox_id"].alias("id"),
        *(box_array[name].alias(name) for name in ("area", "bbox", "category")),
    )
    images = store.keyed_images("image_uri").join(boxes_by_image, IMAGE_KEY, "left")
    return images.select(
        "image_id", "dataset_id", "image_uri", objects.alias("objects")
    )


def _get_labeled_boxes(store: Store) -> DataFrame:
    return object_labels(store).where(
        col("label").isNotNull() & is_whole_box(col("bbox"))
    )
