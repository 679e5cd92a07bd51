"""Single-pass approximate statistics over the store, computed with bounded-size sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from pixelferry.functions.boxes import box_values, is_finite, is_whole_box
from pixelferry.model import IMAGE_LABEL, OBJECT_LABEL, Store
from pixelferry.operators.enrichment import object_labels
from pixelferry.operators.frames import total
from pixelferry.operators.issues import issue_level

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# Bounds a quantile's rank error to 1/2000 of the group size.
_QUANTILE_ACCURACY = 2_000
# Tracking this many labels bounds the count error to 0.03% of the total box count.
_MAX_TRACKED_LABELS = 10_000


def distinct_counts(store: Store) -> DataFrame:
    """Estimate distinct labeled images, images with boxes and labels, per dataset and overall."""
    metrics = {
        "approx_images": col("image_id"),
        "approx_boxed_images": when(col("type") == OBJECT_LABEL, col("image_id")),
        "approx_names": col("category_display_name"),
    }
    # Hash the values first, because the HLL sketch ignores empty strings.
    sketches = [
        hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), _HLL_PRECISION_BITS
        ).alias(name)
        for name, value in metrics.items()
    ]
    labels = store.labels.where(col("type").isin(IMAGE_LABEL, OBJECT_LABEL))
    per_dataset = labels.groupBy("dataset_id").agg(
        count("*").alias("n_labels"), *sketches
    )
    overall = per_dataset.agg(
        lit("").alias("dataset_id"),
        total("n_labels").alias("n_labels"),
        *(hll_union_agg(name).alias(name) for name in metrics),
    )
    combined = per_dataset.withColumn("scope", lit("dataset")).unionByName(
        overall.withColumn("scope", lit("all"))
    )
    estimates = [hll_sketch_estimate(name).alias(name) for name in metrics]
    return combined.select("scope", "dataset_id", "n_labels", *estimates)


def confidence_quantiles(store: Store) -> DataFrame:
    """Estimate quantiles of the finite confidence values per issue type and level."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    issues = store.typed_issues().where(is_finite(col("confidence")))
    grouped_issues = issues.groupBy("issue_type", issue_level())
    return grouped_issues.agg(*_quantile_aggregates(col("confidence"), quantiles))


def box_area_quantiles(store: Store) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of box area per dataset and object label."""
    quantiles = {"area_p05": 0.05, "area_p50": 0.5, "area_p95": 0.95}
    _, _, width, height = box_values(col("bbox"))
    has_area = is_whole_box(col("bbox")) & (width > 0) & (height > 0)
    boxes = object_labels(store).where(col("label").isNotNull() & has_area)
    return boxes.groupBy("dataset_id", "label").agg(
        *_quantile_aggregates(width * height, quantiles)
    )


def frequent_labels(store: Store, min_share: float = 0.01) -> DataFrame:
    """Find the most frequent object labels (heavy hitters) with an approximate top-k sketch.

    Includes every label with at least ``min_share`` of all boxes, and none with half that or less.
    """
    if not 0.002 <= min_share <= 1:
        raise ValueError(f"the sketch resolves shares from 0.002 to 1, not {min_share}")
    threshold = 0.75 * min_share
    top_k = call_function(
        "approx_top_k", col("label"), lit(int(2 / min_share)), lit(_MAX_TRACKED_LABELS)
    )
    return (
        object_labels(store)
        .where(col("label").isNotNull())
        .agg(top_k.alias("top"), count("*").alias("n_total"))
        .select(inline("top").alias("label", "approx_boxes"), "n_total")
        .where(col("approx_boxes") >= threshold * col("n_total"))
    )


def _quantile_aggregates(
    column: Column, quantiles: Mapping[str, float]
) -> list[Column]:
    estimates = percentile_approx(column, list(quantiles.values()), _QUANTILE_ACCURACY)
    quantile_columns = [estimates[i].alias(name) for i, name in enumerate(quantiles)]
    return [count("*").alias("n"), *quantile_columns]
