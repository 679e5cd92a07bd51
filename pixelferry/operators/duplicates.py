"""Summarize and merge the duplicate groups reported by the store, without reading image data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    posexplode_outer,
    to_json,
)

from pixelferry.functions.boxes import finite_or_null
from pixelferry.model import IMAGE_KEY, Store
from pixelferry.operators.components import connected_components
from pixelferry.operators.enrichment import image_issues, image_labels
from pixelferry.session import scratch_folder
from pixelferry.sinks.tables import materialize, save_table


def group_members(store: Store) -> DataFrame:
    """Return one row per stored image and duplicate group, with its minimum finite confidence."""
    return (
        image_issues(store)
        .where(col("duplicate_group_id").isNotNull())
        .groupBy(*IMAGE_KEY, "duplicate_group_id")
        .agg(F.min(finite_or_null(col("confidence"))).alias("confidence"))
        .join(store.keyed_images(), IMAGE_KEY, "semi")
    )


def summarize_groups(store: Store) -> DataFrame:
    """Return each duplicate group's size and whether it has more than one distinct label."""
    labels_by_image = (
        image_labels(store)
        .groupBy(IMAGE_KEY)
        .agg(collect_set("image_label").alias("names"))
    )
    members = group_members(store).join(labels_by_image, IMAGE_KEY, "left")
    member_labels = members.select(
        "*", posexplode_outer("names").alias("place", "label")
    )
    is_unlabeled = col("label").isNull()
    return (
        member_labels.groupBy("dataset_id", "duplicate_group_id")
        .agg(
            count_if(is_unlabeled | (col("place") == 0)).alias("n_images"),
            F.min("image_id").alias("first_image_id"),
            F.min("confidence").alias("min_confidence"),
            count_distinct("label").alias("n_labels"),
            count_if(is_unlabeled).alias("n_unlabelled"),
        )
        .withColumn("mixed_labels", col("n_labels") > 1)
    )


def merge_groups(store: Store) -> DataFrame:
    """Merge overlapping duplicate groups into clusters and assign each image a ``family_id``.

    Clusters are the connected components of a graph with one node per group. Edges exist only
    where an image belongs to multiple groups, so the cost is linear in group size. ``family_id``
    is the smallest image id in the cluster.
    """
    group_key = to_json(array("dataset_id", "duplicate_group_id")).alias("group")
    members = group_members(store).select(*IMAGE_KEY, group_key)
    with scratch_folder(members.sparkSession, "families") as scratch_dir:
        members = save_table(members, f"{scratch_dir}/members")
        primary_groups = members.groupBy(IMAGE_KEY).agg(F.min("group").alias("node"))
        primary_groups = save_table(primary_groups, f"{scratch_dir}/homes")
        overlaps = members.join(primary_groups, IMAGE_KEY).where(
            col("group") != col("node")
        )
        edges = overlaps.select("group", "node").distinct().toDF("left", "right")
        components = connected_components(edges, scratch_dir)

        image_components = primary_groups.join(components, "node", "left").select(
            *IMAGE_KEY, coalesce("component", "node").alias("component")
        )
        group_counts = components.groupBy("component").agg(count("*").alias("n_groups"))
        clusters = (
            image_components.groupBy("component")
            .agg(F.min("image_id").alias("family_id"), count("*").alias("n_images"))
            .join(group_counts, "component", "left")
            .fillna({"n_groups": 1})
        )
        result = image_components.join(
            save_table(clusters, f"{scratch_dir}/families"), "component"
        )
        columns = ["image_id", "dataset_id", "family_id", "n_images", "n_groups"]
        return materialize(result.select(columns), "families")
