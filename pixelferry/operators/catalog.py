"""Searches and reports over the hub's catalog.

The catalog is a log of listings. Most functions expect the output of :func:`current_entries`.
A persisted snapshot is already deduplicated in this way.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    lit,
    when,
)

from pixelferry import schemas
from pixelferry.functions import tags
from pixelferry.operators.frames import explode_matching_keys, top_n_per_group, total


@dataclass(frozen=True)
class Search:
    """Search criteria: an exact ``tag`` and a case-insensitive substring ``term`` of the id.

    Set either to ``None`` to disable that filter.
    """

    tag: str | None = tags.CLASSIFICATION_TAG
    term: str | None = None

    def matches(self) -> Column:
        condition = lit(True)
        if self.tag is not None:
            condition &= tags.has_tag(col("tags"), self.tag)
        if self.term is not None:
            condition &= tags.contains_term(col("id"), self.term)
        return condition


def current_entries(listings: DataFrame) -> DataFrame:
    """Return the latest listing per id. Filters on the id are still pushed below the shuffle."""
    return top_n_per_group(listings, ["id"], [desc("listed_at")], 1, "_age").drop(
        "_age"
    )


def search(entries: DataFrame, query: Search = Search()) -> DataFrame:
    """Return the twelve metadata fields of matching entries, with tags joined into a string."""
    fields = [name for name in schemas.HUB_CATALOG.names if name != "listed_at"]
    matches = entries.where(query.matches()).select(fields)
    return matches.withColumn("tags", tags.join_tags(col("tags")))


def search_many(entries: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Run all searches in one scan. ``search_no`` is the 1-based index into ``searches``."""
    if not searches:
        raise ValueError("give at least one search")
    conditions = {
        search_no: query.matches() for search_no, query in enumerate(searches, 1)
    }
    return entries.select(
        explode_matching_keys(conditions).alias("search_no"),
        "id",
        "downloads",
        "likes",
        tags.join_tags(col("tags")).alias("tags"),
    )


def tag_facets(entries: DataFrame) -> DataFrame:
    """Count datasets, default-search matches and total downloads per tag."""
    tag = col("tag")
    exploded_tags = entries.withColumn("found", Search().matches()).select(
        explode(array_distinct("tags")).alias("tag"), "found", "downloads"
    )
    return (
        exploded_tags.where(tag.isNotNull())
        .groupBy(tag)
        .agg(
            tags.tag_facet(tag).alias("facet"),
            tags.tag_value(tag).alias("facet_value"),
            count("*").alias("n_datasets"),
            count_if("found").alias("n_classification"),
            total("downloads").alias("total_downloads"),
        )
    )


def top_by_task(entries: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most downloaded datasets per task, excluding private and disabled ones."""
    is_unavailable = col("private").eqNullSafe(True) | col("disabled").eqNullSafe(True)
    task = explode(tags.tag_values(col("tags"), tags.TASK_PREFIX)).alias("task")
    candidates = entries.where(~is_unavailable).select(
        task, "id", "downloads", "likes", "gated"
    )
    sort_order = [desc_nulls_last("downloads"), desc_nulls_last("likes"), asc("id")]
    ranked = top_n_per_group(candidates, ["task"], sort_order, limit, "task_rank")
    return ranked.select("task", "task_rank", "id", "downloads", "likes", "gated")


def transfer_status(
    entries: DataFrame, queued_datasets: DataFrame, store_datasets: DataFrame
) -> DataFrame:
    """Report whether each image dataset is in the store and has changed on the hub since upload.

    Args:
        queued_datasets: The hub datasets selected for export.
        store_datasets: The store's datasets table.
    """
    uploads = store_datasets.groupBy(col("hub_dataset_id").alias("id")).agg(
        count("*").alias("n_uploads"), F.max("created_at").alias("last_upload_at")
    )
    queued_ids = queued_datasets.select(
        col("dataset_id").alias("id"), lit("queued").alias("waiting")
    )
    modified_at = col("last_modified")
    uploaded_at = col("last_upload_at")
    status = (
        when(uploaded_at.isNull(), coalesce("waiting", lit("new")))
        .when(modified_at.isNull(), "unknown")
        .when(modified_at > uploaded_at, "stale")
        .otherwise("current")
    )
    return (
        entries.where(Search().matches() | Search(tags.DETECTION_TAG).matches())
        .join(uploads, "id", "left")
        .join(queued_ids, "id", "left")
        .select(
            "id",
            "downloads",
            modified_at,
            "n_uploads",
            uploaded_at,
            status.alias("status"),
        )
        .fillna({"n_uploads": 0})
    )


def snapshot_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the ``current`` entries with their ``change_kind`` since the previous snapshot."""
    previous_versions = previous.select("id", "sha", "listed_at").toDF(
        "id", "old_sha", "old_listed_at"
    )
    change_kind = (
        when(col("old_listed_at").isNull(), "inserted")
        .when(col("old_listed_at") == col("listed_at"), "untouched")
        .when(col("old_sha").eqNullSafe(col("sha")), "refreshed")
        .otherwise("revised")
    )
    joined = current.join(previous_versions, "id", "left")
    return joined.select(*current.columns, change_kind.alias("change_kind"))
