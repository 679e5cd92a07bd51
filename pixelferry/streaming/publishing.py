"""Update the published table incrementally as images, labels and issues arrive."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from pixelferry.jobs.publish import PUBLISHED_IMAGES
from pixelferry.model import IMAGE_KEY, Store
from pixelferry.operators.enrichment import (
    assemble_enriched_rows,
    conform_to_schema,
    issue_entries,
    label_entries,
)
from pixelferry.operators.frames import union_all
from pixelferry.scale import is_broadcastable
from pixelferry.session import default_settings
from pixelferry.sinks.kept_tables import KeptTables, Table
from pixelferry.streaming.arrivals import for_each_batch

# Approximate number of image, label and issue rows a task can sort without spilling to disk.
ROWS_PER_TASK = 400_000


def publish_updates(
    store: Store, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Keep ``PUBLISHED_IMAGES`` equivalent to a batch publish of all data received so far.

    The store's images, labels and issues are streams. The query is stateless: each micro-batch
    appends its rows to a history table bucketed by image, then rebuilds only the affected images
    from it. Labels and issues that arrive before their image stay in that table until it arrives.
    """
    images = store.keyed_images(struct("image_uri").alias("image"))
    entries = union_all(images, label_entries(store), issue_entries(store))
    # Parquet data skipping works on a primitive column, but not on a null check of a struct.
    entries = entries.withColumn(
        "kind", when(isnull("image"), "entry").otherwise("image")
    )
    history_table = Table("arrived", entries.schema, bucket_by=("image_id",))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = KeptTables(
            batch_df.sparkSession, output, history_table, PUBLISHED_IMAGES
        )
        if tables.output.has_batch(batch_id):
            return
        with tables.update(batch_id) as folder:
            new_rows, history = tables.append(history_table, batch_df, folder)
            with default_settings(history.sparkSession, _get_sort_settings(history)):
                affected_images = _find_affected_images(history, new_rows).persist(
                    StorageLevel.DISK_ONLY
                )
                try:
                    enriched_rows = _rebuild_enriched_rows(history, affected_images)
                    PUBLISHED_IMAGES.put(
                        conform_to_schema(enriched_rows, PUBLISHED_IMAGES.schema),
                        folder,
                    )
                finally:
                    affected_images.unpersist()

    return for_each_batch(entries, output, trigger_interval, process_batch)


def _find_affected_images(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return the images in ``history`` that are new or have a new label or issue."""
    images = (
        _exclude_kind(history, "entry")
        .where(isnotnull("image"))
        .select(*IMAGE_KEY, "image.*")
    )
    return images.join(new_rows.select(IMAGE_KEY).distinct(), IMAGE_KEY, "semi")


def _rebuild_enriched_rows(history: DataFrame, affected_images: DataFrame) -> DataFrame:
    """Rebuild the enriched rows of the affected images, shuffling each label and issue once."""
    entries = _exclude_kind(history, "image").where(isnull("image")).drop("image")
    affected_keys = affected_images.select(IMAGE_KEY)
    if is_broadcastable(affected_keys):
        # Filter out the entries of unaffected images before the shuffle rather than after it.
        entries = entries.join(broadcast(affected_keys), IMAGE_KEY, "semi")
    return assemble_enriched_rows(affected_images, entries)


def _exclude_kind(history: DataFrame, kind: str) -> DataFrame:
    """Filter out one kind of row so its files can be skipped. Rows with a null kind are kept."""
    return history.where(~col("kind").eqNullSafe(kind)).drop("kind")


def _get_sort_settings(history: DataFrame) -> dict[str, str]:
    """Return Spark settings that sort the rows once and scale the task count with the row count.

    A streaming query's own shuffle partition count does not grow with the data.
    """
    min_partitions = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(min_partitions, history.count() // ROWS_PER_TASK + 1)
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_partitions),
        "spark.sql.execution.replaceHashWithSortAgg": "true",
    }
