"""Publish store datasets as Parquet shards ready for upload to the hub."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from pixelferry import schemas
from pixelferry.model import IMAGE_KEY, IMAGE_LABEL, OBJECT_LABEL, Store
from pixelferry.operators import coco
from pixelferry.operators.enrichment import (
    conform_to_schema,
    enrich,
    flatten_published_boxes,
)
from pixelferry.operators.frames import union_all
from pixelferry.operators.store_audit import count_contents
from pixelferry.sinks.kept_tables import KeptTables, Table
from pixelferry.sinks.tables import save_table
from pixelferry.sinks.versions import VersionedOutput
from pixelferry.sources.published import (
    DATASETS_FOLDER,
    validate_published_schema,
    read_published,
)

logger = logging.getLogger(__name__)

# Published rows keyed by image id, for outputs that are updated with per-image upserts.
PUBLISHED_IMAGES = Table("published", schemas.EXPORT_BY_IMAGE, key=("image_id",))


@dataclass(frozen=True)
class DetectionExportResult:
    """Output ``folder``, ``rows`` with COCO objects and each dataset's category ``names``."""

    folder: str
    rows: DataFrame
    names: DataFrame


def fetch_dataset(store: Store, dataset_id: str) -> DataFrame:
    """Return one dataset in the nested five-column export schema and log its record counts."""
    dataset = store.dataset(dataset_id)
    counts = count_contents(dataset).drop("dataset_id").first()
    if counts:
        logger.info("dataset %s holds %s", dataset_id, counts.asDict())
    else:
        logger.warning("the store holds nothing of dataset %s", dataset_id)
    return enrich(dataset).select(schemas.EXPORT.names)


def publish(enriched: DataFrame, output: str, rows_per_shard: int = 1_000_000) -> None:
    """Write Parquet shards partitioned by ``dataset_id``, with exactly the five export columns.

    The commit records one folder per dataset. Republishing a dataset to ``output`` replaces it and
    lists its old folder in ``obsolete_folders``; other datasets are unaffected. Rows are
    rebalanced so that small datasets get a single shard and large ones are written in parallel.

    Raises:
        ValueError: If an export column or field is missing. Nothing is written in that case.
    """
    rows = conform_to_schema(enriched, schemas.EXPORT_BY_DATASET).hint(
        "rebalance", "dataset_id"
    )
    writer = rows.write.partitionBy("dataset_id").option(
        "maxRecordsPerFile", rows_per_shard
    )
    with VersionedOutput(enriched.sparkSession, output).write(
        parts_in=[DATASETS_FOLDER]
    ) as folder:
        writer.parquet(f"{folder}/{DATASETS_FOLDER}")


def flatten_published(spark: SparkSession, location: str) -> DataFrame:
    """Validate published datasets against the export schema and flatten their boxes with issues."""
    validate_published_schema(spark, location)
    return flatten_published_boxes(read_published(spark, location))


def publish_images(store: Store, output: str) -> None:
    """Create or fully refresh the ``PUBLISHED_IMAGES`` table from the entire store."""
    with VersionedOutput(store.images.sparkSession, output).write() as folder:
        PUBLISHED_IMAGES.put(
            conform_to_schema(enrich(store), schemas.EXPORT_BY_IMAGE), folder
        )


def republish_changes(store: Store, output: str, since: datetime) -> DataFrame:
    """Upsert the images that were added, or received new labels or issues, at or after ``since``.

    Only those images are enriched and written. Each is rebuilt from all of its store records, so
    the merge is idempotent and overlapping time windows are safe.

    Returns:
        The changed images, with ``change_kind`` set to ``inserted`` or ``updated``.
    """
    recent = store.where(col("created_at") >= since)
    changed_keys = union_all(
        recent.keyed_images(lit(True).alias("is_new")),
        recent.labels.where(col("type").isin(IMAGE_LABEL, OBJECT_LABEL)).select(
            IMAGE_KEY
        ),
        recent.typed_issues().select(IMAGE_KEY),
    )
    change_kind = when(bool_or("is_new"), "inserted").otherwise("updated")
    changes = changed_keys.groupBy(IMAGE_KEY).agg(change_kind.alias("change_kind"))
    changes = changes.join(store.keyed_images("image_uri"), IMAGE_KEY)
    with KeptTables(
        store.images.sparkSession, output, PUBLISHED_IMAGES
    ).update() as folder:
        changes = save_table(changes, f"{folder}/changes")
        enriched = enrich(
            replace(store, images=changes.withColumnRenamed("image_id", "id"))
        )
        PUBLISHED_IMAGES.put(
            conform_to_schema(enriched, schemas.EXPORT_BY_IMAGE), folder
        )
    return changes


def summarize_published_images(spark: SparkSession, output: str) -> DataFrame:
    """Return ``image_labels`` and box and issue counts for each image in ``PUBLISHED_IMAGES``."""
    count_columns = {
        "n_boxes": "object_labels",
        "n_image_issues": "image_issues",
        "n_object_issues": "object_issues",
    }
    image_columns = [*IMAGE_KEY, "image_uri"]
    sizes = [
        size(column).cast("long").alias(name) for name, column in count_columns.items()
    ]
    rows = PUBLISHED_IMAGES.read(spark, output, *image_columns, "image_label", *sizes)
    labels = sort_array(collect_list(struct("image_label")))["image_label"]
    aggregated = rows.groupBy(*image_columns, *count_columns).agg(
        labels.alias("image_labels")
    )
    return aggregated.select(*image_columns, "image_labels", *count_columns)


def export_detection_rows(store: Store, output: str) -> DetectionExportResult:
    """Write the store's images and boxes in the hub's object detection format."""
    with VersionedOutput(store.images.sparkSession, output).write() as folder:
        categories = save_table(coco.category_table(store), f"{folder}/names")
        rows = save_table(coco.detection_rows(store, categories), f"{folder}/rows")
        return DetectionExportResult(folder, rows, categories)
