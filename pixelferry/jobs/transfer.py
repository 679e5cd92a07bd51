"""Run the round trip from hub to store and back, and reconcile the result to detect data loss."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    greatest,
    inline,
    lit,
    when,
)

from pixelferry.functions.boxes import box_columns
from pixelferry.functions.names import path_basename
from pixelferry.jobs.export import ExportOptions, export_bundles
from pixelferry.jobs.load import load_archives, read_loaded_store, store_dataset_id
from pixelferry.jobs.prepare import PrepareResult
from pixelferry.jobs.publish import publish
from pixelferry.model import Hub
from pixelferry.operators.annotations import bundle_annotations
from pixelferry.operators.enrichment import enrich
from pixelferry.operators.frames import total, union_all
from pixelferry.operators.preparation import is_saved
from pixelferry.schemas import ANNOTATION_COLUMNS
from pixelferry.sources.published import read_published

_COUNT_NAME_BY_KIND = {"file": "files", "image": "labels", "object": "boxes"}


def transfer(
    hub: Hub, output: str, options: ExportOptions = ExportOptions()
) -> DataFrame:
    """Export datasets as bundles, load them into store tables, then enrich and publish them.

    The stages write to ``bundles``, ``store`` and ``published`` under ``output``, and each reads
    only the previous stage's output. Colliding file names are renamed: merging those rows would
    lose images and publish each of their labels with the boxes of all of them.

    Returns:
        The :func:`compare_transfer` report comparing the exported and published data.
    """
    spark = hub.rows.sparkSession
    exported = export_bundles(
        hub, f"{output}/bundles", replace(options, rename_collisions=True)
    )
    # Upload names may not be unique across datasets, so load bundles under their dataset id.
    uploads = exported.archives.select(
        col("location").alias("archive_path"),
        col("dataset_id").alias("dataset_name"),
        current_timestamp().alias("uploaded_at"),
        "location",
        "file_bytes",
    )
    load_archives(uploads, f"{output}/store")
    store = read_loaded_store(spark, f"{output}/store")
    labels = store.labels.withColumn("bounding_box", col("exact_box"))
    publish(enrich(replace(store, labels=labels)), f"{output}/published")
    return compare_transfer(exported, read_published(spark, f"{output}/published"))


def compare_transfer(exported: PrepareResult, published: DataFrame) -> DataFrame:
    """Reconcile the exported and published files, labels and boxes of each hub dataset.

    Items are matched on file name, label and coordinates. ``n_lost`` counts items that were
    exported but not published, and ``n_unexpected`` counts the reverse; a dataset is ``complete``
    when both are zero. ``n_rejected`` counts the quarantined hub rows.
    """
    datasets = exported.datasets.select(
        "dataset_id", store_dataset_id(col("dataset_id")).alias("store_dataset_id")
    )
    item_key = ["dataset_id", "kind", *ANNOTATION_COLUMNS["object"]]
    source_items = _exported_items(exported.rows).select(
        *item_key, lit(1).alias("exported")
    )
    target_items = _published_items(published).join(datasets, "store_dataset_id")
    target_items = target_items.select(*item_key, lit(1).alias("published"))
    sides = ("exported", "published")
    totals = [total(side).alias(side) for side in sides]
    item_counts = union_all(source_items, target_items).groupBy(item_key).agg(*totals)

    count_diff = col("exported") - col("published")
    counts = item_counts.groupBy("dataset_id").agg(
        *(
            F.sum(when(col("kind") == kind, col(side))).alias(f"n_{count_name}_{side}")
            for kind, count_name in _COUNT_NAME_BY_KIND.items()
            for side in sides
        ),
        F.sum(greatest(count_diff, lit(0))).alias("n_lost"),
        F.sum(greatest(-count_diff, lit(0))).alias("n_unexpected"),
    )
    rejected = exported.quarantine.groupBy("dataset_id").agg(
        count("*").alias("n_rejected")
    )
    report = datasets.join(rejected, "dataset_id", "left").join(
        counts, "dataset_id", "left"
    )
    return report.fillna(0).withColumn(
        "complete", col("n_lost") + col("n_unexpected") == 0
    )


def _exported_items(rows: DataFrame) -> DataFrame:
    saved = rows.where(is_saved())
    files = saved.select("dataset_id", "filename", lit("file").alias("kind"))
    return union_all(files, bundle_annotations(rows))


def _published_items(published: DataFrame) -> DataFrame:
    file_key = ["store_dataset_id", "filename"]
    rows = published.withColumnRenamed("dataset_id", "store_dataset_id").withColumn(
        "filename", path_basename(col("image_uri"))
    )
    files = rows.select(file_key).distinct().withColumn("kind", lit("file"))
    labels = rows.where(col("image_label").isNotNull()).select(
        *file_key, lit("image").alias("kind"), col("image_label").alias("label")
    )
    # Deduplicate boxes, since an image with multiple labels repeats them in each of its rows.
    boxes = rows.select(*file_key, inline("object_labels")).distinct()
    boxes = boxes.select(
        *file_key, lit("object").alias("kind"), "label", *box_columns(col("bbox"))
    )
    return union_all(files, labels, boxes)
