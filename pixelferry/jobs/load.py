"""Load tar bundles into image and label tables that follow the store schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    rint,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from pixelferry import schemas
from pixelferry.functions.names import join_path, deterministic_uuid
from pixelferry.model import IMAGE_LABEL, OBJECT_LABEL, Store
from pixelferry.scale import broadcast_if_small
from pixelferry.schemas import DOUBLE, LONG, STRING, extend_struct, make_struct
from pixelferry.session import run_concurrently, scratch_folder, limit_arrow_batch_size
from pixelferry.sinks.kept_tables import KeptTables, Table
from pixelferry.sinks.tables import save_and_count
from pixelferry.sources import archives as tars
from pixelferry.sources.tables import empty_table

IMAGES = Table(
    "images",
    extend_struct(
        schemas.STORE_IMAGES,
        dataset_name=STRING,
        filename=STRING,
        archive_path=STRING,
        n_uploads=LONG,
        n_bytes=LONG,
    ),
    key=("id",),
)
# The store uses integer pixel coordinates; ``exact_box`` preserves the unrounded values.
LABELS = Table(
    "labels",
    extend_struct(
        schemas.STORE_LABELS, exact_box=ArrayType(DOUBLE), archive_path=STRING
    ),
)
LOADED_ARCHIVES = Table("archives", make_struct(archive_path=STRING))
QUARANTINE = Table(
    "quarantine", make_struct(archive_path=STRING, member_name=STRING, reason=STRING)
)

_FILE_KEY = ["dataset_name", "filename"]


def store_dataset_id(dataset_name: Column) -> Column:
    """Derive a deterministic store dataset id from the dataset name."""
    return deterministic_uuid(dataset_name)


def load_archives(archives: DataFrame, output: str) -> None:
    """Merge archives into the tables at ``output`` in a single commit.

    The latest upload of a file replaces earlier uploads and their labels, regardless of load
    order. Archive paths that have already been loaded are skipped.
    """
    spark = archives.sparkSession
    tables = _open_tables(spark, output)
    if tables.output.folders():
        loaded_archives = broadcast_if_small(tables.read(LOADED_ARCHIVES))
        archives = archives.join(loaded_archives, "archive_path", "anti")
    is_archive = col("member_index") == tars.ARCHIVE_ROW_INDEX
    with limit_arrow_batch_size(spark), scratch_folder(spark, "load") as scratch:
        entries = tars.read_archive_entries(archives)
        entries, n_archives = save_and_count(entries, f"{scratch}/entries", is_archive)
        if not n_archives:
            return
        images = _merge_uploads(entries, tables.read(IMAGES))
        with tables.update() as folder:
            run_concurrently(
                spark,
                lambda: LABELS.put(
                    _get_latest_labels(entries, IMAGES.put(images, folder)), folder
                ),
                lambda: LOADED_ARCHIVES.put(entries.where(is_archive), folder),
                lambda: QUARANTINE.put(tars.select_entry_errors(entries), folder),
            )


def read_loaded_store(spark: SparkSession, output: str) -> Store:
    """Read the loaded images and the labels of their latest uploads. The issue tables are empty."""
    tables = _open_tables(spark, output)
    images = tables.read(IMAGES)
    latest = images.select(col("id").alias("image_id"), "archive_path")
    labels = (
        tables.read(LABELS)
        .join(latest, latest.columns, "semi")
        .select(LABELS.schema.names)
    )
    issues = empty_table(spark, schemas.STORE_IMAGE_ISSUES)
    return Store(images, labels, issues, empty_table(spark, schemas.STORE_ISSUE_TYPE))


def summarize_loaded_files(store: Store) -> DataFrame:
    """Return each loaded image with its source archive, image labels and box count."""
    label_name = when(col("type") == IMAGE_LABEL, col("category_display_name"))
    labels = store.labels.groupBy(col("image_id").alias("id")).agg(
        sort_array(collect_list(label_name)).alias("image_labels"),
        count_if(col("type") == OBJECT_LABEL).alias("n_boxes"),
    )
    return store.images.join(labels, "id", "left").select(
        *_FILE_KEY,
        "archive_path",
        "n_uploads",
        "n_bytes",
        coalesce("image_labels", array()).alias("image_labels"),
        coalesce("n_boxes", lit(0)).alias("n_boxes"),
    )


def _open_tables(spark: SparkSession, output: str) -> KeptTables:
    return KeptTables(spark, output, IMAGES, LABELS, LOADED_ARCHIVES, QUARANTINE)


def _merge_uploads(entries: DataFrame, existing_images: DataFrame) -> DataFrame:
    """Build the image rows to upsert, keeping each file's latest upload, whether new or existing."""
    uploads = entries.where(tars.is_bundled_image()).select(
        "dataset_name",
        col("member_name").alias("filename"),
        col("uploaded_at").alias("created_at"),
        "archive_path",
        "n_bytes",
        lit(1).alias("n_uploads"),
    )
    previous = existing_images.join(
        uploads.select(_FILE_KEY), _FILE_KEY, "semi"
    ).select(uploads.columns)
    merged = (
        uploads.unionByName(previous)
        .groupBy(_FILE_KEY)
        .agg(
            F.max(struct("created_at", "archive_path", "n_bytes")).alias("latest"),
            F.sum("n_uploads").alias("n_uploads"),
        )
        .select(*_FILE_KEY, "n_uploads", "latest.*")
    )
    uri = join_path(col("archive_path"), col("filename"))
    return merged.withColumns(
        {
            "id": deterministic_uuid(*map(col, _FILE_KEY)),
            "dataset_id": store_dataset_id(col("dataset_name")),
            "original_uri": uri,
            "image_uri": uri,
        }
    )


def _get_latest_labels(entries: DataFrame, images: DataFrame) -> DataFrame:
    """Build label rows from the annotation entries that belong to each image's latest upload."""
    image_keys = images.select(
        "archive_path", "filename", "dataset_id", col("id").alias("image_id")
    )
    is_box = col("kind") == "object"
    rounded_coords = [rint(name).try_cast("long") for name in schemas.BOX_COLUMNS]
    return (
        entries.where(tars.is_annotation())
        .join(image_keys, ["archive_path", "filename"])
        .withColumns(
            {
                "id": deterministic_uuid(
                    col("archive_path"), col("kind"), col("row_index")
                ),
                "type": when(is_box, OBJECT_LABEL).otherwise(IMAGE_LABEL),
                "category_display_name": col("label"),
                "bounding_box": when(is_box, array(rounded_coords)),
                "exact_box": when(is_box, array(*schemas.BOX_COLUMNS)),
                "source": lit("user"),
                "created_at": col("uploaded_at"),
            }
        )
    )
