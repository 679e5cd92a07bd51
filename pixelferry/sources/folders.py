"""Reads folder trees, including the empty and hidden files that Spark's ``binaryFile`` skips."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5, regexp_extract, when

from pixelferry.functions import names
from pixelferry.scale import repartition_by_bytes
from pixelferry.schemas import BINARY, BOOLEAN, LONG, STRING, make_struct
from pixelferry.session import qualify_path, get_target_parallelism
from pixelferry.sinks.tables import materialize
from pixelferry.sources.archives import with_annotation_rows
from pixelferry.sources.expansion import expand_rows
from pixelferry.storage import Folder

_ENTRY_SCHEMA = make_struct(path=STRING, is_folder=BOOLEAN, file_bytes=LONG)
_ANNOTATION_FILE_PATTERN = (
    r"(?s)\A(?:(.*)/)?(image|object)_annotations\.parquet(?:/[^/._][^/]*\.parquet)?\z"
)
# Linked files are not listed, so their sizes are unknown. Use this estimate to size partitions.
_TYPICAL_IMAGE_BYTES = 2**17


def list_files(
    spark: SparkSession,
    root: str,
    dataset_folders: Mapping[str, str] | None = None,
    *,
    fan_out_levels: int = 3,
) -> DataFrame:
    """List each file's ``path`` relative to ``root`` and its ``file_bytes``, using the executors.

    The first ``fan_out_levels`` levels are listed breadth-first, repartitioning after each level;
    deeper folders are listed recursively within their task. The listing is materialized, so later
    jobs all see the same files.

    Args:
        dataset_folders: List only these folders, adding each one's key as ``dataset_id``.
    """
    root_folder = Folder(qualify_path(spark, root))
    start_paths = {"": ""} if dataset_folders is None else dataset_folders
    for start_path in start_paths.values():
        if not root_folder.exists(start_path):
            raise FileNotFoundError(f"no folder {root}/{start_path}")

    def expand_entry(
        path: str, is_folder: bool, file_bytes: int, recursive: bool
    ) -> Iterable[tuple]:
        return (
            root_folder.list(path, recursive=recursive)
            if is_folder
            else [(path, False, file_bytes)]
        )

    columns = [
        pa.array(values, pa.string())
        for values in (list(start_paths), list(start_paths.values()))
    ]
    entries_df = spark.createDataFrame(
        pa.table(columns, ["dataset_id", "path"])
    ).withColumns({"is_folder": lit(True), "file_bytes": lit(0)})
    for level in range(fan_out_levels + 1):
        entries_df = entries_df.withColumn("to_the_end", lit(level == fan_out_levels))
        entries_df = expand_rows(
            entries_df,
            [*_ENTRY_SCHEMA.names, "to_the_end"],
            expand_entry,
            _ENTRY_SCHEMA,
        )
        entries_df = entries_df.repartition(get_target_parallelism(spark), "path")
    drop_cols = (
        ["is_folder", "dataset_id"] if dataset_folders is None else ["is_folder"]
    )
    return materialize(entries_df.where(~col("is_folder")).drop(*drop_cols), "listing")


def with_content(files_df: DataFrame, root: str) -> DataFrame:
    """Replace each file's ``path``, relative to ``root``, with its ``content``."""
    root_folder = Folder(qualify_path(files_df.sparkSession, root))
    return expand_rows(
        files_df,
        ["path"],
        lambda path: [(root_folder.read(path),)],
        make_struct(content=BINARY),
    )


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each file's relative ``folder``, ``filename`` and ``content``. Names are unescaped."""
    files_df = repartition_by_bytes(list_files(spark, root)).select(
        regexp_extract("path", r"(?s)\A(.*)/", 1).alias("folder"),
        names.path_basename(col("path")).alias("filename"),
        "path",
    )
    return with_content(files_df, root)


def find_archives(spark: SparkSession, root: str) -> DataFrame:
    """Return the relative ``archive_path``, ``location`` and size of every tar under ``root``.

    Archive jobs accept this instead of a table with ``content``, and stream each tar from storage.
    """
    archives_df = list_files(spark, root).where(col("path").endswith(".tar"))
    return archives_df.select(
        col("path").alias("archive_path"), _location_column(spark, root), "file_bytes"
    )


def read_annotation_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the annotation tables under ``root``, in the format of ``with_annotation_rows``.

    A table is either a single file or a folder of non-hidden ``.parquet`` part files. Each row
    includes its ``file_path`` and the ``folder`` containing the images it annotates.
    """
    files_df = repartition_by_bytes(
        list_files(spark, root).where(col("path").rlike(_ANNOTATION_FILE_PATTERN))
    )
    file_metadata_df = files_df.select(
        col("path").alias("file_path"),
        regexp_extract("path", _ANNOTATION_FILE_PATTERN, 1).alias("folder"),
        regexp_extract("path", _ANNOTATION_FILE_PATTERN, 2).alias("kind"),
        _location_column(spark, root),
    )
    return with_annotation_rows(file_metadata_df)


def fetch_linked_images(
    hub_df: DataFrame, root: str, subfolder: Column | None = None
) -> DataFrame:
    """Fetch the image bytes for hub rows that have only a path, and add ``source_md5``.

    The path must exactly match a file name in the row's folder; otherwise the bytes stay null.
    Files outside ``root`` are never read. Rows with inline bytes keep them and are not shuffled.

    Args:
        subfolder: Each row's folder relative to ``root``. Defaults to ``root`` itself.
    """
    root_folder = Folder(qualify_path(hub_df.sparkSession, root))

    def fetch_image(link: str | None) -> list[tuple]:
        return [
            (root_folder.read(link) if link and root_folder.holds_file(link) else None,)
        ]

    name = col("image.path")
    is_linked = col("image.bytes").isNull()
    path = name if subfolder is None else names.join_path(subfolder, name)
    linked_df = hub_df.where(is_linked).withColumns(
        {
            "link": when(
                names.is_legal_name(name) & names.is_valid_relative_path(path), path
            ),
            "file_bytes": lit(_TYPICAL_IMAGE_BYTES),
        }
    )
    fetched_df = expand_rows(
        repartition_by_bytes(linked_df),
        ["link"],
        fetch_image,
        make_struct(content=BINARY),
    )
    populated_df = fetched_df.withColumn(
        "image", col("image").withField("bytes", col("content"))
    )
    combined_df = hub_df.where(~is_linked).unionByName(
        populated_df.select(hub_df.columns)
    )
    return combined_df.withColumn("source_md5", md5("image.bytes"))


def _location_column(spark: SparkSession, root: str) -> Column:
    return names.join_path(lit(qualify_path(spark, root)), col("path")).alias(
        "location"
    )
