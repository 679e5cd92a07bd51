"""Pack files into tar archives without decoding them."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct

from pixelferry.jobs.prepare import PrepareResult, write_row_status
from pixelferry.model import FILE_KEY
from pixelferry.operators import preparation
from pixelferry.operators.annotations import missing_files
from pixelferry.scale import broadcast_if_small
from pixelferry.schemas import ANNOTATION_FILES, BOX_COLUMNS
from pixelferry.session import run_concurrently, limit_arrow_batch_size
from pixelferry.sinks.tables import save_splits, save_table
from pixelferry.sinks.tar_shards import ShardSize, write_tar_shards_lazily
from pixelferry.sinks.versions import VersionedOutput


@dataclass(frozen=True)
class PackResult:
    """Output ``folder``, tar ``archives`` and ``unmatched_boxes`` (boxes whose file is missing)."""

    folder: str
    archives: DataFrame
    unmatched_boxes: DataFrame


def pack_folders(
    files: DataFrame, boxes: DataFrame, output: str, shard_size: ShardSize = ShardSize()
) -> PackResult:
    """Pack each folder into tar shards, each containing the box annotations for its files.

    Input files with the same name as the box annotation file are skipped, since each shard
    generates its own.
    """
    spark = files.sparkSession
    files = files.where(col("filename") != ANNOTATION_FILES["object"])
    with limit_arrow_batch_size(spark), VersionedOutput(
        spark, output
    ).write() as folder:
        missing = save_table(missing_files(boxes, files), f"{folder}/missing_files")
        missing = broadcast_if_small(missing)
        annotations = boxes.join(missing, FILE_KEY, "anti").withColumns(
            {"kind": lit("object"), "ordinal": struct(*BOX_COLUMNS, "label")}
        )
        annotated = files.withColumn("kinds", lit(["object"]))
        shards = write_tar_shards_lazily(
            annotated, annotations, folder, shard_size, prefix="shards/"
        )
        saved_tables = run_concurrently(
            spark,
            lambda: save_table(shards, f"{folder}/archives"),
            lambda: save_table(
                boxes.join(missing, FILE_KEY, "semi"), f"{folder}/unmatched_boxes"
            ),
        )
        return PackResult(folder, *saved_tables)


def copy_splits(
    rows: DataFrame,
    output: str,
    shard_size: ShardSize = ShardSize(),
    *,
    is_scan: bool = False,
) -> PrepareResult:
    """Copy each hub dataset's images to a folder and tar shards, keeping the original file names.

    The rows are also written to the ``splits`` table, partitioned by dataset and split, with the
    columns ``image_filename``, ``image`` and ``label``.

    Args:
        is_scan: Whether ``rows`` is a direct Parquet scan with unmodified columns. If so, the saved
            rows can be selected without an intermediate copy, even when many rows are excluded.
    """
    spark = rows.sparkSession
    split_rows = rows.select(
        col("image.path").alias("image_filename"),
        "image",
        "label",
        "dataset_id",
        "split",
    )

    def copy_files() -> PrepareResult:
        validated = preparation.assign_original_filenames(rows).drop("content")
        prepared = write_row_status(validated, None, folder)
        saved = preparation.select_saved_rows(
            rows, prepared.rows, "image", is_scan=is_scan
        )
        no_annotations = array().cast("array<string>")
        shards = write_tar_shards_lazily(
            preparation.assign_original_filenames(saved).withColumn(
                "kinds", no_annotations
            ),
            None,
            folder,
            shard_size,
            inventory=prepared.rows.where(preparation.is_saved()),
            keep_unpacked=True,
        )
        return replace(prepared, archives=save_table(shards, f"{folder}/archives"))

    with limit_arrow_batch_size(spark), VersionedOutput(
        spark, output
    ).write() as folder:
        return run_concurrently(
            spark, copy_files, lambda: save_splits(split_rows, f"{folder}/splits")
        )[0]
