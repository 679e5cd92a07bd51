"""Exports hub datasets as tar bundles of JPEG files and annotation tables, ready for the store."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bit_xor,
    col,
    count,
    count_if,
    least,
    lit,
    md5,
    struct,
    to_json,
    when,
    xxhash64,
)

from pixelferry.functions.images import DEFAULT_JPEG_QUALITY
from pixelferry.jobs.prepare import (
    PrepareResult,
    converting,
    write_row_status,
    write_settings,
)
from pixelferry.model import Hub
from pixelferry.operators import preparation
from pixelferry.operators.annotations import bundle_annotations
from pixelferry.operators.dataset_settings import resolve_folders, requests_boxes
from pixelferry.scale import repartition_if_small
from pixelferry.schemas import HUB_DATASETS, HUB_IMAGES, LONG, STRING, make_struct
from pixelferry.session import scratch_folder, limit_arrow_batch_size
from pixelferry.sinks.kept_tables import KeptTables, Table
from pixelferry.sinks.tables import save_table
from pixelferry.sinks.tar_shards import ShardSize, write_tar_shards_lazily
from pixelferry.sinks.versions import VersionedOutput

logger = logging.getLogger(__name__)

MANIFEST = Table(
    "manifest",
    make_struct(
        dataset_id=STRING,
        n_rejected=LONG,
        n_files=LONG,
        n_image_annotations=LONG,
        n_object_annotations=LONG,
        upload_name=STRING,
        problem=STRING,
        run_folder=STRING,
        folder=STRING,
        fingerprint=STRING,
    ),
    key=("dataset_id",),
)
_VERSION_KEY = ["dataset_id", "fingerprint"]


@dataclass(frozen=True)
class ExportOptions:
    """Options for exporting bundles.

    Attributes:
        quality: JPEG quality, 1 to 100.
        shard_size: Size limit at which a dataset rolls over to a new tar shard.
        keep_unpacked: Also keep each dataset's images and annotations unpacked in its folder.
        rename_collisions: Save every row under a unique file name. By default, rows with the same
            name share the last row's image, which receives the annotations of all those rows.
        annotated_only: Skip datasets whose bundles would have no annotation file.
    """

    quality: int = DEFAULT_JPEG_QUALITY
    shard_size: ShardSize = ShardSize()
    keep_unpacked: bool = False
    rename_collisions: bool = False
    annotated_only: bool = False


def export_bundles(
    hub: Hub, output: str, options: ExportOptions = ExportOptions()
) -> PrepareResult:
    """Export each dataset to its own tar shards, replacing the previous contents of ``output``.

    Each tar holds images at its root and the annotation files for exactly those images, so it
    can be uploaded independently.
    """
    with VersionedOutput(hub.rows.sparkSession, output).write() as folder:
        return _export_to_folder(hub, folder, options)


def export_many(
    hub: Hub,
    output: str,
    options: ExportOptions = ExportOptions(keep_unpacked=True),
    *,
    images_per_commit: int = 5_000_000,
    resume: bool = True,
) -> DataFrame:
    """Export many datasets in resumable stages and return the manifest.

    Datasets are added to a stage until it reaches ``images_per_commit`` images, then committed
    together with their manifest rows. A dataset's bundles are written to ``run_folder/folder``.

    Args:
        hub: The datasets to export. Build it with ``read_hub_folders`` or ``hub_from_frames`` from
            a list of specs, each giving that dataset's column names.
        resume: Skip datasets already exported to ``output`` with the same arguments and rows.
    """
    spark = hub.rows.sparkSession
    tables = KeptTables(spark, output, MANIFEST, compact_after=None)
    with scratch_folder(spark, "export") as scratch:
        requested = save_table(
            _fingerprint_requests(hub, options), f"{scratch}/datasets"
        )
        resolved_hub = replace(hub, datasets=requested)
        versions = requested.select(_VERSION_KEY)
        pending = (
            requested.join(tables.read(MANIFEST), _VERSION_KEY, "anti")
            if resume
            else requested
        )
        for dataset_ids in _split_into_stages(pending, images_per_commit):
            with tables.update() as folder:
                export_result = _export_to_folder(
                    resolved_hub.only(dataset_ids), folder, options
                )
                MANIFEST.put(
                    _build_manifest(export_result).join(versions, "dataset_id"), folder
                )
            logger.info("exported %d datasets to %s", len(dataset_ids), folder)
    return tables.read(MANIFEST).join(hub.datasets, "dataset_id", "semi")


def _export_to_folder(hub: Hub, folder: str, options: ExportOptions) -> PrepareResult:
    # Clear the category names if boxes are not requested, so invalid categories can't reject images.
    bbox_label_names = when(requests_boxes(), col("bbox_label_names"))
    hub = replace(
        hub, datasets=hub.datasets.withColumn("bbox_label_names", bbox_label_names)
    )
    settings = write_settings(hub, folder)
    rows = repartition_if_small(hub.rows)
    if options.rename_collisions:
        rows = preparation.clear_duplicate_paths(rows)
    selected_datasets = (
        settings.where("has_classes OR has_boxes")
        if options.annotated_only
        else settings
    )
    labelled = preparation.resolve_labels(rows, selected_datasets)
    annotation_kinds = array(
        when(col("has_classes"), "image"), when(col("has_boxes"), "object")
    )
    with converting(labelled, options.quality) as converted:
        prepared = write_row_status(converted, settings, folder)
        required_cols = ("folder", "filename", "jpeg", "has_classes", "has_boxes")
        files = preparation.select_saved_rows(
            converted, prepared.rows, *required_cols
        ).withColumns(
            {"content": col("jpeg"), "kinds": array_compact(annotation_kinds)}
        )
        shards = write_tar_shards_lazily(
            files,
            bundle_annotations(prepared.rows),
            folder,
            options.shard_size,
            inventory=prepared.rows.where(preparation.is_saved()),
            keep_unpacked=options.keep_unpacked,
        )
        dataset_folders = settings.select("dataset_id", "upload_name", "folder")
        with limit_arrow_batch_size(shards.sparkSession):
            archives = save_table(
                shards.join(dataset_folders, "folder", "left"), f"{folder}/archives"
            )
    return replace(prepared, archives=archives)


def _fingerprint_requests(hub: Hub, options: ExportOptions) -> DataFrame:
    """Resolve dataset folders; add ``n_images`` and a ``fingerprint`` of all export inputs."""
    content_stats = hub.rows.groupBy("dataset_id").agg(
        count("*").alias("n_images"),
        bit_xor(xxhash64(*HUB_IMAGES.names)).alias("digest"),
    )
    inputs = struct(
        *HUB_DATASETS.names, "subfolder", "n_images", "digest", lit(repr(options))
    )
    requested = resolve_folders(hub.datasets).join(content_stats, "dataset_id", "left")
    return requested.withColumn("fingerprint", md5(to_json(inputs))).fillna(
        {"n_images": 0}
    )


def _split_into_stages(
    pending: DataFrame, images_per_commit: int
) -> Iterator[list[str]]:
    """Yield the dataset ids of each stage. Only ids and image counts are collected to the driver."""
    stage, n_images = [], 0
    for dataset_id, dataset_size in sorted(
        pending.select("dataset_id", "n_images").collect()
    ):
        stage.append(dataset_id)
        n_images += dataset_size
        if n_images >= images_per_commit:
            yield stage
            stage, n_images = [], 0
    if stage:
        yield stage


def _build_manifest(export_result: PrepareResult) -> DataFrame:
    accepted = preparation.is_accepted()
    n_pairs = least(array_size("objects.bbox"), array_size("objects.category"))
    counts = export_result.rows.groupBy("dataset_id").agg(
        count_if(~accepted).alias("n_rejected"),
        count_if(preparation.is_saved()).alias("n_files"),
        count_if(accepted & col("has_classes")).alias("n_image_annotations"),
        F.sum(when(accepted & col("has_boxes"), n_pairs)).alias("n_object_annotations"),
    )
    manifest = export_result.datasets.join(counts, "dataset_id", "left").fillna(0)
    return manifest.withColumn("run_folder", lit(export_result.folder))
