"""Imports ``<split>/<class>/<image>`` directory trees as hub datasets."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat_ws,
    get,
    isnull,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from pixelferry.functions.names import MAX_NAME_BYTES, has_image_suffix
from pixelferry.model import DatasetSpec, Hub
from pixelferry.operators.positions import with_sorted_row_index
from pixelferry.scale import broadcast_if_small, estimate_file_tasks
from pixelferry.sinks.tables import save_table
from pixelferry.sinks.versions import VersionedOutput
from pixelferry.sources.folders import list_files, with_content
from pixelferry.sources.hub_folders import path_in_dataset, read_hub_folders, split_rank
from pixelferry.storage import Folder


@dataclass(frozen=True)
class ImportResult:
    """The result of a class folder import.

    Attributes:
        folder: The run's output folder.
        hub: The imported datasets, read back from ``folder``.
        left_out: The skipped files, each with the reason.
    """

    folder: str
    hub: Hub
    left_out: DataFrame


def import_class_folders(
    spark: SparkSession,
    root: str,
    trees: Sequence[str] | Mapping[str, str],
    output: str,
) -> ImportResult:
    """Write each tree as a classification dataset partitioned by split, without decoding images.

    Class ids are assigned to non-empty classes in sorted name order, and the names are stored in
    each file's schema metadata. Rows are ordered by split, then by ``<class>/<image>``. Only the
    file listing is sorted; each image is read by the task that writes it.

    Args:
        trees: Folders under ``root``, or a mapping from dataset id to folder.
    """
    folders = trees if isinstance(trees, Mapping) else {tree: tree for tree in trees}
    segments = F.split(path_in_dataset(folders), "/")
    split, label_name, filename = (get(segments, index) for index in range(3))
    skip_reason = (
        when(size(segments) != 3, "not_in_a_class_folder")
        .when(filename.startswith("."), "hidden")
        .when(~has_image_suffix(filename), "no_image_suffix")
    )
    files = list_files(spark, root, folders, fan_out_levels=2).withColumn(
        "reason", skip_reason
    )
    sort_key = struct(split_rank(split), split, concat_ws("/", label_name, filename))
    images = files.where(isnull("reason")).withColumns(
        {
            "split": split,
            "label_name": label_name,
            "filename": filename,
            "order": sort_key,
        }
    )
    label = (
        row_number().over(Window.partitionBy("dataset_id").orderBy("label_name")) - 1
    )
    classes = images.select("dataset_id", "label_name").distinct()

    with VersionedOutput(spark, output).write() as folder:
        skipped_files = files.select("dataset_id", "path", "reason").dropna()
        skipped_files = save_table(skipped_files, f"{folder}/left_out")
        classes = save_table(
            classes.withColumn("label", label.cast("long")), f"{folder}/classes"
        )
        names_by_dataset = classes.groupBy("dataset_id").agg(
            sort_array(collect_list("label_name"))
        )
        class_names = dict(names_by_dataset.collect())
        rows = (
            with_sorted_row_index(images, "dataset_id", "order", "row_id")
            .join(broadcast_if_small(classes), ["dataset_id", "label_name"])
            .select("dataset_id", "split", "row_id", "label", "filename", "path")
            .repartitionByRange(estimate_file_tasks(images), "dataset_id", "row_id")
            .sortWithinPartitions("dataset_id", "row_id")
        )
        output_folders = {
            dataset_id: f"datasets/{folders[dataset_id]}" for dataset_id in class_names
        }
        _write_splits(with_content(rows, root), folder, output_folders, class_names)
    specs = [DatasetSpec(dataset_id, label_key="label") for dataset_id in class_names]
    return ImportResult(
        folder, read_hub_folders(spark, folder, specs, output_folders), skipped_files
    )


def _write_splits(
    rows: DataFrame,
    root: str,
    folders: Mapping[str, str],
    class_names: Mapping[str, list[str]],
) -> None:
    """Write one Parquet file per dataset split in each partition, named after its first row id."""

    def slice_by_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = zip(batch["dataset_id"].to_pylist(), batch["split"].to_pylist())
            for key, group in groupby(keys):
                n_rows = len(list(group))
                yield key, batch[:n_rows]
                batch = batch[n_rows:]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(root)
        for (dataset_id, split), group in groupby(
            slice_by_split(batches), lambda item: item[0]
        ):
            _, first_batch = next(group)
            features = {
                "label": {"names": class_names[dataset_id], "_type": "ClassLabel"}
            }
            metadata = {"features": json.dumps({"info": {"features": features}})}
            schema = _to_hub_batch(first_batch).schema.with_metadata(metadata)
            file_path = f"{_split_folder_name(split)}/{first_batch['row_id'][0].as_py():012d}.parquet"
            with (
                folder.create(f"{folders[dataset_id]}/{file_path}") as sink,
                pq.ParquetWriter(sink, schema) as writer,
            ):
                writer.write_batch(_to_hub_batch(first_batch))
                for _, batch in group:
                    writer.write_batch(_to_hub_batch(batch))
            yield first_batch.select(["row_id"])[:1]

    rows.mapInArrow(write_partition, "row_id long").count()


def _to_hub_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    image = pa.StructArray.from_arrays(
        [batch["content"], batch["filename"]], ["bytes", "path"]
    )
    return pa.record_batch({"image": image, "label": batch["label"]})


def _split_folder_name(split: str) -> str:
    encoded = f"split={quote(split, safe='')}"
    return encoded if len(encoded) <= MAX_NAME_BYTES else split
