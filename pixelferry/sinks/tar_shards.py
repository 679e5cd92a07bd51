"""Writes files to uncompressed tar shards, each with the annotations for only its own files."""

from __future__ import annotations

import math
import tarfile
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from pixelferry.schemas import (
    ANNOTATION_COLUMNS,
    ANNOTATION_FILES,
    BOX_COLUMNS,
    LONG,
    STRING,
    make_struct,
)
from pixelferry.session import qualify_path, get_target_parallelism
from pixelferry.storage import Folder

SHARDS = make_struct(
    folder=STRING, shard=STRING, location=STRING, n_files=LONG, file_bytes=LONG
)

# Hash buckets fill unevenly, so leave headroom for nearly every bucket to fit in one shard.
_BUCKET_FILL_RATIO = 0.9
# Folders below this fraction of a task's load are small enough to hash partition without skew.
_HASH_LOAD_FACTOR = 1 / 16


@dataclass(frozen=True)
class ShardSize:
    """Shard size limits. A shard closes before exceeding either, but holds at least one file."""

    max_files: int = 10_000
    max_bytes: int = 2**30

    def __post_init__(self) -> None:
        if min(self.max_files, self.max_bytes) < 1:
            raise ValueError("shard limits must be positive")


def write_tar_shards_lazily(
    files_df: DataFrame,
    annotations_df: DataFrame | None,
    root: str,
    size: ShardSize = ShardSize(),
    *,
    inventory: DataFrame | None = None,
    prefix: str = "",
    keep_unpacked: bool = False,
) -> DataFrame:
    """Return one ``SHARDS`` row per shard, writing the shards under ``root`` on evaluation.

    A folder that fits in one shard is written to ``<folder>.tar``. Larger folders are hash
    bucketed by file name, so one huge folder gets the same parallelism as many small ones.
    File content is shuffled once and then streamed to storage.

    Args:
        files_df: Has ``folder``, ``filename``, ``content`` and ``kinds``, which lists the
            annotation files to include in the folder's shards even if they are empty.
        annotations_df: Has ``folder``, ``kind``, an ``ordinal`` sort key and the annotation
            columns. Each row must reference a file in ``files_df``.
        inventory: The ``folder`` of each file and, if known, its ``n_bytes``, used to plan the
            buckets. Defaults to counting the rows of ``files_df``.
        prefix: Prepended to every path to separate the shards from other output in ``root``.
        keep_unpacked: Also write the files and their annotations to ``<folder>/``.
    """
    root = qualify_path(files_df.sparkSession, root)
    bucket_plan_df, n_tasks = _plan_buckets(
        files_df if inventory is None else inventory, size
    )
    entries_df = files_df.select("folder", "filename", "content", "kinds")
    sort_cols = []
    if annotations_df is not None:
        annotation_rows_df = annotations_df.select(
            "folder", "kind", "ordinal", *ANNOTATION_COLUMNS["object"]
        )
        entries_df = entries_df.unionByName(
            annotation_rows_df, allowMissingColumns=True
        )
        sort_cols = [col("kind").asc_nulls_first(), "ordinal"]
    planned_task = floor(
        col("start") + (col("bucket") + 0.5) * col("load") / col("n_buckets")
    )
    entries_df = (
        entries_df.join(broadcast(bucket_plan_df), "folder", "left")
        .fillna({"n_buckets": 1})
        .withColumn("bucket", pmod(xxhash64("filename"), col("n_buckets")))
        .withColumn(
            "task", coalesce(planned_task.cast("int"), pmod(F.hash("folder"), n_tasks))
        )
        .drop("start", "load", "n_buckets")
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("folder", "bucket", "filename", *sort_cols)
    )
    listing_schema = to_arrow_schema(SHARDS)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _ShardPacker(_ShardConfig(Folder(root), prefix, keep_unpacked), size)
        for batch in batches:
            packer.add(batch)
        shards = [
            {**shard, "location": f"{root}/{shard['shard']}"}
            for shard in packer.finish()
        ]
        yield pa.RecordBatch.from_pylist(shards, listing_schema)

    return entries_df.mapInArrow(write_partition, SHARDS)


def _plan_buckets(files_df: DataFrame, size: ShardSize) -> tuple[DataFrame, int]:
    """Return ``n_buckets`` for each large folder, and a task count targeting one shard per task.

    Large folders are assigned consecutive task ranges of length ``load``, beginning at ``start``.
    There are at most 1 / ``_HASH_LOAD_FACTOR`` such folders per task, so the plan is always small
    enough to broadcast.
    """
    estimated_shards = count("*") / size.max_files
    if "n_bytes" in files_df.columns:
        estimated_shards = greatest(estimated_shards, F.sum("n_bytes") / size.max_bytes)
    folders_df = files_df.groupBy("folder").agg(
        least(estimated_shards, count("*")).alias("n_shards")
    )
    required_buckets = col("n_shards") / _BUCKET_FILL_RATIO
    total_buckets = folders_df.agg(F.sum(required_buckets)).first()[0] or 1
    n_tasks = max(
        get_target_parallelism(files_df.sparkSession), math.ceil(total_buckets)
    )
    n_buckets = (
        when(col("n_shards") > 1, ceil(required_buckets))
        .otherwise(1)
        .alias("n_buckets")
    )
    loads_df = folders_df.select(
        "folder", n_buckets, (required_buckets * n_tasks / total_buckets).alias("load")
    )
    large_folders = (
        loads_df.where(col("load") >= _HASH_LOAD_FACTOR).toArrow().sort_by("folder")
    )
    start_offsets = pc.subtract(
        pc.cumulative_sum(large_folders["load"]), large_folders["load"]
    )
    return (
        files_df.sparkSession.createDataFrame(
            large_folders.append_column("start", start_offsets)
        ),
        n_tasks,
    )


@dataclass(frozen=True)
class _ShardConfig:
    root: Folder
    prefix: str
    keep_unpacked: bool


class _ShardPacker:
    """Splits a partition into shards. Expects each file row to be followed by its annotations."""

    def __init__(self, target: _ShardConfig, size: ShardSize) -> None:
        self._target = target
        self._size = size
        self._shard: _ShardWriter | None = None
        self._written: list[dict] = []

    def add(self, batch: pa.RecordBatch) -> None:
        file_indices = pc.indices_nonzero(batch["content"].is_valid())
        files = (
            batch.select(["folder", "bucket", "filename", "kinds"])
            .take(file_indices)
            .to_pylist()
        )
        start = 0
        for index, file in zip(file_indices.to_pylist(), files):
            content = batch["content"][index].as_buffer()
            shard = self._shard
            same_bucket = shard and (shard.folder, shard.bucket) == (
                file["folder"],
                file["bucket"],
            )
            if not (same_bucket and shard.has_room(content, self._size)):
                self._annotate(batch.slice(start, index - start))
                start = index
                self.finish()
                part = shard.part + 1 if same_bucket else 0
                self._shard = _ShardWriter(self._target, file, part)
            self._shard.add_file(file["filename"], content)
        self._annotate(batch.slice(start))

    def finish(self) -> list[dict]:
        """Close the open shard and return the metadata of all shards written so far."""
        if self._shard:
            self._written.append(self._shard.close())
            self._shard = None
        return self._written

    def _annotate(self, entries: pa.RecordBatch) -> None:
        if self._shard:
            self._shard.add_annotations(entries)


class _ShardWriter:
    """Streams one tar shard to storage, buffering only its encoded annotation files in memory."""

    def __init__(self, target: _ShardConfig, first_file: dict, part: int) -> None:
        self.folder = first_file["folder"]
        self.bucket = first_file["bucket"]
        self.part = part
        self._number = f"{self.bucket:05d}-{part}"
        suffix = f".{self._number}.tar" if self.bucket or part else ".tar"
        self._name = target.prefix + self.folder + suffix
        self._target = target
        self._n_files = self._n_bytes = 0
        self._streams = ExitStack()
        sink = self._streams.enter_context(target.root.create(self._name))
        tar = tarfile.open(
            fileobj=sink, mode="w", format=tarfile.PAX_FORMAT, encoding="utf-8"
        )
        self._tar = self._streams.enter_context(tar)
        self._buffers = {kind: pa.BufferOutputStream() for kind in first_file["kinds"]}
        self._writers = {
            kind: pq.ParquetWriter(buffer, _annotation_schema(kind))
            for kind, buffer in self._buffers.items()
        }

    def has_room(self, content: pa.Buffer, size: ShardSize) -> bool:
        return (
            self._n_files < size.max_files
            and self._n_bytes + content.size <= size.max_bytes
        )

    def add_file(self, filename: str, content: pa.Buffer) -> None:
        self._add_member(filename, content, unpacked_as=filename)
        self._n_files += 1
        self._n_bytes += content.size

    def add_annotations(self, entries: pa.RecordBatch) -> None:
        for kind, writer in self._writers.items():
            rows = entries.filter(pc.equal(entries["kind"], kind))
            if rows.num_rows:
                writer.write_batch(rows.select(writer.schema.names).cast(writer.schema))

    def close(self) -> dict:
        for kind, writer in self._writers.items():
            writer.close()
            name = ANNOTATION_FILES[kind]
            parquet_buffer = self._buffers[kind].getvalue()
            self._add_member(
                name, parquet_buffer, unpacked_as=f"{name}/part-{self._number}.parquet"
            )
        self._streams.close()
        stats = {"n_files": self._n_files, "file_bytes": self._n_bytes}
        return {"folder": self.folder, "shard": self._name, **stats}

    def _add_member(self, name: str, content: pa.Buffer, unpacked_as: str) -> None:
        member = tarfile.TarInfo(name)
        member.size = content.size
        self._tar.addfile(member, pa.BufferReader(content))
        if self._target.keep_unpacked:
            self._target.root.write(
                f"{self._target.prefix}{self.folder}/{unpacked_as}", content
            )


def _annotation_schema(kind: str) -> pa.Schema:
    column_names = ANNOTATION_COLUMNS[kind]
    return pa.schema(
        {
            name: pa.float64() if name in BOX_COLUMNS else pa.string()
            for name in column_names
        }
    )
