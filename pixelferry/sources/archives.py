"""Reads tar archives into member rows and parses their annotation files into annotation rows."""

from __future__ import annotations

import hashlib
import io
import posixpath
import tarfile
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelferry.functions.names import has_image_suffix
from pixelferry.scale import repartition_by_bytes, repartition_if_small
from pixelferry.schemas import (
    ANNOTATION_COLUMNS,
    ANNOTATION_FILES,
    BINARY,
    BOOLEAN,
    BOX_COLUMNS,
    DOUBLE,
    INT,
    LONG,
    STRING,
    extend_struct,
    make_struct,
)
from pixelferry.sources.expansion import (
    BatchTransform,
    expand_rows,
    build_expansion_transform,
)
from pixelferry.storage import open_file

ARCHIVE_ROW_INDEX = -1
# Jobs that only copy or hash members stream them in chunks above this size.
STREAMING_THRESHOLD_BYTES = 2**26

_MEMBER_SCHEMA = make_struct(
    member_index=INT,
    member_name=STRING,
    n_bytes=LONG,
    is_last=BOOLEAN,
    names_folder=BOOLEAN,
    archive_problem=STRING,
    content=BINARY,
    streamed=make_struct(location=STRING, offset=LONG, md5=STRING),
)
_ANNOTATION_SCHEMA = make_struct(
    table_problem=STRING,
    row_index=LONG,
    filename=STRING,
    **dict.fromkeys(BOX_COLUMNS, DOUBLE),
    label=STRING,
)
_MAX_CELL_BYTES = 2**31 - 2**20
_ANNOTATION_BATCH_ROWS = 4_096
# Cap the files per batch: each allocates its own buffers, which use memory even for a few rows.
_ANNOTATION_BATCH_FILES = 128


def read_archive_members(
    archives_df: DataFrame,
    names_to_load: Collection[str] | None = None,
    max_content_bytes: int = _MAX_CELL_BYTES,
) -> DataFrame:
    """Return one row per archive, then one per regular file in it. Other columns pass through.

    Each archive is read from ``content`` or, if that column is absent, streamed from ``location``
    regardless of its size. Streamed archives are partitioned by ``file_bytes``; without that
    column, each archive gets its own task.

    The archive-level row has ``member_index`` -1, and an ``archive_problem`` if the tar is invalid
    or truncated; a corrupt archive produces no member rows. Files are indexed from 0, and one
    leading ``./`` is stripped from ``member_name``. ``is_last`` marks the last occurrence of each
    name, which takes precedence over duplicates. ``names_folder`` marks a member whose name is
    also a parent folder of another member.

    Args:
        names_to_load: Populate ``content`` only for members with these names, and skip reading
            the others.
        max_content_bytes: In a streamed archive, larger members have null ``content``. Their
            ``streamed`` struct holds the checksum, and the location and offset to pass to
            :func:`open_member`.
    """
    partitioned_df, source_col, read_members = _prepare_member_reader(
        archives_df, names_to_load, max_content_bytes
    )
    return expand_rows(partitioned_df, [source_col], read_members, _MEMBER_SCHEMA)


@contextmanager
def open_member(location: str, offset: int) -> Iterator[BinaryIO]:
    """Stream the member whose header starts at ``offset`` in the tar at ``location``."""
    with open_file(location) as source:
        source.seek(offset)
        tar = tarfile.open(fileobj=source, mode="r:")
        yield tar.extractfile(tar.next())


def member_md5() -> Column:
    """Return a member's MD5 checksum, whether its content is inline or streamed."""
    return coalesce(F.md5("content"), "streamed.md5")


def is_broken_archive() -> Column:
    """Return whether a row represents an unreadable archive."""
    return col("archive_problem").isNotNull()


def is_bundled_image() -> Column:
    """Return whether the store would load a member: a root-level file with an image suffix."""
    name = col("member_name")
    return col("is_last") & has_image_suffix(name) & ~name.contains("/")


def annotation_kind() -> Column:
    """Return ``image`` or ``object`` if a member is an annotation file, otherwise null."""
    kinds = [
        when(col("member_name") == name, kind)
        for kind, name in ANNOTATION_FILES.items()
    ]
    return when(col("is_last"), coalesce(*kinds))


def with_annotation_rows(files_df: DataFrame) -> DataFrame:
    """Add the parsed rows of each annotation file, in the same pass that finds the file.

    ``files_df`` must have ``content`` or ``location``, plus the annotation ``kind``, which is null
    for other files. Every input row is returned once, with a null ``row_index`` and without its
    content. If the file is unreadable or has a missing or mistyped column, that row has a
    ``table_problem``. Otherwise it is repeated for each annotation, with numeric coordinates cast
    to double.
    """
    source_col = "content" if "content" in files_df.columns else "location"
    files_df = files_df.withColumn(
        source_col, when(col("kind").isNotNull(), col(source_col))
    )
    return files_df.mapInArrow(
        *_build_annotation_transform(files_df.schema, source_col)
    )


def read_archive_entries(
    archives_df: DataFrame, kinds: Collection[str] = tuple(ANNOTATION_FILES)
) -> DataFrame:
    """Return rows for archives, their members and their annotations, without image bytes.

    A single Python worker per task both scans the tars and parses the annotation files of the
    given ``kinds``, so those files never accumulate in buffers between two workers.
    """
    kind_by_name = {ANNOTATION_FILES[kind]: kind for kind in kinds}
    partitioned_df, source_col, read_members = _prepare_member_reader(
        archives_df, kind_by_name, _MAX_CELL_BYTES
    )

    def read_members_with_kind(archive: bytes | str | None) -> Iterator[tuple]:
        for index, name, size, is_last, *rest in read_members(archive):
            yield index, name, size, is_last, *rest, (
                kind_by_name.get(name) if is_last else None
            )

    scan_archives, file_schema = build_expansion_transform(
        partitioned_df,
        [source_col],
        read_members_with_kind,
        extend_struct(_MEMBER_SCHEMA, kind=STRING),
    )
    parse_annotations, entry_schema = _build_annotation_transform(
        file_schema, "content"
    )
    return partitioned_df.mapInArrow(
        lambda batches: parse_annotations(scan_archives(batches)), entry_schema
    )


def is_annotation() -> Column:
    """Return whether an entry is an annotation row rather than an archive or member row."""
    return col("row_index").isNotNull()


def select_entry_errors(entries_df: DataFrame) -> DataFrame:
    """Return the corrupt archives and rejected annotation files, each with its ``reason``."""
    reason = coalesce("archive_problem", "table_problem").alias("reason")
    return entries_df.select("archive_path", "member_name", reason).dropna(
        subset="reason"
    )


def _prepare_member_reader(
    archives_df: DataFrame, names_to_load: Collection[str] | None, max_bytes: int
) -> tuple[DataFrame, str, Callable[..., Iterator[tuple]]]:
    """Return the repartitioned archives, their source column name and a member reader function."""

    def read_from_content(content: bytes | None) -> Iterator[tuple]:
        return _iter_members(io.BytesIO(content), None, names_to_load, _MAX_CELL_BYTES)

    def read_from_location(location: str) -> Iterator[tuple]:
        with open_file(location) as source:
            yield from _iter_members(source, location, names_to_load, max_bytes)

    if "content" in archives_df.columns:
        return repartition_if_small(archives_df), "content", read_from_content
    if "file_bytes" not in archives_df.columns:
        archives_df = archives_df.withColumn("file_bytes", lit(None).cast("long"))
    return (
        repartition_by_bytes(archives_df).drop("file_bytes"),
        "location",
        read_from_location,
    )


def _iter_members(
    source: BinaryIO,
    location: str | None,
    names_to_load: Collection[str] | None,
    max_bytes: int,
) -> Iterator[tuple]:
    try:
        tar = _open_validated_tar(source)
    except (tarfile.TarError, ValueError, OverflowError) as error:
        yield ARCHIVE_ROW_INDEX, None, None, False, False, f"broken archive: {error}", None, None
        return
    yield ARCHIVE_ROW_INDEX, None, None, False, False, None, None, None

    files = [member for member in tar if member.isfile()]
    names = [member.name.removeprefix("./") for member in files]
    last_index_by_name = {name: index for index, name in enumerate(names)}
    folders = set()
    for name in names:
        while (name := posixpath.dirname(name)) not in folders:
            folders.add(name)
    for index, (name, member) in enumerate(zip(names, files)):
        should_load = names_to_load is None or name in names_to_load
        content = streamed = None
        if should_load and member.size <= max_bytes:
            content = tar.extractfile(member).read()
        elif should_load and location:
            md5 = hashlib.file_digest(tar.extractfile(member), "md5").hexdigest()
            streamed = location, member.offset, md5
        is_last = last_index_by_name[name] == index
        yield index, name, member.size, is_last, name in folders, None, content, streamed


def _open_validated_tar(source: BinaryIO) -> tarfile.TarFile:
    """Open a tar and validate all headers up front, so a corrupt archive emits no members."""
    tar = tarfile.open(
        fileobj=source, mode="r:", encoding="utf-8", errors="backslashreplace"
    )
    archive_size = source.seek(0, io.SEEK_END)
    for member in tar:
        if tar.offset > archive_size:
            raise tarfile.ReadError(f"it ends inside {member.name}")
        if member.size not in range(2**63):
            raise tarfile.ReadError(f"{member.name} has an impossible size")
    # tarfile treats a truncated or corrupt header as the end of the archive.
    source.seek(tar.offset)
    if any(source.read(tarfile.BLOCKSIZE)):
        raise tarfile.ReadError("it has a cut or garbled header")
    return tar


def _build_annotation_transform(
    input_schema: StructType, source_col: str
) -> tuple[BatchTransform, StructType]:
    """Return the batch transform used by :func:`with_annotation_rows` and its output schema."""
    added_schema = to_arrow_schema(_ANNOTATION_SCHEMA)

    def parse_annotations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = pa.table(batch.drop_columns([source_col]))
            for tables in _iter_annotation_chunks(batch, source_col):
                rows = pa.concat_tables(
                    [added_schema.empty_table(), *tables], promote_options="default"
                )
                columns = (
                    passthrough.take(rows["origin"]).columns
                    + rows.select(added_schema.names).columns
                )
                result = pa.table(
                    columns, names=passthrough.column_names + added_schema.names
                )
                yield from result.combine_chunks().to_batches()

    return parse_annotations, StructType(
        [
            *(field for field in input_schema if field.name != source_col),
            *_ANNOTATION_SCHEMA,
        ]
    )


def _iter_annotation_chunks(
    files: pa.RecordBatch, source_col: str
) -> Iterator[list[pa.Table]]:
    """Yield a batch's annotations, then one row per file. ``origin`` is the file's row index."""
    errors: list[str | None] = [None] * files.num_rows
    pending, n_pending = [], 0
    for file_index, kind in enumerate(files["kind"].to_pylist()):
        if kind is None:
            continue
        source_value = files[source_col][file_index].as_py()
        # Open outside the try block: failing to open is a storage error and must fail the task.
        stream = (
            pa.BufferReader(source_value or b"")
            if source_col == "content"
            else open_file(source_value)
        )
        try:
            if source_value is None:
                raise ValueError(
                    "it is too large for a row; unpack the archive to read it"
                )
            tables = _read_annotations(stream, kind)
        except (OSError, ValueError, TypeError, NotImplementedError) as error:
            errors[file_index] = f"rejected annotation file: {error}"
            continue
        for table in tables:
            pending.append(
                table.append_column("origin", pa.repeat(file_index, table.num_rows))
            )
            n_pending += table.num_rows
            if (
                n_pending >= _ANNOTATION_BATCH_ROWS
                or len(pending) == _ANNOTATION_BATCH_FILES
            ):
                yield pending
                pending, n_pending = [], 0
    yield [
        *pending,
        pa.table({"origin": np.arange(files.num_rows), "table_problem": errors}),
    ]


def _read_annotations(source: BinaryIO, kind: str) -> Iterable[pa.Table]:
    """Return a file's rows in batches, raising up front if any part of the file is unreadable."""
    column_names = list(ANNOTATION_COLUMNS[kind])
    parquet_file = pq.ParquetFile(source)
    file_schema = parquet_file.schema_arrow
    missing = [name for name in column_names if file_schema.get_field_index(name) < 0]
    if missing:
        raise ValueError(f"it lacks {', '.join(missing)}")
    mistyped = [
        name
        for name in column_names
        if not _has_compatible_type(file_schema.field(name))
    ]
    if mistyped:
        raise ValueError(f"it has the wrong type for {', '.join(mistyped)}")
    if parquet_file.metadata.num_rows <= _ANNOTATION_BATCH_ROWS:
        return list(_iter_typed_batches(parquet_file, column_names))
    # Read large files twice, to validate and then to emit, rather than holding them in memory.
    deque(_iter_typed_batches(parquet_file, column_names), maxlen=0)
    return _iter_typed_batches(parquet_file, column_names)


def _has_compatible_type(field: pa.Field) -> bool:
    dtype = field.type.value_type if pa.types.is_dictionary(field.type) else field.type
    if field.name in BOX_COLUMNS:
        return (
            pa.types.is_integer(dtype)
            or pa.types.is_floating(dtype)
            or dtype == pa.null()
        )
    return dtype in (pa.string(), pa.large_string(), pa.string_view(), pa.null())


def _iter_typed_batches(
    parquet_file: pq.ParquetFile, column_names: list[str]
) -> Iterator[pa.Table]:
    start = 0
    for batch in parquet_file.iter_batches(
        _ANNOTATION_BATCH_ROWS, columns=column_names, use_threads=False
    ):
        batch.validate(full=True)
        columns = {"row_index": np.arange(start, start + batch.num_rows)}
        for name in column_names:
            if name in BOX_COLUMNS:
                columns[name] = batch[name].cast(pa.float64(), safe=False)
            else:
                columns[name] = batch[name].cast(pa.string())
        yield pa.table(columns)
        start += batch.num_rows
