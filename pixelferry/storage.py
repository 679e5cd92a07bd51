"""File-level I/O on shared storage, for formats that Spark has no reader or writer for."""

from __future__ import annotations

import io
import logging
import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs

logger = logging.getLogger(__name__)

# Staging subfolder of a root, for files that are still being written.
PARTIAL_FOLDER = "_partial"

_URI_PATTERN = re.compile(r"([A-Za-z][\w+.-]*):(?://([^/]*))?(/.*|)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = {"s3", "gcs", "abfs"}
_PARALLEL_REQUESTS = 16

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def split_location(location: str) -> tuple[str, str, str]:
    """Split a location into scheme, authority and path.

    As in Spark, the path is not percent-decoded.
    """
    match = _URI_PATTERN.fullmatch(location)
    return match.groups(default="") if match else ("", "", location)


def _get_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = split_location(location)
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(path)
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if base_uri not in _filesystem_cache:
        _filesystem_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, base_path = _filesystem_cache[base_uri]
    return filesystem, base_path.rstrip("/") + path.rstrip("/")


def open_file(location: str) -> BinaryIO:
    """Open a file for buffered random access, so small reads do not each issue a request."""
    filesystem, path = _get_filesystem(location)
    buffer_size = 2**16 if filesystem.type_name == "local" else 2**23
    return io.BufferedReader(filesystem.open_input_file(path), buffer_size)


def file_size(location: str) -> int:
    filesystem, path = _get_filesystem(location)
    return filesystem.get_file_info(path).size or 0


class Entry(NamedTuple):
    """A file or folder, identified by its path relative to a root."""

    path: str
    is_folder: bool
    file_bytes: int


class Folder:
    """A root folder on a mounted disk, HDFS or an object store. Paths are confined to the root."""

    def __init__(self, location: str) -> None:
        self._system, self._root = _get_filesystem(location)
        self._made: set[str] = set()

    def list(
        self, relative_path: str = "", *, recursive: bool = False
    ) -> Iterator[Entry]:
        """Yield all entries of a subfolder, including hidden ones. Local listings are lazy."""
        path = self._path(relative_path)
        if self._system.type_name != "local":
            selector = fs.FileSelector(path, allow_not_found=True, recursive=recursive)
            for info in self._system.get_file_info(selector):
                entry_path = info.path[len(self._root) :].lstrip("/")
                yield Entry(entry_path, not info.is_file, info.size or 0)
        elif os.path.isdir(path):
            with os.scandir(path) as entries:
                for entry in entries:
                    entry_path = posixpath.join(relative_path, entry.name)
                    if entry.is_file():
                        yield Entry(entry_path, False, entry.stat().st_size)
                    elif entry.is_dir():
                        yield Entry(entry_path, True, 0)
                        yield from (
                            self.list(entry_path, recursive=True) if recursive else ()
                        )

    def exists(self, relative_path: str = "") -> bool:
        return (
            self._system.get_file_info(self._path(relative_path)).type
            != fs.FileType.NotFound
        )

    def open(self, relative_path: str) -> pa.NativeFile:
        return self._system.open_input_file(self._path(relative_path))

    def read(self, relative_path: str) -> bytes:
        with self.open(relative_path) as source:
            return source.read()

    def holds_file(self, relative_path: str) -> bool:
        """Return whether the file exists and does not resolve outside the root via a symlink."""
        path = self._path(relative_path)
        if self._system.type_name == "local":
            root_prefix = os.path.join(os.path.realpath(self._root), "")
            return os.path.isfile(path) and os.path.realpath(path).startswith(
                root_prefix
            )
        return self._system.get_file_info(path).is_file

    @contextmanager
    def create(self, relative_path: str) -> Iterator[pa.NativeFile]:
        """Stream to a temporary file and move it to the target path once it is complete.

        A failed or speculative task therefore never leaves a partial file at the target path.
        """
        target_path = self._path(relative_path)
        # Spread temporary files across subfolders to avoid directory lock contention.
        temp_path = self._path(
            f"{PARTIAL_FOLDER}/{os.getpid() % 64}/{uuid.uuid4().hex}"
        )
        self._make_parent(temp_path)
        with self._system.open_output_stream(temp_path, compression=None) as sink:
            yield sink
        self._make_parent(target_path)
        self._system.move(temp_path, target_path)

    def write(self, relative_path: str, content: bytes | pa.Buffer) -> None:
        """Write a file atomically. On object stores this needs no rename."""
        if self._system.type_name in _OBJECT_STORES:
            output_stream = self._system.open_output_stream(
                self._path(relative_path), compression=None
            )
        else:
            output_stream = self.create(relative_path)
        with output_stream as sink:
            sink.write(content)

    def write_many(
        self, paths: Sequence[str], contents: Sequence[bytes | pa.Buffer]
    ) -> None:
        """Write many small files, concurrently on remote storage where each needs a request."""
        if self._system.type_name == "local":
            for relative_path, content in zip(paths, contents):
                self.write(relative_path, content)
        else:
            with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
                list(pool.map(self.write, paths, contents))

    def _path(self, relative_path: str) -> str:
        if relative_path.startswith("/") or ".." in relative_path.split("/"):
            raise ValueError(f"{relative_path!r} lies outside the folder {self._root}")
        return (
            posixpath.join(self._root, relative_path) if relative_path else self._root
        )

    def _make_parent(self, path: str) -> None:
        parent = posixpath.dirname(path)
        if parent not in self._made and self._system.type_name not in _OBJECT_STORES:
            self._system.create_dir(parent)
            self._made.add(parent)


class RunFolder:
    """A randomly named folder created by this run. A run never deletes any other folder."""

    def __init__(self, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self.location = f"{parent}/{self.name}"
        self._system, self._path = _get_filesystem(self.location)
        self._system.create_dir(self._path)

    def drop_partial_files(self) -> None:
        """Delete the partial files left behind by failed task attempts."""
        if Folder(self.location).exists(PARTIAL_FOLDER):
            self._remove(f"{self._path}/{PARTIAL_FOLDER}")

    def discard(self) -> None:
        self._remove(self._path)

    def _remove(self, path: str) -> None:
        # Cleanup is best effort: a cancelled task still writing here should not fail the job.
        try:
            self._system.delete_dir(path)
        except OSError as error:
            logger.warning("could not remove %s: %s", path, error)
