"""Versioned outputs with atomic commits.

Each run writes to its own folder under the output location, then commits by writing a small
manifest that lists the active folders::

    output/
      _commits/00000002.json     {"number": 2, "folders": ["v00000002-5f0c..."], ...}
      v00000001-91ab.../         superseded, left for a retention policy to delete
      v00000002-5f0c.../

A run may instead commit subfolders as partitions, such as one per dataset. Each partition
overwrites the one with the same name from an earlier run, and the others stay active.

Readers never see an incomplete run or a partially applied commit. Concurrent writers to the same
output are not supported.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from pixelferry.session import qualify_path
from pixelferry.storage import Folder, RunFolder

_RUN_FOLDER_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{16}")


@dataclass(frozen=True)
class Commit:
    """An output snapshot: its active folders, oldest first, and the last committed micro-batch."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    batch_id: int | None = None


class VersionedOutput:
    """An output location and its commit log."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = qualify_path(spark, location)
        self._root = Folder(self.location)

    def head(self) -> Commit:
        """Return the latest commit. Numbers are contiguous, so binary search avoids a listing."""

        def is_unused(number: int) -> bool:
            return not self._root.exists(_commit_file_path(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 16
        latest = bisect_left(range(1, upper_bound), True, key=is_unused)
        return (
            Commit(**json.loads(self._root.read(_commit_file_path(latest))))
            if latest
            else Commit()
        )

    def folders(self) -> list[str]:
        """Return the active folders, oldest first."""
        return [f"{self.location}/{name}" for name in self.head().folders]

    def current(self) -> str:
        """Return the folder of the latest committed run."""
        folders = self.head().folders
        if not folders:
            raise FileNotFoundError(f"no finished run in {self.location}")
        return f"{self.location}/{folders[-1].partition('/')[0]}"

    def obsolete_folders(self) -> list[str]:
        """Return superseded or abandoned runs and partitions, safe to delete once not in use."""
        head = self.head()
        run_matches = filter(
            None,
            (_RUN_FOLDER_PATTERN.fullmatch(entry.path) for entry in self._root.list()),
        )
        obsolete = {match[0] for match in run_matches if int(match[1]) <= head.number}
        obsolete -= {name.partition("/")[0] for name in head.folders}
        parents = {name.rpartition("/")[0] for name in head.folders if part_name(name)}
        obsolete |= set(self._subfolders(parents)) - set(head.folders)
        return [f"{self.location}/{name}" for name in sorted(obsolete)]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch was already committed, meaning it is being replayed."""
        last_batch_id = self.head().batch_id
        return last_batch_id is not None and batch_id <= last_batch_id

    @contextmanager
    def write(
        self,
        *,
        append: bool = False,
        parts_in: Sequence[str] = (),
        batch_id: int | None = None,
    ) -> Iterator[str]:
        """Yield a new run folder and commit it on success, overwriting the output by default.

        Args:
            append: Keep the previously committed folders active.
            parts_in: Commit the ``name=value`` folders under these subfolders as partitions. Of the
                previously active folders, only partitions with other names are retained.
        """
        head = self.head()
        number = head.number + 1
        run_folder = RunFolder(self.location, f"v{number:08d}")
        try:
            yield run_folder.location
            run_folder.drop_partial_files()
            if self.head() != head:
                raise RuntimeError(
                    f"another run has written to {self.location} meanwhile"
                )
        except BaseException:
            run_folder.discard()
            raise
        folders = [*head.folders, run_folder.name] if append else [run_folder.name]
        if parts_in:
            new_partitions = self._subfolders(
                f"{run_folder.name}/{parent}" for parent in parts_in
            )
            overwritten = {"", *map(part_name, new_partitions)}
            folders = [
                name for name in head.folders if part_name(name) not in overwritten
            ] + new_partitions
        commit = Commit(
            number, folders, head.batch_id if batch_id is None else batch_id
        )
        self._root.write(_commit_file_path(number), json.dumps(vars(commit)).encode())

    def _subfolders(self, parents: Iterable[str]) -> list[str]:
        entries = (entry for parent in parents for entry in self._root.list(parent))
        return sorted(
            entry.path for entry in entries if entry.is_folder and "=" in entry.path
        )


def part_name(folder: str) -> str:
    """Return a committed folder's path relative to its run, or an empty string for a whole run."""
    return folder.partition("/")[2]


def _commit_file_path(number: int) -> str:
    return f"_commits/{number:08d}.json"
