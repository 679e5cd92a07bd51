"""Tests for versioned commits, atomic file writes, path handling and the shared folder."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from pixelferry.schemas import LONG, STRING, make_struct
from pixelferry.session import qualify_path, scratch_folder, get_shared_folder
from pixelferry.sinks.versions import VersionedOutput
from pixelferry.storage import Folder, split_location
from tests.tables import read_files_recursively


def test_failed_write_rolls_back_only_its_own_folder(spark, output):
    versions = VersionedOutput(spark, output)
    with pytest.raises(FileNotFoundError):
        versions.current()
    with versions.write() as committed_dir:
        Path(committed_dir, "a").write_text("kept")
    Path(output, "notes").write_text("not the library's")
    files_before = read_files_recursively(output)
    with pytest.raises(InterruptedError), versions.write() as failed_dir:
        Path(failed_dir, "a").write_text("half")
        raise InterruptedError
    assert (
        versions.current() == committed_dir
        and read_files_recursively(output) == files_before
    )


def test_commit_fails_after_concurrent_commit(spark, output):
    versions = VersionedOutput(spark, output)
    with pytest.raises(RuntimeError, match="meanwhile"), versions.write():
        with versions.write(batch_id=3) as concurrent_dir:
            pass
    assert versions.folders() == [concurrent_dir]
    assert versions.has_batch(3) and not versions.has_batch(4)


def test_latest_commit_is_found_without_directory_listing(spark, output, monkeypatch):
    monkeypatch.delattr(Folder, "list")
    versions = VersionedOutput(spark, output)
    for commit_number in range(1, 300):
        with versions.write():
            pass
        assert versions.head().number == commit_number


def test_file_writes_are_atomic(tmp_path):
    folder = Folder(f"file://{tmp_path}")
    folder.write("a/b.gz", b"whole")
    with pytest.raises(InterruptedError), folder.create("a/b.gz") as sink:
        sink.write(b"half")
        raise InterruptedError
    assert read_files_recursively(tmp_path / "a") == {"b.gz": b"whole"}


@pytest.mark.parametrize("relative", ["../x", "/x", "a/../../x"])
def test_folder_rejects_path_traversal(tmp_path, relative):
    with pytest.raises(ValueError, match="outside"):
        Folder(str(tmp_path / "root")).write(relative, b"")


def test_paths_preserve_filesystem_scheme(spark, configure):
    assert split_location("s3a://bucket/a%20b") == ("s3a", "bucket", "/a%20b")
    assert split_location("file:/a:b") == ("file", "", "/a:b")
    configure({"fs.defaultFS": "hdfs://names:8020"})
    assert qualify_path(spark, "/data/") == "hdfs://names:8020/data"
    assert qualify_path(spark, "gs://bucket/data") == "gs://bucket/data"


def test_scratch_folder_is_created_in_shared_folder_and_deleted_on_exit(spark):
    with scratch_folder(spark, "trial") as scratch_dir:
        assert Path(scratch_dir).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        Path(scratch_dir, "file").touch()
    assert not Path(scratch_dir).exists()


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
