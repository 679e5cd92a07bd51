"""Tests for bundle extraction, loading and overlays. Malicious member names are synthetic."""

from __future__ import annotations

import hashlib
import tarfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from pixelferry import load_archives, read_loaded_store, read_table, schemas
from pixelferry.jobs import load, overlays
from pixelferry.sinks.versions import VersionedOutput
from pixelferry.sources import archives as tars
from pixelferry.sources.folders import find_archives
from tests import brute_force, pictures
from tests.compare import assert_rows_equal
from tests.tables import (
    make_box_parquet,
    read_files_recursively,
    make_table_df,
    parquet,
    tar,
    upload,
)


def test_oversized_member_does_not_prevent_reading_other_members(spark, tmp_path):
    huge_member = tarfile.TarInfo("huge.bin")
    huge_member.size = 2**31
    with open(tmp_path / "one.tar", "wb") as file:
        file.write(huge_member.tobuf())
        file.seek(huge_member.size, 1)
        file.write(tar(("a.jpg", b"small")))
    members_df = tars.read_archive_members(
        find_archives(spark, tmp_path), {"a.jpg"}
    ).where("is_last")
    expected = [("huge.bin", 2**31, None), ("a.jpg", 5, b"small")]
    assert_rows_equal(members_df.select("member_name", "n_bytes", "content"), expected)


def test_incremental_load_is_idempotent_and_matches_full_load(
    spark, awkward_dir, output
):
    archives_df = read_table(spark, awkward_dir, "bundle_archives")
    for pattern in ("[147]", "[2-5]", "."):
        load_archives(archives_df.where(col("archive_path").rlike(pattern)), output)
    commit = VersionedOutput(spark, output).head()
    load_archives(archives_df, output)
    assert VersionedOutput(spark, output).head() == commit

    store = read_loaded_store(spark, output)
    assert_rows_equal(
        load.summarize_loaded_files(store),
        brute_force.load_archives_to_store(awkward_dir),
    )
    schema_checks = (store.images, schemas.STORE_IMAGES), (
        store.labels,
        schemas.STORE_LABELS,
    )
    for df, schema in schema_checks:
        assert df.select(schema.names).schema == schema
        assert df.select("id").distinct().count() == df.count() > 0
    bundles = brute_force.bundles(awkward_dir)
    corrupt_paths = [
        (archive.archive_path,) for archive in bundles if archive.members is None
    ]
    quarantined_df = load.QUARANTINE.read(spark, output).where(
        col("member_name").isNull()
    )
    assert_rows_equal(quarantined_df.select("archive_path"), corrupt_paths)


def test_newer_upload_without_labels_removes_existing_labels(spark, output):
    boxes_member = (
        "object_annotations.parquet",
        make_box_parquet(("a.jpg", 0.4, 1.6, 2, 3, "ear")),
    )
    annotated_upload = upload("1", tar(("a.jpg", b"x"), boxes_member))
    load_archives(make_table_df(spark, "bundle_archives", [annotated_upload]), output)
    labels_df = read_loaded_store(spark, output).labels.select(
        "type", "bounding_box", "exact_box"
    )
    assert_rows_equal(labels_df, [("OBJECT", [0, 2, 2, 3], [0.4, 1.6, 2, 3])])
    load_archives(
        make_table_df(spark, "bundle_archives", [upload("0", tar(("a.jpg", b"y")), 1)]),
        output,
    )
    assert read_loaded_store(spark, output).labels.count() == 0


def test_spot_check_renders_only_sampled_boxes(spark, output):
    boxes = make_box_parquet(*(("a.png", 10 * i, 0, 4, 4, None) for i in range(9)))
    black_png = pictures.png(pictures.random_pixels(90, 5, 3, levels=1))
    bundle = tar(("a.png", black_png), ("object_annotations.parquet", boxes))
    uploads = [upload("one", bundle), upload("bad", b"")]
    archives_df = make_table_df(spark, "bundle_archives", uploads)
    result = overlays.spot_check_archives(archives_df, output, seed=4)
    sampled_indexes = {row.row_index for row in result.rows.collect()}
    (overlay,) = read_files_recursively(Path(result.folder, "pictures")).values()
    assert {
        i for i in range(9) if pictures.rgb(overlay)[0, 10 * i].any()
    } == sampled_indexes
    assert len(sampled_indexes) == 5
    assert_rows_equal(result.problems.select("archive_path"), [("bad",)])
    rerun_result = overlays.spot_check_archives(
        archives_df.repartition(3), output, seed=4
    )
    assert_rows_equal(rerun_result.rows, result.rows.collect())


def test_overlays_are_saved_and_skipped_boxes_reported(spark, output):
    contents = {"a.jpg": pictures.jpeg(9, 9), "bad.jpg": b"no image"}
    files = [
        {"folder": "f", "filename": name, "content": body}
        for name, body in contents.items()
    ]
    box = {"folder": "f", "col_x": 1, "row_y": 1, "width": 2, "height": 2}
    boxes = [{**box, "filename": name} for name in ("a.jpg", "bad.jpg", "A.jpg")]
    boxes += [{**box, "filename": "a.jpg", "width": -1}]
    result = overlays.render_overlays(
        make_table_df(spark, "saved_files", files),
        make_table_df(spark, "saved_boxes", boxes),
        output,
    )
    saved_files = read_files_recursively(Path(result.folder, "pictures"))
    assert saved_files == {"f/a.jpg.png": result.rows.first().overlay}
    expected_reasons = {
        "a.jpg": "not_drawable",
        "A.jpg": "file_missing",
        "bad.jpg": "file_unreadable",
    }
    assert_rows_equal(
        result.problems.select("filename", "reason"), expected_reasons.items()
    )
