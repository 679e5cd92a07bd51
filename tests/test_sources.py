"""Tests for reading hub folders, directory trees and the store database."""

from __future__ import annotations

import json
import os
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat_ws, to_json

from pixelferry import (
    DatasetSpec,
    enrich,
    import_class_folders,
    prepare_datasets,
    read_flat_shards,
    read_hub_folders,
    read_store,
)
from pixelferry.model import IMAGE_KEY
from pixelferry.operators.hub_audit import list_rows
from pixelferry.sources import folders
from pixelferry.sources.archives import is_annotation
from pixelferry.sources.hub_frames import hub_from_frames, union_splits
from tests import pictures
from tests.compare import assert_rows_equal
from tests.tables import make_box_parquet, parquet


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def write_shard(
    path, filenames, image_key="image", label_key="label", classes=("tabby", "manx")
):
    images = [{"bytes": b"abc", "path": name} for name in filenames]
    features = {
        "info": {"features": {label_key: {"names": classes, "_type": "ClassLabel"}}}
    }
    table = pa.table(
        {image_key: images, label_key: [1] * len(filenames), "more": filenames}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.replace_schema_metadata({"hub": json.dumps(features)}), path, 1
    )


def test_read_hub_folders_unions_splits_with_per_dataset_column_names(spark, output):
    cats_dir = Path(output, "ann/cats")
    art_dir = Path(output, "art/default")
    write_shard(cats_dir / "96px/extra/0.parquet", ["e"])
    write_shard(cats_dir / "96px/test/0.parquet", ["d"])
    write_shard(cats_dir / "96px/train/1.parquet", ["c"])
    write_shard(cats_dir / "96px/train/0.parquet", ["b", "a"])
    write_shard(cats_dir / "96px/_temporary/0.parquet", ["unfinished"])
    write_shard(cats_dir / "full/train/0.parquet", ["other configuration"])
    write_shard(
        art_dir / "split=a+b%2F/0.parquet", ["f"], "Images", "genre", ["oil", "ink"]
    )
    specs = [
        DatasetSpec("ann/cats", "96px"),
        DatasetSpec("art", None, "Images", "genre"),
    ]
    splits = zip(["train"] * 3 + ["test", "extra"], "bacde")
    expected = [
        ("ann/cats", position, "96px", *row, 3, 1, "manx")
        for position, row in enumerate(splits)
    ]
    expected += [("art", 0, "default", "a+b/", "f", 3, 1, "ink")]
    assert_rows_equal(list_rows(read_hub_folders(spark, output, specs)), expected)


def test_dataset_filter_prunes_files_of_other_datasets(spark, tmp_path):
    for name in ("cats", "dogs"):
        write_shard(tmp_path / name / "default/train/0.parquet", [name])
    hub = read_hub_folders(spark, tmp_path, [DatasetSpec("cats"), DatasetSpec("dogs")])
    # Corrupt the file so that any attempt to read it fails.
    write_file(tmp_path / "dogs/default/train/0.parquet", b"no Parquet")
    assert_rows_equal(hub.only(["cats"]).rows.select("image.path"), [("cats",)])


def test_read_hub_folders_uses_class_names_from_spark_column_metadata(spark, tmp_path):
    schema = "image struct<bytes:binary,path:string>, label int"
    df = spark.createDataFrame([((b"", "a"), 0)], schema)
    df.withMetadata("label", {"names": ["oak"]}).write.parquet(
        f"{tmp_path}/trees/default/train"
    )
    hub = read_hub_folders(spark, f"file://{tmp_path}", [DatasetSpec("trees")])
    assert_rows_equal(list_rows(hub).select("label_name"), [("oak",)])


def test_read_hub_folders_raises_descriptive_errors(spark, tmp_path):
    write_shard(tmp_path / "cats/default/train/0.parquet", ["a"])
    with pytest.raises(ValueError, match="train/0.parquet lacks genre"):
        read_hub_folders(spark, tmp_path, [DatasetSpec("cats", label_key="genre")])
    with pytest.raises(FileNotFoundError, match="cats/full"):
        read_hub_folders(spark, tmp_path, [DatasetSpec("cats", "full")])
    write_shard(
        tmp_path / "cats/default/test/0.parquet", ["b"], classes=["manx", "tabby"]
    )
    with pytest.raises(ValueError, match="differ in columns or class names"):
        read_hub_folders(spark, tmp_path, [DatasetSpec("cats")])


def test_flat_shards_are_ordered_by_filename_and_can_be_prepared(
    spark, tmp_path, output
):
    shards = {
        "data/train-00001-of-00002-0a1b.parquet": ["c"],
        "data/train-00000-of-00002-ffff.parquet": ["b", "a"],
        "_extra-00000-of-00001.parquet": ["f", "g"],
        "Train-00000-of-00001.parquet": ["e"],
        "test-00000-of-00001.parquet": ["d"],
    }
    for shard_path, filenames in shards.items():
        write_shard(Path(output, "ann/cats", shard_path), filenames, "Images", "genre")
    write_file(Path(output, "ann/cats/notes.parquet"), b"no shard")
    hub = read_flat_shards(
        spark, output, [DatasetSpec("ann/cats", None, "Images", "genre")]
    )
    splits = ["train"] * 3 + ["test", "Train", "_extra", "_extra"]
    assert_rows_equal(
        hub.rows.select("row_id", "split", "image.path"),
        zip(range(7), splits, "bacdefg"),
    )
    prepared = prepare_datasets(hub, str(tmp_path / "prepared"))
    assert_rows_equal(prepared.rows.select("label_name"), [("manx",)] * 7)

    write_shard(
        Path(output, "ann/cats/cut-00001-of-00002.parquet"), ["h"], "Images", "genre"
    )
    with pytest.raises(
        ValueError, match="cut-00001-of-00002.parquet belongs to a split with miss"
    ):
        read_flat_shards(spark, output, [DatasetSpec("ann/cats", None, "Images")])


def test_class_folders_are_imported_and_can_be_prepared(spark, tmp_path, output):
    valid_paths = ["train/b c/1.png", "train/b/2.jpg", "test/_a/3.JPG", "_x y/b/4.jpg"]
    skipped = {"train/z/.5.jpg": "hidden", "train/z/6": "no_image_suffix"}
    skipped |= dict.fromkeys(
        ["train/7.jpg", "train/b/deep/8.jpg"], "not_in_a_class_folder"
    )
    for path in [*valid_paths, *skipped]:
        write_file(tmp_path / "ann/cats" / path, pictures.jpeg(2, 2))
    imported = import_class_folders(spark, tmp_path, ["ann/cats"], output)

    assert_rows_equal(
        imported.left_out,
        [("ann/cats", f"ann/cats/{p}", r) for p, r in skipped.items()],
    )
    assert imported.hub.datasets.first().class_names == ["_a", "b", "b c"]
    saved_df = prepare_datasets(imported.hub, str(tmp_path / "prepared")).rows.where(
        "status = 'saved'"
    )
    path_col = concat_ws("/", "split", "label_name", "filename")
    assert_rows_equal(
        saved_df.select("row_id", path_col, "label"),
        zip(range(4), valid_paths, [2, 1, 0, 1]),
    )


def test_dataframe_splits_get_row_ids_in_standard_split_order(spark):
    def make_split_df(*filenames):
        rows = [((b"", name),) for name in filenames]
        return spark.createDataFrame(rows, "image struct<bytes:binary,path:string>")

    splits = {
        "zoo": make_split_df("e"),
        "test": make_split_df("c"),
        "extra": make_split_df("d"),
        "train": make_split_df(*"bba"),
    }
    df = hub_from_frames([(DatasetSpec("cats"), union_splits(splits))]).rows
    assert [row.image.path for row in df.orderBy("row_id").collect()] == list("bbacde")


def test_read_files_includes_hidden_empty_and_nested_files(spark, output):
    files = {
        ("", "top"): b"1",
        ("a", "_done"): b"",
        ("a/.b/c (2)/d/e/f", ".x%20[1]:é\n"): b"2",
    }
    for parts, content in files.items():
        write_file(Path(output, *parts), content)
    assert_rows_equal(
        folders.read_files(spark, output),
        [(*parts, body) for parts, body in files.items()],
    )
    with pytest.raises(FileNotFoundError):
        folders.read_files(spark, f"{output}/absent")


def test_annotation_tables_are_read_from_single_files_or_part_files(spark, tmp_path):
    write_file(
        tmp_path / "a/object_annotations.parquet",
        make_box_parquet(("x", 1, 2, 3, 4, "ear")),
    )
    labels = parquet(filename=["y"], label=["cat"])
    write_file(tmp_path / "b/image_annotations.parquet/0.parquet", labels)
    write_file(tmp_path / "b/image_annotations.parquet/_SUCCESS", b"")
    entries_df = folders.read_annotation_files(spark, tmp_path)
    annotations_df = entries_df.where(is_annotation()).select(
        "folder", "kind", "filename", "height", "label"
    )
    assert_rows_equal(
        annotations_df,
        [("a", "object", "x", 4.0, "ear"), ("b", "image", "y", None, "cat")],
    )
    assert entries_df.dropna(subset="table_problem").count() == 0


@pytest.fixture(scope="module")
def database(spark, awkward_dir):
    """Load the edge-case store into an in-memory Derby database and return its JDBC URL.

    The database runs in-process, so it needs no server or port.
    """
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", os.devnull)
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    store = read_store(spark, awkward_dir)
    labels_df = store.labels.withColumn("bounding_box", to_json("bounding_box"))
    issues_df = store.issues.withColumn("confidence", col("confidence").cast("string"))
    for table_name, df in {
        "images": store.images,
        "labels": labels_df,
        "image_issues": issues_df,
    }.items():
        predicate_columns = {"id", "type", *IMAGE_KEY} & set(df.columns)
        column_types = ", ".join(
            f"{column} VARCHAR(99)" for column in predicate_columns
        )
        df.write.option("createTableColumnTypes", column_types).jdbc(
            f"{url};create=true", table_name
        )
    store.issue_types.write.jdbc(url, "issue_type")
    return url
