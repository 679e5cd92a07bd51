"""Tests for enriching and publishing the store."""

from __future__ import annotations

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, sort_array, struct, transform

from pixelferry import (
    attach_issues,
    enrich,
    fetch_dataset,
    publish,
    read_published,
    read_store,
    schemas,
)
from pixelferry.jobs import publish as jobs
from pixelferry.operators.enrichment import conform_to_schema
from pixelferry.plans.store.queries import publish_user_labels
from pixelferry.sinks.versions import VersionedOutput
from pixelferry.sources.published import get_published_folders
from tests.compare import assert_rows_equal
from tests.tables import (
    CUTOFF,
    at,
    make_table_df,
    make_hub_row,
    image,
    issue,
    label,
    parquet,
    store,
)

BOX = [147, 201, 33, 111]


@pytest.fixture
def small_store(spark):
    labels = [label("1", "twice", "cat"), label("2", "twice", "dog")]
    labels += [label(f"box {i}", "twice", "ear", BOX) for i in range(3)]
    labels += [label("stray", "bare", "cat", dataset_id="other")]
    issues = [issue("twice"), issue("twice", "box 1"), issue("twice", "box 1")]
    issues += [
        issue("bare", type_id=99),
        issue("elsewhere", "box 1", dataset_id="other"),
    ]
    images = [image("bare"), image("twice"), image("elsewhere", "other")]
    return store(spark, images, labels, issues)


def test_image_labels_fan_out_rows_but_boxes_and_issues_do_not(small_store):
    boxes = [("ear", BOX, f"box {i}") for i in range(3)]
    array_values = (
        [(None, None, None, "blur")],
        boxes,
        [(None, None, None, "blur", "box 1")] * 2,
    )
    expected = [("twice.jpg", name, *array_values) for name in ("cat", "dog")]
    expected += [("bare.jpg", None, None, None, None)]
    assert_rows_equal(fetch_dataset(small_store, "d"), expected)


def test_fetch_dataset_logs_counts(small_store, caplog):
    with caplog.at_level(logging.INFO, "pixelferry"):
        fetch_dataset(small_store, "d")
        assert fetch_dataset(small_store, "' OR 1 = 1").count() == 0
    assert list(caplog.records[0].args[1].values()) == [2, 2, 3, 1, 1]
    assert "holds nothing" in caplog.records[1].message


def test_conform_to_schema_matches_fields_by_name_and_fills_null_arrays(small_store):
    enriched_df = enrich(small_store)
    reversed_fields = transform(
        "object_labels", lambda box: struct(box.bbox_id, box.bbox, box.label)
    )
    reordered_col = reversed_fields.cast(
        "array<struct<bbox_id:string,bbox:array<long>,label:string>>"
    )
    reordered_df = enriched_df.withColumn("object_labels", reordered_col).select(
        enriched_df.columns[::-1]
    )
    conformed_df = conform_to_schema(reordered_df)
    assert conformed_df.schema.simpleString() == schemas.EXPORT.simpleString()
    assert_rows_equal(conformed_df, conform_to_schema(enriched_df).collect())
    assert ("bare.jpg", None, [], [], []) in conformed_df.collect()


def test_publish_rejects_missing_column_or_nested_field(small_store, output):
    enriched_df = enrich(small_store)
    with pytest.raises(ValueError, match="lacks image_label"):
        publish(enriched_df.drop("image_label"), output)
    issues_without_ids = transform(
        "object_issues", lambda entry: entry.dropFields("bbox_id")
    )
    with pytest.raises(ValueError, match="lacks object_issues.bbox_id"):
        publish(enriched_df.withColumn("object_issues", issues_without_ids), output)
    assert not Path(output).exists()


def test_publish_overwrites_only_input_dataset_partitions(spark, small_store, output):
    publish(enrich(small_store), output, rows_per_shard=1)
    shards = list(Path(output).glob("v*/datasets/dataset_id=d/*.parquet"))
    assert [pq.read_schema(shard).names for shard in shards] == [
        schemas.EXPORT.names
    ] * 3

    publish(enrich(store(spark, [image("new")])), output)
    published_df = read_published(spark, output).select("dataset_id", "image_uri")
    assert_rows_equal(published_df, [("d", "new.jpg"), ("other", "elsewhere.jpg")])
    versions = VersionedOutput(spark, output)
    active_partitions = [Path(folder).name for folder in versions.folders()]
    assert active_partitions == ["dataset_id=other", "dataset_id=d"]
    assert versions.obsolete_folders() == [str(shards[0].parent)]

    publish(enrich(store(spark, [image("newer", "other")])), output)
    assert versions.obsolete_folders() == [str(shards[0].parents[2])]


def test_published_files_contain_only_user_labels(spark, awkward_dir, output):
    result_df = publish_user_labels(spark, awkward_dir, output=output)
    published_df = read_published(spark, output)
    bbox_ids = sort_array("object_labels.bbox_id")
    expected = result_df.select("dataset_id", "image_label", "bbox_ids").collect()
    assert_rows_equal(
        published_df.select("dataset_id", "image_label", bbox_ids), expected
    )
    labels = read_store(spark, awkward_dir).labels.collect()
    model_label_ids = {row.id for row in labels if row.source == "model"}
    assert model_label_ids and not model_label_ids & {
        box_id for row in expected for box_id in row.bbox_ids
    }
    shards = list(Path(output).rglob("*.parquet"))
    assert shards and all(
        pq.read_schema(shard).names == schemas.EXPORT.names for shard in shards
    )


def test_flatten_published_deduplicates_images_and_validates_schema(
    spark, small_store, output
):
    publish(enrich(small_store), output)
    columns = ["bbox_id", "width", "n_issues", "issue_types"]
    flat_df = jobs.flatten_published(spark, output).select(columns)
    assert_rows_equal(
        flat_df,
        [("box 0", 33, 0, []), ("box 1", 33, 2, ["blur"]), ("box 2", 33, 0, [])],
    )

    ((folder, _),) = get_published_folders(spark, output).values()
    Path(folder, "foreign.parquet").write_bytes(parquet(image_uri=["x"]))
    with pytest.raises(ValueError, match="foreign.parquet holds"):
        jobs.flatten_published(spark, output)


def test_incremental_publish_matches_full_rebuild_and_writes_only_changes(
    spark, awkward_dir, output
):
    full_store = read_store(spark, awkward_dir)
    rebuilt_rows = conform_to_schema(
        enrich(full_store), schemas.EXPORT_BY_IMAGE
    ).collect()
    jobs.publish_images(full_store.where(col("created_at") < CUTOFF), output)
    for _ in range(2):
        changed_ids = {
            row.image_id
            for row in jobs.republish_changes(full_store, output, CUTOFF).collect()
        }
        assert_rows_equal(jobs.PUBLISHED_IMAGES.read(spark, output), rebuilt_rows)
    update_table = pq.read_table(
        Path(VersionedOutput(spark, output).current(), "published")
    )
    assert (
        set(update_table["image_id"].to_pylist())
        == changed_ids
        < {row.image_id for row in rebuilt_rows}
    )


def test_detection_categories_map_back_to_original_labels(spark, awkward_dir, output):
    full_store = read_store(spark, awkward_dir)
    exported = jobs.export_detection_rows(full_store, output)
    category_names = {
        (row.dataset_id, row.category): row.label for row in exported.names.collect()
    }
    labels_by_id = {
        row.id: row.category_display_name for row in full_store.labels.collect()
    }
    for row in exported.rows.collect():
        decoded_labels = [
            category_names[row.dataset_id, category]
            for category in row.objects.category
        ]
        assert decoded_labels == [labels_by_id[box_id] for box_id in row.objects.id]


@pytest.mark.parametrize("broadcast_limit", ["-1", "99999"])
def test_issues_attach_only_to_uniquely_matched_hub_rows(
    spark, configure, output, broadcast_limit
):
    configure({"spark.pixelferry.broadcastLimit": broadcast_limit})
    filenames = ["a.jpg", "twice.jpg", "twice.jpg", "b.jpg", "gone.jpg", "a"]
    rows = [make_hub_row(i, name, label=i) for i, name in enumerate(filenames)]
    rows = make_table_df(
        spark, "hub_images", [*rows, make_hub_row(6, dataset_id="local")]
    )
    uris = {"1": "s3://x/a.jpg", "2": "twice.jpg", "3": "x/b.jpg", "4": "y/b.jpg"}
    images = [
        {**image(image_id), "original_uri": uri} for image_id, uri in uris.items()
    ]
    issues = [issue("1"), issue("1", "box"), issue("2"), issue("1", dataset_id="old")]
    uploads = [
        {"id": dataset_id, "hub_dataset_id": "ann/cats", "created_at": at(hours)}
        for hours, dataset_id in enumerate(["old", "d"])
    ]
    uploads = make_table_df(spark, "store_datasets", uploads)
    result = attach_issues(rows, store(spark, images, issues=issues), uploads, output)

    expected_report = [
        ("ann/cats", "d", 0, 1, 1, 3, 1, 2, 1),
        ("local", None, 1, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(result.report, expected_report)
    written = pq.read_table(Path(result.folder, "datasets"), partitioning=None)
    written = spark.createDataFrame(written)
    passthrough_columns = ["row_id", "image", "label", "objects"]
    assert_rows_equal(
        written.select(passthrough_columns), rows.select(passthrough_columns).collect()
    )
    flagged_df = written.dropna(subset="issues").select(
        "row_id", "status", "issues.bbox_id"
    )
    assert_rows_equal(flagged_df, [(0, "matched", [None, "box"])])
