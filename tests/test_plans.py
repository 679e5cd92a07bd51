"""Tests for physical plan properties that determine whether a query scales to a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from pixelferry import read_table, scale
from pixelferry.operators import images
from pixelferry.plans import get_all_queries
from pixelferry.sinks.tables import save_table
from pixelferry.sinks.tar_shards import ShardSize, write_tar_shards_lazily
from pixelferry.sinks.versions import VersionedOutput
from pixelferry.sources import archives, folders
from pixelferry.sources.picking import lookup_join
from tests import brute_force
from tests.compare import assert_rows_equal, get_physical_plan
from tests.tables import read_files_recursively, tar

QUERIES = get_all_queries()
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    scale.BROADCAST_LIMIT_SETTING: "-1",
}


@pytest.fixture
def plan(spark, data_root, configure):
    """Return a function that gets a query's physical plan by name.

    The threshold is set so that only the issue type table is small enough to auto-broadcast.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "1500"})
    return lambda name: get_physical_plan(
        QUERIES[name](spark, str(data_root / "sf0.01"))
    )


def nodes(plan_text, node_type):
    """Return the description of each plan node of the given type."""
    return re.findall(
        rf"^\(\d+\) {node_type}\b.*?\n\n", plan_text, re.MULTILINE | re.DOTALL
    )


@pytest.mark.parametrize(
    "name",
    [
        "plan_output_paths",
        "category_index_base",
        "class_distribution",
        "object_category_profile",
        "rows_at_position",
        "image_annotations",
        "object_annotations",
    ],
)
def test_label_queries_prune_image_bytes(plan, name):
    assert "bytes:binary" not in plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "validate_hub_rows",
        "filename_collisions",
        "suffix_format_report",
        "attach_boxes_to_files",
        "audit_archives",
    ],
)
def test_file_queries_do_not_shuffle_content_by_key(plan, configure, name):
    configure(NO_BROADCAST_SETTINGS)
    shuffles = [
        node for node in nodes(plan(name), "Exchange") if "hashpartitioning" in node
    ]
    assert shuffles and not re.search(
        r"\b(image|content|_extract_bytes)#", "".join(shuffles)
    )


@pytest.mark.parametrize(
    "name", ["top_issues_for_review", "catalog_top_by_task", "search_catalog"]
)
def test_top_n_queries_apply_window_group_limit_before_shuffle(plan, name):
    plan_text = plan(name)
    partial_limits = [
        node for node in nodes(plan_text, "WindowGroupLimit") if "Partial" in node
    ]
    assert len(partial_limits) == len(nodes(plan_text, "Window")) > 0


def test_dataset_filter_is_pushed_down_to_scan(plan):
    assert "In(dataset_id" in plan("image_annotations")


def test_images_are_decoded_once_despite_filters(spark, awkward_dir):
    images_df = read_table(spark, awkward_dir, "hub_images")
    landscape_df = images.describe_images(images_df).where("width > height")
    for df in (landscape_df, images.find_invalid_boxes(images_df)):
        assert get_physical_plan(df).count("pixelferry_Describe") == 1


@pytest.mark.parametrize(
    "name",
    ["export_classification_bundles", "export_splits_locally", "pack_folder_shards"],
)
def test_tar_contents_are_not_broadcast_based_on_listing_size(spark, awkward_dir, name):
    plan_tree = get_physical_plan(QUERIES[name](spark, awkward_dir)).partition("\n\n")[
        0
    ]
    broadcast_depth = None
    for line in plan_tree.splitlines():
        depth = len(line) - len(line.lstrip(" :+-*"))
        if broadcast_depth is None or depth <= broadcast_depth:
            broadcast_depth = depth if "BroadcastExchange" in line else None
        assert broadcast_depth is None or "MapInArrow" not in line


def test_broadcast_if_small_respects_broadcast_limit(spark, configure):
    configure({**NO_BROADCAST_SETTINGS, scale.BROADCAST_LIMIT_SETTING: "1000"})
    for num_rows, expect_broadcast in ((10, True), (1_000, False)):
        joined_df = spark.range(10_000).join(
            scale.broadcast_if_small(spark.range(num_rows)), "id"
        )
        assert ("BroadcastExchange" in get_physical_plan(joined_df)) == expect_broadcast


def test_only_small_input_is_repartitioned(spark, awkward_dir, monkeypatch):
    df = read_table(spark, awkward_dir, "hub_images")
    assert (
        scale.repartition_if_small(df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(scale, "file_size", lambda location: 2**50)
    assert scale.repartition_if_small(df) is df


@pytest.mark.parametrize("name", ["export_many_datasets", "prepare_first_images"])
def test_results_are_unchanged_with_broadcast_disabled(
    spark, awkward_dir, configure, name
):
    configure(
        {
            **NO_BROADCAST_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_rows_equal(
        QUERIES[name](spark, awkward_dir), getattr(brute_force, name)(awkward_dir)
    )


@pytest.mark.parametrize("name", ["prepare_plain_images", "export_many_datasets"])
def test_output_files_are_unchanged_with_broadcast_disabled(
    spark, awkward_dir, configure, output, name
):
    def run_and_read_images(location):
        QUERIES[name](spark, awkward_dir, output=location)
        return read_files_recursively(
            f"{VersionedOutput(spark, location).current()}/saved_images"
        )

    expected = run_and_read_images(f"{output}/broadcast")
    configure(NO_BROADCAST_SETTINGS)
    assert run_and_read_images(f"{output}/picked") == expected != {}


def test_lookup_join_does_not_shuffle_content(spark, configure, output):
    configure(NO_BROADCAST_SETTINGS)
    df = spark.range(0, 2_000, 1, 3).selectExpr("id", "binary(string(id)) AS content")
    joined_df = lookup_join(
        save_table(df, output), spark.range(5, 1_000, 7), ["id"], is_scan=True
    )
    assert "content#" not in "".join(nodes(get_physical_plan(joined_df), "Exchange"))
    assert_rows_equal(
        joined_df, [(key, str(key).encode()) for key in range(5, 1_000, 7)]
    )


@pytest.mark.parametrize("name", ["render_box_overlays", "export_splits_locally"])
def test_images_are_shuffled_only_to_write_output(
    spark, awkward_dir, configure, monkeypatch, name
):
    expected = QUERIES[name](spark, awkward_dir).collect()
    configure(NO_BROADCAST_SETTINGS)
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, location):
        plans[location] = get_physical_plan(writer._df)
        original_write(writer, location)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    assert_rows_equal(QUERIES[name](spark, awkward_dir), expected)
    assert all("/v0000" in location for location in plans)
    shuffles = nodes("".join(plans.values()), "Exchange")
    hash_shuffles = [
        node
        for node in shuffles
        if "hashpartitioning" in node and "REBALANCE" not in node
    ]
    assert hash_shuffles and not re.search(
        r"\b(image|content|_extract_bytes)#", "".join(hash_shuffles)
    )


def test_row_limits_are_applied_without_shuffle(plan):
    assert not nodes(plan("first_n_images"), "Exchange")


def test_file_and_tar_partition_counts_scale_with_input_size(
    spark, configure, tmp_path
):
    configure({scale.TASK_BYTES_SETTING: str(2**20)})

    def get_partition_counts(member_size):
        for i in range(80):
            (tmp_path / f"{i}.tar").write_bytes(tar(("a", bytes(member_size))))
        members_df = archives.read_archive_members(
            folders.find_archives(spark, tmp_path)
        )
        files_df = folders.read_files(spark, tmp_path)
        return [df.rdd.getNumPartitions() for df in (members_df, files_df)]

    parallelism = spark.sparkContext.defaultParallelism
    assert get_partition_counts(1) == [max(6, min(80, parallelism))] * 2
    assert get_partition_counts(2**19) == [max(46, min(80, parallelism))] * 2


def test_tar_write_partitions_are_balanced(spark, output):
    files_df = spark.range(5_400).selectExpr(
        "if(id % 3 = 0, 'small', 'large') AS folder",
        "string(id) AS filename",
        "binary('x') AS content",
        "cast(array() AS array<string>) AS kinds",
    )
    shards_df = write_tar_shards_lazily(files_df, None, output, ShardSize(200))
    partition_sizes = shards_df.groupBy(spark_partition_id()).sum("n_files").collect()
    assert len(partition_sizes) == 30 and all(
        120 < n_files < 240 for _, n_files in partition_sizes
    )
