"""Tests of each named query against reference SQL, a brute-force version or its error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from pixelferry.plans import get_all_queries, load_reference_sql
from tests import brute_force, pictures
from tests.brute_force import BOX_COLUMNS, all_finite, md5
from tests.compare import assert_matches_sql, assert_rows_equal, canonical, run_sql
from tests.tables import load, write_tables

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_reference_sql(query)
]
QUERIES_WITH_BRUTE_FORCE = [name for name in QUERIES if hasattr(brute_force, name)]


def test_every_query_is_tested():
    with_dedicated_test = {name for name in QUERIES if f"test_{name}" in globals()}
    assert set(QUERIES) == {
        *QUERIES_WITH_SQL,
        *QUERIES_WITH_BRUTE_FORCE,
        *with_dedicated_test,
    }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql(spark, data_dir, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), load_reference_sql(query), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_BRUTE_FORCE)
def test_matches_brute_force(spark, data_dir, name):
    assert_rows_equal(
        QUERIES[name](spark, data_dir), getattr(brute_force, name)(data_dir)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, tmp_path, name):
    expected = [("all", "", 0, 0, 0, 0)] if name == "approx_store_counts" else []
    assert_rows_equal(QUERIES[name](spark, write_tables(tmp_path)), expected)


def test_hub_to_published_round_trip(spark, data_dir):
    row_counts = Counter(row["dataset_id"] for row in load(data_dir, "hub_images"))
    expected = []
    for (
        dataset_id,
        n_rejected,
        _,
        n_labels,
        n_boxes,
    ) in brute_force.export_many_datasets(data_dir):
        n_files = row_counts[dataset_id] - n_rejected
        counts = (n_files, n_files, n_labels, n_labels, n_boxes, n_boxes)
        expected.append((dataset_id, n_rejected, *counts, 0, 0, True))
    report_df = QUERIES["hub_to_published_round_trip"](spark, data_dir)
    assert_rows_equal(report_df.drop("store_dataset_id"), expected)


def test_transcode_images_jpeg(spark, data_dir):
    sources = {
        row.row_id: row
        for rows in brute_force.load_hub_rows(data_dir).values()
        for row in rows
    }
    rows = QUERIES["transcode_images_jpeg"](spark, data_dir).collect()
    decodable_ids = [row_id for row_id, source in sources.items() if source.facts]
    assert sorted(row.row_id for row in rows) == sorted(decodable_ids)
    for row in rows:
        source = sources[row.row_id]
        assert pictures.facts(row.jpeg) == ("jpeg", "rgb", row.width, row.height)
        assert source.facts[2:] == (row.width, row.height)
        if source.facts.image_format != "jpeg":
            channel_means = pictures.rgb(source.content).mean(axis=(0, 1))
            assert [row.mean_red, row.mean_green, row.mean_blue] == pytest.approx(
                channel_means, abs=6
            )


def test_render_box_overlays(spark, data_dir):
    valid_boxes = defaultdict(list)
    for box in load(data_dir, "saved_boxes"):
        if (
            all_finite(box[name] for name in BOX_COLUMNS)
            and min(box["width"], box["height"]) >= 0
        ):
            valid_boxes[box["folder"], box["filename"]].append(
                [box[name] for name in BOX_COLUMNS]
            )
    outline_masks = {
        key: _make_outline_mask(valid_boxes[key], *metadata[2:])
        for file in load(data_dir, "saved_files")
        if (key := (file["folder"], file["filename"])) in valid_boxes
        and (metadata := pictures.facts(file["content"]))
    }
    rows = QUERIES["render_box_overlays"](spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(outline_masks)
    for row in rows:
        mask = outline_masks[row[:2]]
        assert row[2:6] == (len(valid_boxes[row[:2]]), *mask.shape[::-1], mask.sum())
        outline_pixels = pictures.rgb(row.overlay)[mask]
        assert set(map(tuple, outline_pixels)) <= {(255, 0, 0), (255, 255, 255)}


def test_review_archived_boxes(spark, data_dir):
    samples_by_archive = defaultdict(list)
    for row in QUERIES["review_archived_boxes"](spark, data_dir).collect():
        samples_by_archive[row.archive_path].append(row)
    for archive in brute_force.bundles(data_dir):
        boxes, sampled_rows = (
            archive.rows["object"],
            samples_by_archive[archive.archive_path],
        )
        assert sorted(row.draw for row in sampled_rows) == list(
            range(1, min(5, len(boxes)) + 1)
        )
        assert len({row.row_index for row in sampled_rows}) == len(sampled_rows)
        for row in sampled_rows:
            filename, x, y, width, height, label = boxes[row.row_index].values()
            corners = [x, y, _add_nullable(x, width), _add_nullable(y, height)]
            is_rendered = (
                all_finite(corners)
                and pictures.facts(archive.files.get(filename)) is not None
            )
            expected = (
                len(boxes),
                row.row_index,
                filename,
                label,
                *corners,
                is_rendered,
            )
            assert canonical(row[2:]) == canonical(expected)


def test_pack_folder_shards(spark, data_dir):
    box_counts = Counter(
        (box["folder"], box["filename"]) for box in load(data_dir, "saved_boxes")
    )
    files = {
        (file["folder"], file["filename"]): file
        for file in load(data_dir, "saved_files")
    }
    expected = [
        (*key, len(file["content"]), md5(file["content"]), box_counts[key])
        for key, file in files.items()
        if file["filename"] != "object_annotations.parquet"
    ]
    packed_df = QUERIES["pack_folder_shards"](spark, data_dir, max_files=3)
    assert_rows_equal(packed_df.drop("shard"), expected)
    shard_sizes = Counter((row.shard, row.folder) for row in packed_df.collect())
    assert max(shard_sizes.values()) <= 3
    assert len(dict(shard_sizes.keys())) == len(shard_sizes)


def test_sample_annotations(spark, data_dir):
    columns = ("folder", "filename", *BOX_COLUMNS, "label")
    boxes = load(data_dir, "saved_boxes")
    population = Counter(canonical([box[name] for name in columns]) for box in boxes)
    rows = QUERIES["sample_annotations"](spark, data_dir).collect()
    sample_ranks = range(1, min(100, len(boxes)) + 1)
    assert sorted(row[:2] for row in rows) == [
        (rank, len(boxes)) for rank in sample_ranks
    ]
    assert Counter(canonical(row[2:]) for row in rows) <= population


def test_approx_store_counts(spark, data_dir):
    _, exact_rows = run_sql(
        """SELECT if(grouping(dataset_id) = 1, 'all', 'dataset'), coalesce(dataset_id, ''),
                  count(*), count(DISTINCT image_id),
                  count(DISTINCT image_id) FILTER (type = 'OBJECT'),
                  count(DISTINCT category_display_name)
           FROM store_labels WHERE type IN ('IMAGE', 'OBJECT') GROUP BY ROLLUP (dataset_id)""",
        data_dir,
    )
    rows = QUERIES["approx_store_counts"](spark, data_dir).collect()
    for actual, expected in zip(sorted(rows), sorted(exact_rows), strict=True):
        assert actual[:3] == expected[:3]
        for estimate, count in zip(actual[3:], expected[3:]):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_approx_confidence_quantiles(spark, data_dir):
    values_sql = """SELECT name, if(cause IS NULL, 'image', 'object'), list(confidence)
                FROM store_image_issues JOIN store_issue_type ON id = type_id
                WHERE isfinite(confidence) GROUP BY ALL"""
    rows = QUERIES["approx_confidence_quantiles"](spark, data_dir).collect()
    _assert_quantiles(rows, run_sql(values_sql, data_dir)[1], (0.1, 0.5, 0.9, 0.99))


def test_approx_box_size_quantiles(spark, data_dir):
    values_sql = """SELECT dataset_id, category_display_name, list(box[3] * box[4])
                FROM (SELECT *, bounding_box::DOUBLE[] AS box FROM store_labels)
                WHERE type = 'OBJECT' AND category_display_name IS NOT NULL
                  AND len(box) = 4 AND list_count(box) = 4 AND box[3] > 0 AND box[4] > 0
                GROUP BY ALL"""
    rows = QUERIES["approx_box_size_quantiles"](spark, data_dir).collect()
    _assert_quantiles(rows, run_sql(values_sql, data_dir)[1], (0.05, 0.5, 0.95))


def test_approx_frequent_labels(spark, data_dir):
    boxes = (row for row in load(data_dir, "store_labels") if row["type"] == "OBJECT")
    counts = Counter(box["category_display_name"] for box in boxes)
    del counts[None]
    n_total = counts.total()
    rows = QUERIES["approx_frequent_labels"](spark, data_dir).collect()
    assert {row.label for row in rows} >= {
        name for name in counts if counts[name] >= n_total / 100
    }
    for row in rows:
        assert row.n_total == n_total and counts[row.label] >= 0.005 * n_total
        assert abs(row.approx_boxes - counts[row.label]) <= 0.002 * n_total


def test_suggest_task_tags(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    listings = sorted(load(data_dir, "hub_catalog"), key=lambda row: row["listed_at"])
    prefix = "task_categories:"
    expected, train_counts = {}, Counter()
    for entry_id, tags in {row["id"]: row["tags"] or [] for row in listings}.items():
        tasks = {
            tag.removeprefix(prefix) for tag in tags if tag and tag.startswith(prefix)
        }
        if len(tasks) == 1 and md5(entry_id.encode())[0] not in "012":
            train_counts.update(tasks)
        elif len(tasks) <= 1:
            expected[entry_id] = min(tasks, default=None)

    rows = QUERIES["suggest_task_tags"](spark, data_dir).collect()
    assert (
        len(rows) == len(expected)
        and {row.id: row.true_task for row in rows} == expected
    )
    assert all(
        row.predicted_task in train_counts and 0 <= row.score <= 1 for row in rows
    )
    held_out = [row for row in rows if row.true_task is not None]
    accuracy = np.mean([row.true_task == row.predicted_task for row in held_out])
    majority_baseline = np.mean(
        [row.true_task == train_counts.most_common(1)[0][0] for row in held_out]
    )
    assert accuracy >= majority_baseline + 0.15


def _add_nullable(start, length):
    return None if start is None or length is None else start + length


def _make_outline_mask(boxes, width, height):
    rows, columns = np.indices((height, width))
    mask = np.zeros((height, width), bool)
    for x, y, box_width, box_height in boxes:
        left, top, right, bottom = map(
            math.floor, (x, y, x + box_width, y + box_height)
        )
        inset = np.minimum.reduce(
            [columns - left, right - columns, rows - top, bottom - rows]
        )
        mask |= (inset >= 0) & (inset < 3)
    return mask


def _assert_quantiles(rows, groups, probabilities):
    for row, (*key, values) in zip(sorted(rows), sorted(groups), strict=True):
        values = np.array(values)
        assert row[:3] == (*key, len(values))
        assert list(row[3:]) == sorted(row[3:])
        for probability, estimate in zip(probabilities, row[3:], strict=True):
            assert estimate in values
            assert (values < estimate).mean() <= probability + 0.01
            assert (values <= estimate).mean() >= probability - 0.01
