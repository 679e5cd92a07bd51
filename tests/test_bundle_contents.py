"""Check that reading annotations from written bundles uses bounded memory."""

from __future__ import annotations

import pyarrow as pa

from pixelferry.operators.bundle_contents import read_archive_annotations
from pixelferry.sources import archives as tars
from pixelferry.sources.folders import find_archives
from tests.compare import assert_rows_equal, get_physical_plan
from tests.tables import make_box_parquet, parquet, tar


def test_reading_boxes_uses_one_python_worker_per_task(spark, tmp_path):
    box = ("a.jpg", 1.0, 2.0, 3.0, 4.0, "ear")
    members = [
        ("object_annotations.parquet", make_box_parquet(*[box] * count))
        for count in (5, 2)
    ]
    members += [
        ("image_annotations.parquet", parquet(filename=["a.jpg"], label=["cat"]))
    ]
    (tmp_path / "one.tar").write_bytes(tar(("a.jpg", b"x"), *members))
    boxes_df = read_archive_annotations(find_archives(spark, tmp_path), "object")
    assert get_physical_plan(boxes_df).partition("\n\n")[0].count("MapInArrow") == 1
    assert_rows_equal(
        boxes_df.select("filename", "col_x", "row_y", "width", "height", "label"),
        [box] * 2,
    )


def test_full_shard_boxes_are_streamed_in_bounded_batches():
    content = make_box_parquet(*(("a.jpg", i, 0, 1, 1, "ear") for i in range(50_000)))
    file_batch = pa.record_batch({"kind": ["object"], "content": [content]})
    chunks = list(tars._iter_annotation_chunks(file_batch, "content"))
    assert max(sum(map(len, chunk)) for chunk in chunks) <= 8_192
    *tables, _ = (table for chunk in chunks for table in chunk)
    combined = pa.concat_tables(tables)
    assert (
        combined["row_index"].to_pylist()
        == combined["col_x"].to_pylist()
        == list(range(50_000))
    )
