"""Helpers to build small input tables and tar bundles, and to read outputs without Spark."""

from __future__ import annotations

import io
import tarfile
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pixelferry import schemas
from pixelferry.model import Hub, Store
from tests import pictures

CUTOFF = datetime(2025, 3, 1, tzinfo=timezone.utc)


def at(hours):
    return CUTOFF + timedelta(hours=hours)


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[name]))


def write_tables(folder, **tables):
    """Write every table as Parquet and return the folder path.

    Each keyword argument gives a table's rows as a list of dicts. Omitted tables are written empty.
    """
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def load(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def make_table_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), schemas.TABLES[name])


def make_hub_row(
    row_id, path="a.jpg", content=pictures.jpeg(4, 3), dataset_id="ann/cats", **columns
):
    image = {"bytes": content, "path": path}
    return {
        "row_id": row_id,
        "dataset_id": dataset_id,
        "split": "train",
        "image": image,
        **columns,
    }


def hub(spark, rows, *datasets):
    return Hub(
        make_table_df(spark, "hub_images", rows),
        make_table_df(spark, "hub_datasets", datasets),
    )


def image(image_id, dataset_id="d", hours=0):
    uri = f"{image_id}.jpg"
    return {
        "id": image_id,
        "dataset_id": dataset_id,
        "image_uri": uri,
        "created_at": at(hours),
    }


def label(label_id, image_id, name, box=None, dataset_id="d", hours=0):
    return {
        "id": label_id,
        "dataset_id": dataset_id,
        "image_id": image_id,
        "type": "OBJECT" if box else "IMAGE",
        "category_display_name": name,
        "bounding_box": box,
        "created_at": at(hours),
    }


def issue(image_id, cause=None, dataset_id="d", hours=0, **columns):
    base_row = {
        "dataset_id": dataset_id,
        "image_id": image_id,
        "type_id": 1,
        "cause": cause,
    }
    return {**base_row, "created_at": at(hours), **columns}


def store(spark, images=(), labels=(), issues=()):
    return Store(
        make_table_df(spark, "store_images", images),
        make_table_df(spark, "store_labels", labels),
        make_table_df(spark, "store_image_issues", issues),
        make_table_df(spark, "store_issue_type", [{"id": 1, "name": "blur"}]),
    )


def upload(path, content, hours=0, name="cats"):
    metadata = {"archive_path": path, "dataset_name": name, "uploaded_at": at(hours)}
    return {**metadata, "content": content}


def parquet(**columns):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def make_box_parquet(*rows):
    column_names = schemas.ANNOTATION_COLUMNS["object"]
    return parquet(
        **{name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    )


def tar(*members):
    """Build a tar archive from (name, content) pairs.

    ``None`` content creates a directory, and a string creates a symlink to that target.
    """
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members:
            member = tarfile.TarInfo(name)
            if content is None:
                member.type, content = tarfile.DIRTYPE, b""
            elif isinstance(content, str):
                member.type, member.linkname, content = tarfile.SYMTYPE, content, b""
            member.size = len(content)
            archive.addfile(member, io.BytesIO(content))
    return buffer.getvalue()


def untar(path):
    with tarfile.open(path, "r:") as archive:
        return {member.name: archive.extractfile(member).read() for member in archive}


def read_files_recursively(folder):
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}
