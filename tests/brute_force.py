"""Row-by-row reference implementations of queries SQL cannot express. Each yields plain tuples."""

from __future__ import annotations

import hashlib
import io
import json
import math
import re
import tarfile
from collections import Counter, defaultdict
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests import pictures
from tests.tables import load

IMAGE_SUFFIXES = (".jpg", ".jpeg", ".png", ".gif", ".bmp", ".tiff")
BOX_COLUMNS = ("col_x", "row_y", "width", "height")
ANNOTATION_COLUMNS = {
    "image": ("filename", "label"),
    "object": ("filename", *BOX_COLUMNS, "label"),
}


def md5(content):
    return hashlib.md5(content).hexdigest()


def has_suffix(name):
    return name is not None and name.lower().endswith(IMAGE_SUFFIXES)


def all_finite(values):
    return all(value is not None and math.isfinite(value) for value in values)


def load_hub_rows(data_dir):
    """Return each dataset's rows in ``row_id`` order, flattened and with filenames resolved."""
    datasets = defaultdict(list)
    for row in sorted(load(data_dir, "hub_images"), key=lambda row: row["row_id"]):
        image = row["image"] or {}
        objects = row["objects"] or {}
        row = SimpleNamespace(**row, content=image.get("bytes"))
        row.boxes, row.categories = objects.get("bbox"), objects.get("category")
        row.facts = pictures.facts(row.content)
        row.kept_name = image.get("path") if has_suffix(image.get("path")) else None
        row.filename = row.kept_name or _generate_filename(row)
        datasets[row.dataset_id].append(row)
    return datasets


def assign_labels_and_status(
    rows, dataset=None, *, classes=False, categories=False, boxes=False
):
    """Set ``label_name``, ``category_name`` and ``status`` on the rows of one dataset."""
    used_ids = {
        category
        for row in rows
        for category in row.categories or []
        if category is not None
    }
    names = dataset["bbox_label_names"] if categories else []
    if used_ids and used_ids == set(range(1, len(used_ids) + 1)):
        names = ["Unknown", *names]
    names_by_id = {index: names[index] for index in range(-len(names), len(names))}
    class_names = dict(enumerate(dataset["class_names"] or [])) if classes else {}
    latest_by_filename = {}
    for row in rows:
        row.label_name = class_names.get(row.label)
        has_categories = categories and row.categories is not None
        row.category_name = (
            [names_by_id.get(category) for category in row.categories]
            if has_categories
            else None
        )
        row.pairs = list(zip(row.boxes or [], row.category_name or []))
        has_malformed_box = any(
            not box or len(box) != 4 or None in box for box, _ in row.pairs
        )
        errors = {
            "bad_name": bool({"/", "\0"} & set(row.filename))
            or len(row.filename.encode()) > 255,
            "bad_label": classes and row.label_name is None,
            "bad_category": categories
            and (not has_categories or None in row.category_name),
            "bad_box": boxes and (row.boxes is None or has_malformed_box),
            "bad_image": row.facts is None,
        }
        row.status = next(
            (error for error, failed in errors.items() if failed), "overwritten"
        )
        row.accepted = row.status == "overwritten"
        if row.accepted:
            latest_by_filename[row.filename] = row
    for row in latest_by_filename.values():
        row.status = "saved"
    for row in rows:
        row.file = latest_by_filename.get(row.filename)
    return rows


def prepare_plain_images(data_dir):
    for rows in load_hub_rows(data_dir).values():
        for row in assign_labels_and_status(rows):
            size = row.facts[2:] if row.status == "saved" else (None, None)
            yield row.row_id, row.dataset_id, row.kept_name, row.filename, row.status, *size


def saved_images(data_dir):
    for rows in load_hub_rows(data_dir).values():
        filename_counts = Counter(
            row.filename for row in assign_labels_and_status(rows) if row.accepted
        )
        for row in rows:
            if row.status == "saved":
                names = row.kept_name, row.filename
                yield row.row_id, row.dataset_id, *names, filename_counts[
                    row.filename
                ], *row.facts[2:]


def prepare_classification_datasets(data_dir):
    for dataset, rows in _iter_datasets(data_dir, "label_key"):
        for row in assign_labels_and_status(rows, dataset, classes=True):
            names = row.kept_name, row.filename, row.label_name
            yield row.row_id, row.dataset_id, row.split, *names, row.status


def prepare_detection_datasets(data_dir):
    for dataset, rows in _iter_datasets(data_dir, "bbox_label_names"):
        for row in assign_labels_and_status(rows, dataset, categories=True):
            names = row.kept_name, row.filename, row.category_name
            yield row.row_id, row.dataset_id, *names, row.status


def prepare_first_images(data_dir):
    for dataset, rows in _iter_datasets(data_dir):
        limit = dataset["num_images"]
        if limit is not None and not 0 <= limit <= len(rows):
            yield dataset["dataset_id"], -1, True, None, None, None, None
            continue
        options = {
            "classes": dataset["label_key"],
            "categories": dataset["bbox_label_names"],
        }
        for position, row in enumerate(
            assign_labels_and_status(rows[:limit], dataset, **options)
        ):
            names = row.kept_name, row.label_name, row.category_name
            yield row.dataset_id, position, False, row.row_id, *names


def export_classification_bundles(data_dir):
    for dataset, rows in _iter_datasets(data_dir, "label_key"):
        for row in assign_labels_and_status(rows, dataset, classes=True):
            if row.accepted:
                names = row.kept_name, row.filename, row.label_name
                yield row.dataset_id, *names, *row.file.facts[2:]


def export_detection_bundles(data_dir):
    for dataset, rows in _iter_datasets(data_dir, "bbox_key", "bbox_label_names"):
        for row in assign_labels_and_status(rows, dataset, categories=True, boxes=True):
            for box, name in row.pairs if row.accepted else []:
                yield row.dataset_id, row.kept_name, row.filename, *box, name


def export_many_datasets(data_dir):
    for dataset, rows in _iter_datasets(data_dir):
        classes = dataset["label_key"]
        boxes = dataset["bbox_key"] and dataset["bbox_label_names"]
        assign_labels_and_status(
            rows, dataset, classes=classes, categories=boxes, boxes=boxes
        )
        accepted = [row for row in rows if row.accepted]
        yield (
            dataset["dataset_id"],
            len(rows) - len(accepted),
            len({row.filename for row in accepted}),
            len(accepted) if classes else 0,
            sum(len(row.pairs) for row in accepted),
        )


def decode_images(data_dir):
    for row in _iter_all_rows(data_dir):
        n_bytes = None if row.content is None else len(row.content)
        yield row.row_id, row.dataset_id, n_bytes, bool(row.facts), *(
            row.facts or [None] * 4
        )


def convert_images_rgb(data_dir):
    for row in _iter_all_rows(data_dir):
        if row.facts:
            is_lossless = row.facts.image_format != "jpeg"
            digest = md5(pictures.rgb(row.content).tobytes()) if is_lossless else None
            yield row.row_id, *row.facts[2:], row.facts.color_mode != "rgb", digest


def boxes_outside_images(data_dir):
    for row in _iter_all_rows(data_dir):
        for index, box in enumerate(row.boxes or []) if row.facts else []:
            error = _get_box_error(box, *row.facts[2:])
            if error:
                yield row.row_id, index, row.dataset_id, *row.facts[2:], *error


def described_files(data_dir):
    for file in load(data_dir, "saved_files"):
        content, name = file["content"], file["filename"]
        size = (pictures.facts(content) or [None] * 4)[2:]
        yield file["folder"], name, len(content), md5(content), has_suffix(name), *size


def linked_images(data_dir):
    """Yield the status of each saved or referenced file, omitting generated filenames."""
    files = {
        (f["folder"], f["filename"]): f["content"]
        for f in load(data_dir, "saved_files")
    }
    referenced_keys = {
        (box["folder"], box["filename"]) for box in load(data_dir, "saved_boxes")
    }
    for key in referenced_keys | files.keys():
        metadata = pictures.facts(files.get(key))
        status = "saved" if metadata else "bad_image" if key in files else "missing"
        checksum = md5(files[key]) if key in files else None
        kept_name = key[1] if has_suffix(key[1]) else None
        yield *key, kept_name, status, checksum, *(metadata or [None] * 4)[2:]


def saved_annotations(data_dir):
    kind_by_filename = {
        f"{kind}_annotations.parquet": kind for kind in ANNOTATION_COLUMNS
    }
    for file in load(data_dir, "unpacked_files"):
        folder, name = file["folder"], file["filename"]
        is_part_file = name.endswith(".parquet") and name[0] not in "._"
        kind = kind_by_filename.get(name) or (
            is_part_file and kind_by_filename.get(folder.rpartition("/")[2])
        )
        try:
            table = pq.read_table(io.BytesIO(file["content"])).select(
                ANNOTATION_COLUMNS[kind]
            )
        except (KeyError, OSError, ValueError):
            continue
        type_patterns = defaultdict(
            lambda: "string", dict.fromkeys(BOX_COLUMNS, "^u?int|float|double")
        )
        if all(
            re.search(f"null|{type_patterns[c.name]}", str(c.type))
            for c in table.schema
        ):
            for index, row in enumerate(table.to_pylist()):
                box = (
                    None if row.get(column) is None else float(row[column])
                    for column in BOX_COLUMNS
                )
                yield f"{folder}/{name}", index, kind, row["filename"], *box, row[
                    "label"
                ]


def bundles(data_dir):
    """Yield each archive with its ordered ``members``, ``files`` by name and parsed ``tables``."""
    for row in load(data_dir, "bundle_archives"):
        archive = SimpleNamespace(**row, members=_read_tar_members(row["content"]))
        archive.files = dict(archive.members or [])
        archive.images = {
            name: body
            for name, body in archive.files.items()
            if has_suffix(name) and "/" not in name
        }
        archive.tables = {
            kind: _annotations(archive.files[name], kind)
            for kind in ANNOTATION_COLUMNS
            if (name := f"{kind}_annotations.parquet") in archive.files
        }
        archive.rows = {
            kind: archive.tables.get(kind) or [] for kind in ANNOTATION_COLUMNS
        }
        yield archive


def unpack_archives(data_dir):
    for archive in bundles(data_dir):
        if archive.members is None:
            yield archive.archive_path, -1, None, None, None, "broken"
        for index, (name, body) in enumerate(archive.members or []):
            status = (
                "unsafe"
                if name.startswith("/") or ".." in name.split("/")
                else "extracted"
            )
            yield archive.archive_path, index, name, len(body), md5(body), status


def scan_annotation_files(data_dir):
    for archive in bundles(data_dir):
        for kind, rows in archive.rows.items():
            for index, row in enumerate(rows):
                yield archive.archive_path, kind, index, *map(
                    row.get, ANNOTATION_COLUMNS["object"]
                )


def audit_archives(data_dir):
    for archive in bundles(data_dir):
        if archive.members is None:
            yield archive.archive_path, True, *[None] * 7
            continue
        images = set(filter(has_suffix, archive.files))
        annotated = {
            row["filename"] for rows in archive.rows.values() for row in rows
        } - {None}
        yield (
            archive.archive_path,
            False,
            len(images),
            sum(pictures.facts(archive.files[name]) is None for name in images),
            list(archive.tables.values()).count(None),
            len(archive.rows["image"]),
            len(archive.rows["object"]),
            len(annotated - images),
            len(images - annotated),
        )


def load_archives_to_store(data_dir):
    uploads = defaultdict(list)
    for archive in bundles(data_dir):
        for name in archive.images:
            uploads[archive.dataset_name, name].append(archive)
    for (dataset_name, name), archives in uploads.items():
        latest = max(
            archives, key=lambda archive: (archive.uploaded_at, archive.archive_path)
        )
        labels = [
            row["label"] for row in latest.rows["image"] if row["filename"] == name
        ]
        labels = sorted(label for label in labels if label is not None)
        n_boxes = sum(row["filename"] == name for row in latest.rows["object"])
        source_info = latest.archive_path, len(archives), len(latest.images[name])
        yield dataset_name, name, *source_info, labels, n_boxes


def upload_totals(data_dir):
    uploads = defaultdict(list)
    for archive in bundles(data_dir):
        uploads[archive.dataset_name].append(archive)
    for dataset_name, archives in uploads.items():
        images = [image for archive in archives for image in archive.images.items()]
        yield (
            dataset_name,
            len(archives),
            sum(archive.members is None for archive in archives),
            len(images),
            sum(len(body) for _, body in images),
            len(dict(images)),
            max(archive.uploaded_at for archive in archives),
        )


def _generate_filename(row):
    key = json.dumps(
        [row.dataset_id, str(row.row_id)], ensure_ascii=False, separators=(",", ":")
    )
    digest = md5(key.encode())
    return f"{digest[:8]}-{digest[8:12]}-3{digest[13:16]}-8{digest[17:20]}-{digest[20:]}.jpg"


def _iter_all_rows(data_dir):
    return (row for rows in load_hub_rows(data_dir).values() for row in rows)


def _iter_datasets(data_dir, *required):
    rows = load_hub_rows(data_dir)
    for dataset in load(data_dir, "hub_datasets"):
        if all(dataset[column] for column in required):
            yield dataset, rows[dataset["dataset_id"]]


def _get_box_error(box, image_width, image_height):
    if not box or len(box) != 4 or not all_finite(box):
        return "malformed", None
    x, y, width, height = box
    if width <= 0 or height <= 0:
        return "empty", None
    overlap_width = min(x + width, image_width) - max(x, 0)
    overlap_height = min(y + height, image_height) - max(y, 0)
    if overlap_width <= 0 or overlap_height <= 0:
        return "outside", 0.0
    if x < 0 or y < 0 or x + width > image_width or y + height > image_height:
        return "overhanging", overlap_width * overlap_height / (width * height)
    return None


def _read_tar_members(content):
    try:
        with tarfile.open(fileobj=io.BytesIO(content), mode="r:") as archive:
            files = [member for member in archive.getmembers() if member.isfile()]
            if any(content[archive.offset : archive.offset + 512]):
                return None
            return [
                (file.name.removeprefix("./"), archive.extractfile(file).read())
                for file in files
            ]
    except tarfile.TarError:
        return None


def _annotations(content, kind):
    try:
        return (
            pq.read_table(io.BytesIO(content))
            .select(ANNOTATION_COLUMNS[kind])
            .to_pylist()
        )
    except (ValueError, KeyError, OSError):
        return None
