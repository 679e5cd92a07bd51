"""Schema definitions for the input tables and exported files."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_struct(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable fields appended."""
    return StructType([*schema, *make_struct(**fields)])


# Hub tables: encoded images with their filenames, and COCO objects as parallel arrays.
IMAGE = make_struct(bytes=BINARY, path=STRING)
OBJECTS = make_struct(
    id=ArrayType(LONG),
    area=ArrayType(LONG),
    bbox=ArrayType(ArrayType(DOUBLE)),
    category=ArrayType(LONG),
)
HUB_IMAGES = make_struct(
    row_id=LONG,
    dataset_id=STRING,
    split=STRING,
    image=IMAGE,
    label=LONG,
    objects=OBJECTS,
)
HUB_DATASETS = make_struct(
    dataset_id=STRING,
    config_name=STRING,
    image_key=STRING,
    label_key=STRING,
    bbox_key=STRING,
    class_names=ArrayType(STRING),
    bbox_label_names=ArrayType(STRING),
    num_images=LONG,
    save_path=STRING,
    dataset_name=STRING,
)
HUB_CATALOG = make_struct(
    id=STRING,
    author=STRING,
    sha=STRING,
    created_at=TIMESTAMP,
    last_modified=TIMESTAMP,
    private=BOOLEAN,
    gated=STRING,
    disabled=BOOLEAN,
    downloads=LONG,
    likes=LONG,
    paperswithcode_id=STRING,
    tags=ArrayType(STRING),
    listed_at=TIMESTAMP,
)

# Store tables.
STORE_DATASETS = make_struct(
    id=STRING, name=STRING, hub_dataset_id=STRING, created_at=TIMESTAMP
)
STORE_ISSUE_TYPE = make_struct(id=LONG, name=STRING)
STORE_IMAGES = make_struct(
    id=STRING,
    dataset_id=STRING,
    original_uri=STRING,
    image_uri=STRING,
    created_at=TIMESTAMP,
)
STORE_LABELS = make_struct(
    id=STRING,
    dataset_id=STRING,
    image_id=STRING,
    type=STRING,
    category_display_name=STRING,
    bounding_box=ArrayType(LONG),
    source=STRING,
    created_at=TIMESTAMP,
)
STORE_IMAGE_ISSUES = make_struct(
    dataset_id=STRING,
    image_id=STRING,
    type_id=LONG,
    confidence=DOUBLE,
    description=STRING,
    issue_subject_id=STRING,
    cause=STRING,
    created_at=TIMESTAMP,
)

# Folder and bundle tables.
SAVED_FILES = make_struct(folder=STRING, filename=STRING, content=BINARY)
SAVED_BOXES = make_struct(
    folder=STRING,
    filename=STRING,
    col_x=DOUBLE,
    row_y=DOUBLE,
    width=DOUBLE,
    height=DOUBLE,
    label=STRING,
)
BUNDLE_ARCHIVES = make_struct(
    archive_path=STRING, dataset_name=STRING, uploaded_at=TIMESTAMP, content=BINARY
)

TABLES = {
    "hub_datasets": HUB_DATASETS,
    "hub_images": HUB_IMAGES,
    "hub_catalog": HUB_CATALOG,
    "store_datasets": STORE_DATASETS,
    "store_issue_type": STORE_ISSUE_TYPE,
    "store_images": STORE_IMAGES,
    "store_labels": STORE_LABELS,
    "store_image_issues": STORE_IMAGE_ISSUES,
    "saved_files": SAVED_FILES,
    "saved_boxes": SAVED_BOXES,
    "bundle_archives": BUNDLE_ARCHIVES,
    "unpacked_files": SAVED_FILES,
}

# Annotation filenames and columns that the store accepts in a bundle, keyed by annotation type.
ANNOTATION_FILES = {
    "image": "image_annotations.parquet",
    "object": "object_annotations.parquet",
}
ANNOTATION_COLUMNS = {
    "image": ("filename", "label"),
    "object": ("filename", "col_x", "row_y", "width", "height", "label"),
}
BOX_COLUMNS = ("col_x", "row_y", "width", "height")

# Fixed schema for publishing enriched datasets to the hub.
IMAGE_ISSUE = make_struct(
    confidence=DOUBLE, description=STRING, duplicate_group_id=STRING, issue_type=STRING
)
OBJECT_ISSUE = extend_struct(IMAGE_ISSUE, bbox_id=STRING)
OBJECT_LABEL = make_struct(label=STRING, bbox=ArrayType(DOUBLE), bbox_id=STRING)
EXPORT = make_struct(
    image_uri=STRING,
    image_label=STRING,
    image_issues=ArrayType(IMAGE_ISSUE),
    object_labels=ArrayType(OBJECT_LABEL),
    object_issues=ArrayType(OBJECT_ISSUE),
)
EXPORT_BY_DATASET = StructType([*make_struct(dataset_id=STRING), *EXPORT])
EXPORT_BY_IMAGE = StructType(
    [*make_struct(dataset_id=STRING, image_id=STRING), *EXPORT]
)


def find_missing_fields(
    actual: DataType, expected: DataType, prefix: str = ""
) -> list[str]:
    """Recursively find fields of ``expected`` missing from ``actual``, as dotted paths."""
    if isinstance(expected, ArrayType):
        return find_missing_fields(actual, expected.elementType, prefix)
    if isinstance(actual, ArrayType):
        return find_missing_fields(actual.elementType, expected, prefix)
    if not isinstance(expected, StructType):
        return []
    actual_names = actual.names if isinstance(actual, StructType) else []
    missing = []
    for field in expected:
        path = prefix + field.name
        if field.name in actual_names:
            missing += find_missing_fields(
                actual[field.name].dataType, field.dataType, f"{path}."
            )
        else:
            missing.append(path)
    return missing


def require_fields(actual: StructType, expected: StructType, source_name: str) -> None:
    """Raise ``ValueError`` for missing fields, which Spark would silently fill with nulls."""
    missing = find_missing_fields(actual, expected)
    if missing:
        raise ValueError(f"{source_name} lacks {', '.join(missing)}")
