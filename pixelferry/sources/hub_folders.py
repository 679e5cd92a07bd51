"""Read datasets stored in the hub's Parquet directory layouts::

<dataset id>/<configuration>/<split>/*.parquet
<dataset id>/train-00000-of-00004.parquet
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    from_json,
    length,
    lit,
    max_by,
    min_by,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substr,
    substring_index,
    try_url_decode,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from pixelferry.model import DatasetSpec, Hub
from pixelferry.scale import broadcast_if_small, repartition_by_bytes
from pixelferry.schemas import HUB_IMAGES, LONG, STRING, extend_struct, make_struct
from pixelferry.session import qualify_path, get_target_parallelism
from pixelferry.sinks.tables import materialize
from pixelferry.sources.expansion import expand_rows
from pixelferry.sources.folders import list_files
from pixelferry.sources.hub_frames import (
    SPLIT_ORDER,
    normalize_columns,
    require_columns,
    get_source_column_mapping,
    specs_to_dataframe,
)
from pixelferry.sources.tables import empty_table, read_parquet
from pixelferry.storage import Folder, split_location

DEFAULT_CONFIG = "default"

_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
# Capture groups: split, shard index and shard count. The hub may append a checksum to the name.
_FLAT_SHARD_PATTERN = (
    r"\A(?:data/)?(\w+)-(\d{5,9})-of-(\d{5,9})(?:-[0-9a-f]+)?\.parquet\z"
)
# Spark's readers skip files and folders whose names start with a dot or an underscore.
_HIDDEN_PATH_PATTERN = r"(\A|/)[._]"
_BATCH_ROWS = 128


def config_folder(spec: DatasetSpec) -> str:
    """Return the percent-encoded folder of a dataset configuration, relative to the root."""
    return (
        f"{quote(spec.dataset_id)}/{quote(spec.config_name or DEFAULT_CONFIG, safe='')}"
    )


def split_rank(split: Column) -> Column:
    """Return a split's 1-based position in ``SPLIT_ORDER``. Unknown splits rank last."""
    position = array_position(lit(list(SPLIT_ORDER)), split)
    return when(position > 0, position).otherwise(len(SPLIT_ORDER) + 1)


def path_in_dataset(folders: Mapping[str, str]) -> Column:
    """Return a listed file's ``path`` relative to its dataset folder."""
    return substr("path", length(_map_lookup(folders, col("dataset_id"))) + 2)


def read_hub_folders(
    spark: SparkSession,
    root: str,
    specs: Sequence[DatasetSpec],
    folders: Mapping[str, str] | None = None,
) -> Hub:
    """Load the specified configuration of each dataset, with all its splits concatenated.

    ``row_id`` is the row's zero-based position in its dataset. It is derived from the row counts
    in the Parquet footers, so assigning it requires no sort or shuffle of the rows. Class names
    missing from a spec are also read from the footers. A split folder may be named ``<split>`` or
    ``split=<split>``, and its files are ordered by name.

    Args:
        folders: Each dataset's parent folder of splits, relative to ``root``. Defaults to
            :func:`config_folder`.

    Raises:
        FileNotFoundError: A dataset has no folder for the configuration.
        ValueError: A file is missing a required column, or class names differ between the files
            of a dataset.
    """
    root = qualify_path(spark, root)
    folders = folders or {spec.dataset_id: config_folder(spec) for spec in specs}
    relative_path = path_in_dataset(folders)
    files = list_files(spark, root, folders, fan_out_levels=1)
    files = files.where(
        relative_path.endswith(".parquet") & ~relative_path.rlike(_HIDDEN_PATH_PATTERN)
    )
    _raise_if_any_files(
        files.where(size(F.split(relative_path, "/")) != 2),
        "does not lie in the folder of a split",
    )
    raw_split = regexp_extract(relative_path, r"\A(?:split=)?([^/]*)", 1)
    split = coalesce(
        try_url_decode(F.replace(raw_split, lit("+"), lit("%2B"))), raw_split
    )
    specs = [
        replace(spec, config_name=spec.config_name or DEFAULT_CONFIG) for spec in specs
    ]
    hub = _load_hub(
        files.withColumns({"split": split, "number": lit(0)}), root, specs, folders, 2
    )
    return replace(hub, rows=hub.rows.drop("shard"))


def read_flat_shards(
    spark: SparkSession,
    root: str,
    specs: Sequence[DatasetSpec],
    folders: Mapping[str, str] | None = None,
) -> Hub:
    """Load datasets whose shard file names encode the split and shard index.

    Behaves like :func:`read_hub_folders`, but reads shards from the dataset folder or its ``data``
    subfolder and ignores other files. Each row also includes its ``shard`` file name.

    Args:
        folders: Each dataset's folder relative to ``root``. Defaults to the dataset id.

    Raises:
        ValueError: As for :func:`read_hub_folders`, or if a split's shards do not match the shard
            count in their file names.
    """
    root = qualify_path(spark, root)
    folders = folders or {spec.dataset_id: spec.dataset_id for spec in specs}
    relative_path = path_in_dataset(folders)
    split, shard_index, shard_count = (
        regexp_extract(relative_path, _FLAT_SHARD_PATTERN, group) for group in (1, 2, 3)
    )
    files = (
        list_files(spark, root, folders, fan_out_levels=0)
        .where(relative_path.rlike(_FLAT_SHARD_PATTERN))
        .withColumns(
            {
                "split": split,
                "number": shard_index.cast("int"),
                "of": shard_count.cast("int"),
            }
        )
    )
    n_valid_shards = count_distinct(when(col("number") < col("of"), col("number")))
    is_complete = (
        (count("*") == n_valid_shards)
        & (F.min("of") == n_valid_shards)
        & (F.max("of") == n_valid_shards)
    )
    splits = files.groupBy("dataset_id", "split").agg(
        F.min("path").alias("path"), is_complete.alias("is_whole")
    )
    _raise_if_any_files(
        splits.where("NOT is_whole"),
        "belongs to a split with missing or surplus shards",
    )
    return _load_hub(files, root, specs, folders, 1)


def _raise_if_any_files(files: DataFrame, message: str) -> None:
    path = files.select(F.min("path")).first()[0]
    if path is not None:
        raise ValueError(f"{path} {message}")


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return from_json(lit(json.dumps(dict(mapping))), "map<string, string>")[key]


def _load_hub(
    files: DataFrame,
    root: str,
    specs: Sequence[DatasetSpec],
    folders: Mapping[str, str],
    depth: int,
) -> Hub:
    """Build a hub from a file listing that has ``split`` and ``number`` columns.

    The files are ``depth`` levels below their dataset folder.
    """
    spark = files.sparkSession
    files = materialize(_with_footer_metadata(files, root, specs), "hub-files")
    layouts = _resolve_layouts(files, {spec.dataset_id: spec for spec in specs}, root)
    hidden_files = files.where(col("path").rlike(_HIDDEN_PATH_PATTERN))
    has_hidden_files = not hidden_files.isEmpty()

    resolved_specs = []
    scan_groups = defaultdict(dict)
    for spec in specs:
        schema, class_names = layouts.get(spec.dataset_id, (None, None))
        if schema is not None:
            column_mapping = tuple(get_source_column_mapping(spec).items())
            scan_groups[schema, column_mapping][
                folders[spec.dataset_id]
            ] = spec.dataset_id
        resolved_specs.append(
            replace(spec, class_names=spec.class_names or class_names)
        )

    scans = []
    for (schema, column_mapping), dataset_by_folder in scan_groups.items():
        source_dfs = [_scan_folders(spark, root, schema, dataset_by_folder, depth)]
        if has_hidden_files:
            group_hidden_files = hidden_files.where(
                col("dataset_id").isin(*dataset_by_folder.values())
            )
            source_dfs.append(_read_hidden_files(group_hidden_files, root, schema))
        for df in source_dfs:
            scans.append(
                df.select("_at.*", *normalize_columns(schema, dict(column_mapping)))
            )
    rows = empty_table(spark, extend_struct(HUB_IMAGES, shard=STRING))
    if scans:
        rows = (
            reduce(DataFrame.unionByName, scans)
            .join(
                broadcast_if_small(_compute_file_offsets(files)), ["path", "dataset_id"]
            )
            .withColumn("row_id", col("first_position") + col("row_index"))
            .select(*HUB_IMAGES.names, substring_index("path", "/", -1).alias("shard"))
        )
    return Hub(rows, specs_to_dataframe(spark, resolved_specs))


def _with_footer_metadata(
    files: DataFrame, root: str, specs: Sequence[DatasetSpec]
) -> DataFrame:
    """Add each file's row count and ``layout`` (its schema and class names, as JSON)."""
    folder = Folder(root)
    column_mappings = {
        spec.dataset_id: get_source_column_mapping(spec) for spec in specs
    }

    def read_footer(dataset_id: str, path: str) -> Iterator[tuple]:
        with folder.open(path) as source:
            footer = pq.read_metadata(source)
        file_schema = footer.schema.to_arrow_schema()
        read_schema = pa.schema(
            field
            for field in file_schema
            if field.name in column_mappings[dataset_id].values()
        )
        class_names = _class_names(
            footer.metadata or {}, column_mappings[dataset_id]["label"]
        )
        layout = [from_arrow_schema(read_schema).toNullable().jsonValue(), class_names]
        yield dataset_id, path, footer.num_rows, json.dumps(layout)

    output_schema = make_struct(
        dataset_id=STRING, path=STRING, n_rows=LONG, layout=STRING
    )
    repartitioned = files.repartition(
        get_target_parallelism(files.sparkSession), "path"
    )
    return expand_rows(
        repartitioned, ["dataset_id", "path"], read_footer, output_schema
    )


def _class_names(metadata: Mapping[bytes, bytes], column: str) -> list[str] | None:
    """Extract a column's class names from the hub's feature list or Spark's field metadata."""
    for key, value in metadata.items():
        try:
            parsed = json.loads(value)
            if key == _SPARK_SCHEMA_KEY:
                return StructType.fromJson(parsed)[column].metadata["names"]
            return parsed["info"]["features"][column]["names"]
        except (ValueError, KeyError, TypeError):
            continue
    return None


def _resolve_layouts(
    files: DataFrame, specs: Mapping[str, DatasetSpec], root: str
) -> dict[str, tuple[StructType, list[str] | None]]:
    """Return the validated schema and class names of each dataset that has files.

    Collects at most one row per spec to the driver.
    """
    summary = files.groupBy("dataset_id").agg(
        F.min("layout"),
        min_by("path", "layout"),
        F.max("layout"),
        max_by("path", "layout"),
    )
    layouts = {}
    for (
        dataset_id,
        min_layout,
        min_layout_path,
        max_layout,
        max_layout_path,
    ) in summary.collect():
        for layout, path in (
            (min_layout, min_layout_path),
            (max_layout, max_layout_path),
        ):
            schema_json, class_names = json.loads(layout)
            schema = StructType.fromJson(schema_json)
            require_columns(schema, specs[dataset_id], f"{root}/{path}")
        if min_layout != max_layout:
            raise ValueError(
                f"{min_layout_path} and {max_layout_path} differ in columns or class names"
            )
        layouts[dataset_id] = schema, class_names
    return layouts


def _compute_file_offsets(files: DataFrame) -> DataFrame:
    """Compute the offset of each file's first row within its dataset."""
    sort_keys = [split_rank(col("split")), "split", "number", "path"]
    cumulative_rows = F.sum("n_rows").over(
        Window.partitionBy("dataset_id").orderBy(sort_keys)
    )
    first_position = (cumulative_rows - col("n_rows")).alias("first_position")
    return files.select("path", "dataset_id", "split", first_position)


def _scan_folders(
    spark: SparkSession,
    root: str,
    schema: StructType,
    dataset_by_folder: Mapping[str, str],
    depth: int,
) -> DataFrame:
    """Read folders that share a schema in one scan, adding each row's source location as ``_at``.

    The dataset id is derived from the file path so that Spark can prune files when filtering on it.
    """
    locations = [f"{root}/{folder}" for folder in dataset_by_folder]
    df = read_parquet(
        spark,
        schema,
        *locations,
        recursiveFileLookup="true",
        pathGlobFilter="*.parquet",
    )
    encoded_path = regexp_replace("_metadata.file_path", "^[^/]*:(//[^/]*)?", "")
    absolute_path = url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))
    path = substr(absolute_path, lit(len(split_location(root)[2]) + 2))
    parent = regexp_replace(path, rf"(/[^/]*){{{depth}}}\z", "")
    dataset_by_subfolder = {
        f"{folder}/data": dataset for folder, dataset in dataset_by_folder.items()
    }
    dataset_id = _map_lookup(dataset_by_subfolder | dataset_by_folder, parent)
    if depth == 1:
        df = df.where(col("_metadata.file_name").rlike(_FLAT_SHARD_PATTERN))
    row_location = struct(
        path.alias("path"), dataset_id.alias("dataset_id"), "_metadata.row_index"
    )
    return df.where(~path.rlike(_HIDDEN_PATH_PATTERN)).withColumn("_at", row_location)


def _read_hidden_files(files: DataFrame, root: str, schema: StructType) -> DataFrame:
    """Read listed files that Spark skips as hidden, such as those of a split named ``_extra``.

    Returns the same columns as :func:`_scan_folders`.
    """
    folder = Folder(root)
    arrow_schema = to_arrow_schema(schema)
    location_schema = make_struct(path=STRING, dataset_id=STRING, row_index=LONG)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            with folder.open(file["path"]) as source:
                offset = 0
                for rows in pq.ParquetFile(source).iter_batches(
                    _BATCH_ROWS, columns=arrow_schema.names
                ):
                    location_arrays = [
                        pa.repeat(file[name], len(rows))
                        for name in location_schema.names[:2]
                    ]
                    location_arrays.append(
                        pa.array(np.arange(offset, offset + len(rows)))
                    )
                    row_locations = pa.StructArray.from_arrays(
                        location_arrays, location_schema.names
                    )
                    yield rows.cast(arrow_schema).append_column("_at", row_locations)
                    offset += len(rows)

    return repartition_by_bytes(files).mapInArrow(
        read_files, extend_struct(schema, _at=location_schema)
    )
