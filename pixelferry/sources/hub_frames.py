"""Normalize datasets with custom column names to the common :class:`Hub` schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelferry import schemas
from pixelferry.model import DatasetSpec, Hub
from pixelferry.sinks.tables import materialize

DEFAULT_SPLIT = "train"
# Splits are concatenated in this order, followed by any others sorted by name.
SPLIT_ORDER = ("train", "validation", "test")

_BOXES_SCHEMA = StructType([schemas.OBJECTS["bbox"], schemas.OBJECTS["category"]])


def get_source_column_mapping(spec: DatasetSpec) -> dict[str, str]:
    """Map ``image``, ``label`` and ``objects`` to the dataset's source column names."""
    return {
        "image": spec.image_key or "image",
        "label": spec.label_key or "label",
        "objects": spec.bbox_key or "objects",
    }


def require_columns(schema: StructType, spec: DatasetSpec, source_name: str) -> None:
    """Raise ``ValueError`` if a column required by the spec is missing."""
    column_mapping = get_source_column_mapping(spec)
    required_fields = {column_mapping["image"]: schemas.IMAGE}
    if spec.label_key:
        required_fields[column_mapping["label"]] = schemas.LONG
    if spec.bbox_key or spec.bbox_label_names:
        required_fields[column_mapping["objects"]] = _BOXES_SCHEMA
    schemas.require_fields(schema, schemas.make_struct(**required_fields), source_name)


def normalize_columns(
    schema: StructType, column_mapping: Mapping[str, str]
) -> list[Column]:
    """Cast ``image``, ``label`` and ``objects`` to their common types, using null if missing."""
    columns = []
    for target_name, source_name in column_mapping.items():
        data_type = schemas.HUB_IMAGES[target_name].dataType
        value = lit(None)
        if source_name in schema.names:
            value = col("`" + source_name.replace("`", "``") + "`")
            if isinstance(data_type, StructType):
                missing_fields = schemas.find_missing_fields(
                    schema[source_name].dataType, data_type
                )
                fields = [
                    lit(None) if name in missing_fields else value[name]
                    for name in data_type.names
                ]
                value = when(value.isNotNull(), struct(fields))
        columns.append(value.try_cast(data_type).alias(target_name))
    return columns


def specs_to_dataframe(spark: SparkSession, specs: Sequence[DatasetSpec]) -> DataFrame:
    """Convert the specs to a DataFrame with the ``schemas.HUB_DATASETS`` schema."""
    if len({spec.dataset_id for spec in specs}) < len(specs):
        raise ValueError("give each dataset only once")
    arrow_table = pa.Table.from_pylist(
        list(map(asdict, specs)), to_arrow_schema(schemas.HUB_DATASETS)
    )
    return spark.createDataFrame(arrow_table, schemas.HUB_DATASETS)


def union_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Union a dataset's splits in the hub's order, adding each split's name as ``split``."""
    split_names = [name for name in SPLIT_ORDER if name in splits] + sorted(
        splits.keys() - SPLIT_ORDER
    )
    split_dfs = (splits[name].withColumn("split", lit(name)) for name in split_names)
    return reduce(DataFrame.unionByName, split_dfs)


def hub_from_frames(datasets: Sequence[tuple[DatasetSpec, DataFrame]]) -> Hub:
    """Build a hub from ``(spec, DataFrame)`` pairs.

    Class names default to ``names`` in the label column's metadata. Rows are ordered by
    ``row_id``. A DataFrame without that column is assigned ids in its current order and
    materialized to shared storage, because file names and "first N" selections must stay
    deterministic across task retries.
    """
    if not datasets:
        raise ValueError("give at least one dataset")
    specs, normalized_dfs = [], []
    for spec, df in datasets:
        require_columns(df.schema, spec, f"dataset {spec.dataset_id}")
        if spec.label_key and spec.class_names is None:
            spec = replace(
                spec, class_names=df.schema[spec.label_key].metadata.get("names")
            )
        if "row_id" not in df.columns:
            indexed_df = df.withColumn("row_id", monotonically_increasing_id())
            df = materialize(indexed_df, "numbered-rows")
        split = col("split") if "split" in df.columns else lit(DEFAULT_SPLIT)
        specs.append(spec)
        normalized_dfs.append(
            df.select(
                col("row_id").cast("long"),
                lit(spec.dataset_id).alias("dataset_id"),
                split.alias("split"),
                *normalize_columns(df.schema, get_source_column_mapping(spec)),
            )
        )
    return Hub(
        reduce(DataFrame.unionByName, normalized_dfs),
        specs_to_dataframe(normalized_dfs[0].sparkSession, specs),
    )
