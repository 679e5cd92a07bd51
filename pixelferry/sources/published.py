"""Read and validate published datasets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pixelferry import schemas
from pixelferry.session import get_target_parallelism
from pixelferry.sinks.versions import VersionedOutput
from pixelferry.sources.expansion import expand_rows
from pixelferry.sources.tables import empty_table, read_parquet
from pixelferry.storage import Folder, open_file

# The subfolder of a publishing run that contains one ``dataset_id=...`` partition per dataset.
DATASETS_FOLDER = "datasets"


def get_published_folders(spark: SparkSession, output: str) -> dict[str, list[str]]:
    """Return each dataset's current shard folder, grouped by the run that wrote it."""
    folders_by_run: dict[str, list[str]] = {}
    for folder in VersionedOutput(spark, output).folders():
        folders_by_run.setdefault(folder.rpartition("/")[0], []).append(folder)
    return folders_by_run


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest version of every dataset, with ``dataset_id`` and the five export columns."""
    schema = schemas.EXPORT_BY_DATASET
    run_dfs = [
        read_parquet(spark, schema, *folders, basePath=base_path)
        for base_path, folders in get_published_folders(spark, output).items()
    ]
    df = (
        reduce(DataFrame.unionByName, run_dfs)
        if run_dfs
        else empty_table(spark, schema)
    )
    # Spark reads an empty-string partition value back as null.
    return df.fillna({"dataset_id": ""}).select(schema.names)


def validate_published_schema(spark: SparkSession, output: str) -> None:
    """Raise ``ValueError`` unless every shard's footer schema exactly matches the export schema."""
    expected_schema = schemas.EXPORT.simpleString()

    def list_shards(folder: str) -> Iterator[tuple]:
        shard_names = (
            entry.path for entry in Folder(folder).list() if entry.path[0] not in "._"
        )
        return ((f"{folder}/{name}",) for name in shard_names)

    def check_shard_schema(shard: str) -> Iterator[tuple]:
        with open_file(shard) as source:
            actual_schema = from_arrow_schema(pq.read_schema(source)).simpleString()
        if actual_schema != expected_schema:
            yield (f"{shard} holds {actual_schema} instead of the export schema",)

    folders = pa.array(VersionedOutput(spark, output).folders(), pa.string())
    folders_df = spark.createDataFrame(pa.table({"folder": folders}))
    shards_df = expand_rows(
        folders_df, ["folder"], list_shards, schemas.make_struct(shard=schemas.STRING)
    )
    error_schema = schemas.make_struct(problem=schemas.STRING)
    errors_df = expand_rows(
        shards_df.repartition(get_target_parallelism(spark)),
        ["shard"],
        check_shard_schema,
        error_schema,
    )
    first_error = errors_df.agg(F.min("problem")).first()[0]
    if first_error:
        raise ValueError(first_error)
