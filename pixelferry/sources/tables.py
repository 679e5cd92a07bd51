"""Read Parquet tables with explicit schemas, stored in one folder as ``<name>.parquet``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pixelferry import schemas
from pixelferry.model import Hub, Store


def literal_path(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def read_parquet(
    spark: SparkSession, schema: StructType, *locations: str, **options: str
) -> DataFrame:
    """Read Parquet files with an explicit schema, which avoids a schema inference job."""
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*map(literal_path, locations))
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).where(lit(False))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``schemas.TABLES``, stored as a single file or as a folder of files."""
    return read_parquet(spark, schemas.TABLES[name], f"{data_dir}/{name}.parquet")


def read_hub(spark: SparkSession, data_dir: str) -> Hub:
    """Read the hub datasets selected for export, along with their rows."""
    return Hub(
        *(read_table(spark, data_dir, name) for name in ("hub_images", "hub_datasets"))
    )


def read_store(spark: SparkSession, data_dir: str) -> Store:
    """Read a Parquet snapshot of the store."""
    table_names = (
        "store_images",
        "store_labels",
        "store_image_issues",
        "store_issue_type",
    )
    return Store(*(read_table(spark, data_dir, name) for name in table_names))
