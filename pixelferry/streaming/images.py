"""Assign file names to images, then convert and save them as downloaded shards arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from pixelferry.functions.images import DEFAULT_JPEG_QUALITY, register_codec
from pixelferry.model import ROW_KEY
from pixelferry.operators import preparation
from pixelferry.schemas import HUB_IMAGES, INT, LONG, STRING, extend_struct, make_struct
from pixelferry.session import run_concurrently, scratch_folder
from pixelferry.sinks.files import write_files
from pixelferry.sinks.kept_tables import KeptTables, Table
from pixelferry.sinks.tables import save_table
from pixelferry.sources.picking import broadcast_or_lookup_join
from pixelferry.streaming.arrivals import for_each_batch, spread_batch

FILES = Table(
    "files",
    make_struct(
        row_id=LONG,
        dataset_id=STRING,
        kept_name=STRING,
        filename=STRING,
        n_rows=LONG,
        width=INT,
        height=INT,
    ),
    key=("dataset_id", "filename"),
    # Shards are downloaded one dataset at a time, so each micro-batch touches few buckets.
    bucket_by=("dataset_id",),
)
QUARANTINE = Table("quarantine", extend_struct(HUB_IMAGES, reason=STRING))


def prepare_image_stream(
    rows: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    *,
    quality: int = DEFAULT_JPEG_QUALITY,
) -> StreamingQuery:
    """Save each batch of hub rows below ``output/saved_images``, and keep ``FILES`` about them.

    A file holds the greatest row of its name so far. Files are written before the batch is
    committed and generated names depend only on the row, so a replayed batch writes the same
    files again and counts its rows once.
    """
    # Register before the stream clones the session, to fail fast if the JDK is missing.
    register_codec(rows.sparkSession)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        tables = KeptTables(spark, output, FILES, QUARANTINE)
        if tables.output.has_batch(batch_id):
            return
        with scratch_folder(spark, "converted") as scratch, tables.update(
            batch_id
        ) as folder:
            with_filenames = preparation.assign_filenames(spread_batch(batch_df))
            converted = save_table(
                preparation.convert_to_jpeg(with_filenames, quality), f"{scratch}/rows"
            )

            def save_files() -> None:
                existing_records = tables.read(FILES, near=converted)
                latest_keys = FILES.put(
                    _merge_file_records(converted, existing_records), folder
                ).select(ROW_KEY)
                images = converted.select(*ROW_KEY, "folder", "filename", "jpeg")
                latest_images = broadcast_or_lookup_join(
                    images, latest_keys, ROW_KEY, is_scan=True
                )
                write_files(preparation.select_jpeg_files(latest_images), output)

            quarantined = preparation.select_quarantined_rows(converted)
            run_concurrently(
                spark, save_files, lambda: QUARANTINE.put(quarantined, folder)
            )

    return for_each_batch(rows, output, trigger_interval, process_batch)


def _merge_file_records(converted: DataFrame, existing_records: DataFrame) -> DataFrame:
    """Merge the batch's valid rows with matching ``FILES`` records, returning one row per file."""
    key_columns = list(FILES.key)
    valid_rows = converted.where(col("fault").isNull()).withColumn("n_rows", lit(1))
    matched_records = existing_records.join(
        valid_rows.select(key_columns), key_columns, "semi"
    )
    return (
        valid_rows.select(FILES.schema.names)
        .unionByName(matched_records)
        .groupBy(key_columns)
        .agg(
            F.max(struct("row_id", "kept_name", "width", "height")).alias("last"),
            F.sum("n_rows").alias("n_rows"),
        )
        .select(*key_columns, "n_rows", "last.*")
    )
