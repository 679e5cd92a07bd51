"""Attach the store's quality issues to the hub rows they were uploaded from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pixelferry.functions.names import has_image_suffix, path_basename
from pixelferry.model import ROW_KEY, Store
from pixelferry.operators.frames import total
from pixelferry.scale import broadcast_if_small
from pixelferry.session import run_concurrently
from pixelferry.sinks.tables import save_splits, save_table
from pixelferry.sinks.versions import VersionedOutput
from pixelferry.sources.picking import broadcast_or_lookup_join

STATUSES = ("not_uploaded", "unnamed", "missing", "ambiguous", "matched")

_NAME_KEY = ["name", "store_dataset_id"]
_STORE_IMAGE_KEY = ["image_id", "store_dataset_id"]
# Salt the join key to limit skew: rows sharing a file name are spread over up to this many tasks.
_NUM_SALTS = 1024


@dataclass(frozen=True)
class FeedbackResult:
    """Output of a feedback run. Annotated datasets are saved by split under ``folder/datasets``.

    Attributes:
        rows: The result of :func:`match_rows`.
        report: Row counts by status and ``n_unattached_issues`` for each hub dataset.
    """

    folder: str
    rows: DataFrame
    report: DataFrame


def attach_issues(
    rows: DataFrame,
    store: Store,
    store_datasets: DataFrame,
    output: str,
    *,
    is_scan: bool = False,
) -> FeedbackResult:
    """Write a copy of the hub datasets with ``status`` and ``issues`` columns added.

    Unlike published datasets, the output retains the original images, splits and class ids.

    Args:
        is_scan: Whether ``rows`` is a direct Parquet scan with unmodified columns. If so, large
            inputs can be joined to their issues without an intermediate copy.
    """
    spark = rows.sparkSession
    uploads = get_latest_uploads(store_datasets)
    with VersionedOutput(spark, output).write() as folder:
        matches = save_table(match_rows(rows, store, uploads), f"{folder}/rows")
        feedback = matches.select(*ROW_KEY, "status", "issues")
        annotated = broadcast_or_lookup_join(rows, feedback, ROW_KEY, is_scan=is_scan)
        annotated = annotated.select(*rows.columns, "status", "issues")
        report, _ = run_concurrently(
            spark,
            lambda: save_table(_build_report(matches, store), f"{folder}/report"),
            lambda: save_splits(annotated, f"{folder}/datasets"),
        )
    return FeedbackResult(folder, matches, report)


def get_latest_uploads(store_datasets: DataFrame) -> DataFrame:
    """Return the latest ``store_dataset_id`` for each uploaded hub ``dataset_id``."""
    latest = F.max(struct("created_at", "id"))["id"].alias("store_dataset_id")
    return (
        store_datasets.groupBy(col("hub_dataset_id").alias("dataset_id"))
        .agg(latest)
        .dropna()
    )


def match_rows(rows: DataFrame, store: Store, uploads: DataFrame) -> DataFrame:
    """Return each hub row's ``status``, plus ``image_id`` and sorted ``issues`` for matched rows.

    A row is matched if its image has a file name shared by exactly one hub row and exactly one
    store image within the upload. Otherwise, the status identifies the first check that failed.
    """
    path = col("image.path")
    has_filename = has_image_suffix(path)
    salted_rows = rows.join(broadcast_if_small(uploads), "dataset_id", "left").select(
        *ROW_KEY,
        "split",
        "store_dataset_id",
        when(has_filename, path).alias("name"),
        pmod(xxhash64("row_id"), lit(_NUM_SALTS)).alias("salt"),
    )
    images_by_name = store.images.groupBy(
        path_basename(col("original_uri")).alias("name"),
        col("dataset_id").alias("store_dataset_id"),
    ).agg(count("*").alias("n_images"), F.min("id").alias("image_id"))
    is_unique = (F.sum("count").over(Window.partitionBy(_NAME_KEY)) == 1) & (
        col("n_images") == 1
    )
    candidates = (
        salted_rows.groupBy(*_NAME_KEY, "salt")
        .count()
        .join(images_by_name, _NAME_KEY)
        .select(*_NAME_KEY, "salt", "image_id", is_unique.alias("is_unique"))
    )

    issue = struct(
        "confidence",
        "description",
        col("issue_subject_id").alias("duplicate_group_id"),
        "issue_type",
        col("cause").alias("bbox_id"),
    )
    issues_by_image = (
        _get_store_issues(store)
        .join(candidates.where("is_unique"), _STORE_IMAGE_KEY, "semi")
        .groupBy(_STORE_IMAGE_KEY)
        .agg(sort_array(collect_list(issue)).alias("issues"))
    )
    null_checks = [isnull(name) for name in ("store_dataset_id", "name", "is_unique")]
    conditions = [*null_checks, ~col("is_unique"), col("is_unique")]
    return salted_rows.join(
        candidates.join(issues_by_image, _STORE_IMAGE_KEY, "left"),
        [*_NAME_KEY, "salt"],
        "left",
    ).select(
        *ROW_KEY,
        "split",
        "store_dataset_id",
        coalesce(*map(when, conditions, STATUSES)).alias("status"),
        when(col("is_unique"), col("image_id")).alias("image_id"),
        when(col("is_unique"), coalesce("issues", array())).alias("issues"),
    )


def _get_store_issues(store: Store) -> DataFrame:
    return store.typed_issues().withColumnRenamed("dataset_id", "store_dataset_id")


def _build_report(matches: DataFrame, store: Store) -> DataFrame:
    counts = matches.groupBy("dataset_id", "store_dataset_id").agg(
        *(
            count_if(col("status") == status).alias(f"n_{status}")
            for status in STATUSES
        ),
        total(array_size("issues")).alias("n_attached_issues"),
    )
    issue_counts = _get_store_issues(store).groupBy("store_dataset_id").count()
    n_unattached = coalesce("count", lit(0)) - col("n_attached_issues")
    joined = counts.join(issue_counts, "store_dataset_id", "left")
    return joined.select(*counts.columns, n_unattached.alias("n_unattached_issues"))
