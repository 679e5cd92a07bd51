"""Save hub dataset images as folders of RGB JPEG files."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from pixelferry.functions.images import DEFAULT_JPEG_QUALITY
from pixelferry.model import ROW_KEY, DatasetSpec, Hub
from pixelferry.operators import preparation
from pixelferry.operators.dataset_settings import resolve_settings
from pixelferry.scale import is_broadcastable, repartition_if_small
from pixelferry.session import run_concurrently, scratch_folder
from pixelferry.sinks.files import write_files, writing_files
from pixelferry.sinks.tables import save_and_count, save_table
from pixelferry.sinks.versions import VersionedOutput
from pixelferry.sources.folders import fetch_linked_images
from pixelferry.sources.hub_frames import hub_from_frames

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PrepareResult:
    """Output of a prepare run. Each DataFrame reads the subfolder of ``folder`` with its name.

    Attributes:
        folder: The run's output folder. Images are stored in its ``saved_images`` subfolder.
        rows: The retained rows with ``filename``, label names and ``status``, without image data.
        quarantine: The invalid input rows, unmodified, with a ``reason``.
        datasets: Each dataset's folder, upload name, index base and ``problem``, if any.
        archives: The tar shards, if the run wrote any.
    """

    folder: str
    rows: DataFrame
    quarantine: DataFrame
    datasets: DataFrame | None = None
    archives: DataFrame | None = None


def prepare_images(
    rows: DataFrame,
    output: str,
    quality: int = DEFAULT_JPEG_QUALITY,
    *,
    image_root: str | None = None,
) -> PrepareResult:
    """Save the images of hub rows in one folder per dataset id, ignoring annotations.

    Args:
        image_root: Directory with one folder per dataset id, used to fetch images that have a path
            but no bytes. Rows whose file is not found are marked ``missing``. If omitted, no
            images are fetched.
    """
    if image_root is None:
        named = preparation.assign_filenames(repartition_if_small(rows))
    else:
        named = preparation.assign_filenames(
            fetch_linked_images(rows, image_root, col("dataset_id"))
        )
        missing_reason = when(col("image.bytes").isNull(), "missing")
        named = named.withColumn("fault", coalesce(missing_reason, "fault"))
    with VersionedOutput(rows.sparkSession, output).write() as folder:
        return _save_image_files(rows, named, None, folder, quality)


def prepare_datasets(
    hub: Hub, output: str, quality: int = DEFAULT_JPEG_QUALITY
) -> PrepareResult:
    """Apply each dataset's row limit, resolve its class and object names, and save its images.

    Invalid rows are quarantined and datasets with an invalid limit are rejected, without failing
    the run. Boxes are not validated, since this job does not use their coordinates.
    """
    with VersionedOutput(hub.rows.sparkSession, output).write() as folder:
        settings = write_settings(hub.ignoring("bbox_key"), folder)
        labelled = preparation.resolve_labels(repartition_if_small(hub.rows), settings)
        return _save_image_files(hub.rows, labelled, settings, folder, quality)


def prepare_dataset(
    df: DataFrame, spec: DatasetSpec, output: str, quality: int = DEFAULT_JPEG_QUALITY
) -> PrepareResult:
    """Run :func:`prepare_datasets` on one dataset, using the columns and names in ``spec``."""
    return prepare_datasets(hub_from_frames([(spec, df)]), output, quality)


def write_settings(hub: Hub, folder: str) -> DataFrame:
    """Resolve and write each dataset's settings, logging a warning if any have a problem."""
    location = f"{folder}/datasets"
    has_problem = col("problem").isNotNull()
    settings, n_problems = save_and_count(resolve_settings(hub), location, has_problem)
    if n_problems:
        logger.warning(
            "%d datasets cannot be treated as asked; see %s", n_problems, location
        )
    return settings


@contextmanager
def converting(named: DataFrame, quality: int) -> Iterator[DataFrame]:
    """Convert each image to JPEG once and yield a temporary table that is deleted on exit."""
    with scratch_folder(named.sparkSession, "converted") as scratch:
        yield save_table(preparation.convert_to_jpeg(named, quality), f"{scratch}/rows")


def write_row_status(
    validated: DataFrame, settings: DataFrame | None, folder: str
) -> PrepareResult:
    """Write the status of every row and quarantine the invalid rows."""
    statuses = preparation.with_status(validated.drop("image", "jpeg"))
    rows, quarantine = run_concurrently(
        validated.sparkSession,
        lambda: save_table(statuses, f"{folder}/rows"),
        lambda: save_table(
            preparation.select_quarantined_rows(validated), f"{folder}/quarantine"
        ),
    )
    return PrepareResult(folder, rows, quarantine, settings)


def _save_image_files(
    rows: DataFrame,
    named: DataFrame,
    settings: DataFrame | None,
    folder: str,
    quality: int,
) -> PrepareResult:
    """Write each image as it is converted, deferring those whose file name a later row reuses.

    Deferred images are staged in a temporary table and saved only if all later rows with the same
    file name are invalid.
    """
    overwritten = preparation.find_overwritten_rows(rows).withColumn("waits", lit(True))
    if is_broadcastable(overwritten):
        named = named.join(broadcast(overwritten), ROW_KEY, "left")
    else:
        named = named.withColumn("waits", lit(True))
    jpeg = col("jpeg")
    is_deferred = col("waits").isNotNull()
    converted = preparation.convert_to_jpeg(named, quality).withColumns(
        {
            "path": when(jpeg.isNotNull() & ~is_deferred, preparation.file_path()),
            "content": jpeg,
            "jpeg": when(is_deferred, jpeg),
        }
    )
    with scratch_folder(rows.sparkSession, "converted") as scratch:
        validated = writing_files(converted, folder).drop("path", "waits")
        validated = save_table(validated, f"{scratch}/rows")
        prepared = write_row_status(validated, settings, folder)
        saved = preparation.select_saved_rows(
            validated, prepared.rows, "folder", "filename", "jpeg"
        )
        write_files(
            preparation.select_jpeg_files(saved.where(jpeg.isNotNull())), folder
        )
    return prepared
