"""Maintains a searchable snapshot of the hub catalog and predicts its missing task tags."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pixelferry import schemas
from pixelferry.operators import task_tags
from pixelferry.operators.catalog import current_entries
from pixelferry.session import scratch_folder
from pixelferry.sinks.kept_tables import KeptTables, Table
from pixelferry.sinks.tables import save_table
from pixelferry.sinks.versions import VersionedOutput

logger = logging.getLogger(__name__)

SNAPSHOT = Table("snapshot", schemas.HUB_CATALOG, key=("id",))


@dataclass(frozen=True)
class SuggestionResult:
    """A run's output ``folder``, suggestion ``rows`` and held-out ``accuracy``, if available."""

    folder: str
    rows: DataFrame
    accuracy: float | None


def merge_listings(listings: DataFrame, output: str) -> DataFrame:
    """Upsert listings into the snapshot at ``output`` and return the updated snapshot.

    A listing is written only if its id is new or it is newer than the existing entry, so the merge
    is idempotent and listings may arrive out of order.
    """
    tables = KeptTables(listings.sparkSession, output, SNAPSHOT)
    existing = tables.read(SNAPSHOT).select("id", col("listed_at").alias("known_at"))
    is_newer = col("known_at").isNull() | (col("listed_at") > col("known_at"))
    tables.upsert(
        current_entries(listings).join(existing, "id", "left").where(is_newer)
    )
    return tables.read(SNAPSHOT)


def suggest_task_tags(entries: DataFrame, output: str) -> SuggestionResult:
    """Write a predicted task for every entry that has none, and report held-out accuracy."""
    spark = entries.sparkSession
    with (
        VersionedOutput(spark, output).write() as folder,
        scratch_folder(spark, "task-examples") as scratch,
    ):
        suggestions = save_table(
            task_tags.predict_tasks(entries, scratch), f"{folder}/suggestions"
        )
        metrics = save_table(
            task_tags.compute_held_out_accuracy(suggestions), f"{folder}/accuracy"
        )
    n_held_out, accuracy = metrics.first()
    logger.info("accuracy on %d held-out entries: %s", n_held_out, accuracy)
    return SuggestionResult(folder, suggestions, accuracy)
