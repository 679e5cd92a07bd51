"""Streaming queries over the quality issues reported by the store."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    floor,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from pixelferry.functions.boxes import finite_or_null
from pixelferry.model import IMAGE_KEY, Store
from pixelferry.operators.enrichment import object_issues, object_labels
from pixelferry.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, make_struct
from pixelferry.sinks.kept_tables import Table
from pixelferry.streaming.arrivals import (
    keep_current,
    resumable_writer,
    start_with_state_on_disk,
)

ISSUE_COUNTS = Table(
    "issue_counts",
    make_struct(
        issue_day=DATE,
        dataset_id=STRING,
        issue_type=STRING,
        n_image_issues=LONG,
        n_object_issues=LONG,
        max_confidence=DOUBLE,
    ),
    key=("issue_day", "dataset_id", "issue_type"),
)
FLAGGED_BOXES = make_struct(
    dataset_id=STRING,
    image_id=STRING,
    bbox_id=STRING,
    label=STRING,
    issue_type=STRING,
    confidence=DOUBLE,
    labelled_at=TIMESTAMP,
    flagged_at=TIMESTAMP,
)

_SECONDS_PER_DAY = 86_400


def count_issues(
    store: Store, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Aggregate the store's issue stream into ``ISSUE_COUNTS`` by UTC day, dataset and type.

    No watermark is used: the state is only one small row per result row, so every issue is counted
    on the day it was created, however late it arrives.
    """
    utc_day = floor(unix_seconds("created_at") / _SECONDS_PER_DAY).cast("int")
    counts = (
        store.typed_issues()
        .groupBy(
            date_from_unix_date(utc_day).alias("issue_day"), "dataset_id", "issue_type"
        )
        .agg(
            count_if(col("cause").isNull()).alias("n_image_issues"),
            count("cause").alias("n_object_issues"),
            F.max(finite_or_null(col("confidence"))).alias("max_confidence"),
        )
    )
    return keep_current(counts, ISSUE_COUNTS, output, trigger_interval)


def match_flagged_boxes(
    store: Store,
    output: str,
    trigger_interval: str | None = None,
    *,
    within: timedelta = timedelta(hours=24),
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Append each issue raised at most ``within`` before or after its box was labelled.

    This is a stream-stream join of the store's labels and issues. Either side may arrive first.

    Args:
        max_lateness: Watermark delay, such as ``"14 days"``, for when lateness has a known bound.
            Boxes and issues are evicted from state once they can no longer match. By default
            state is retained indefinitely, so that no match is lost.
    """
    labelled_at = col("labelled_at")
    flagged_at = col("flagged_at")
    boxes = object_labels(store, col("created_at").alias("labelled_at"))
    issues = object_issues(store, col("created_at").alias("flagged_at"))
    if max_lateness:
        boxes = boxes.withWatermark("labelled_at", max_lateness)
        issues = issues.withWatermark("flagged_at", max_lateness)
    max_gap = expr(f"INTERVAL {within // timedelta(microseconds=1)} MICROSECONDS")
    matches = (
        issues.join(boxes, [*IMAGE_KEY, "bbox_id"])
        .where(
            (flagged_at >= labelled_at - max_gap)
            & (flagged_at <= labelled_at + max_gap)
        )
        .select(FLAGGED_BOXES.names)
    )
    writer = resumable_writer(matches, output, trigger_interval).option(
        "path", f"{output}/matches"
    )
    return start_with_state_on_disk(matches.sparkSession, writer.format("parquet"))


def read_flagged_boxes(spark: SparkSession, output: str) -> DataFrame:
    """Read the matches from all committed micro-batches."""
    return spark.read.schema(FLAGGED_BOXES).parquet(f"{output}/matches")
