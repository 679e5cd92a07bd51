"""Run a catalog search as a streaming query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import StreamingQuery

from pixelferry.operators.catalog import Search
from pixelferry.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, make_struct
from pixelferry.sinks.kept_tables import Table
from pixelferry.streaming.arrivals import keep_current

WATCHED = Table(
    "watched",
    make_struct(
        id=STRING,
        first_matched_at=TIMESTAMP,
        last_matched_at=TIMESTAMP,
        n_listings=LONG,
        still_matches=BOOLEAN,
        downloads=LONG,
    ),
    key=("id",),
)


def watch_catalog(
    listings: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    *,
    wanted: Search = Search(),
) -> StreamingQuery:
    """Maintain ``WATCHED``: every id that has ever matched, and whether its latest listing does.

    Listings are deduplicated by ``id`` and ``listed_at``. A late listing is counted but never
    overwrites a newer one.
    """
    matched_at = when(col("matches"), col("listed_at"))
    latest_listing = F.max(struct("listed_at", "matches", "downloads"))
    match_history = (
        listings.select(
            "id", "listed_at", wanted.matches().alias("matches"), "downloads"
        )
        .dropDuplicates(["id", "listed_at"])
        .groupBy("id")
        .agg(
            F.min(matched_at).alias("first_matched_at"),
            F.max(matched_at).alias("last_matched_at"),
            count("*").alias("n_listings"),
            latest_listing["matches"].alias("still_matches"),
            latest_listing["downloads"].alias("downloads"),
        )
    )
    return keep_current(
        match_history.dropna(subset="first_matched_at"),
        WATCHED,
        output,
        trigger_interval,
    )
