"""The history of every listing: one row per version, with the time span it held.

Versions are derived from the moments at which an event was scraped. A late drop adds
moments between known ones and so splits or joins the versions around it; the order in
which drops arrive makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.operators.common import with_neighbours
from eventlens.schema import require_columns

VERSION_VALUES = ["event_name", "category", "starts_at_raw", "location_raw", "host", "attendees"]
MOMENT_COLUMNS = ["event_key", "scraped_at", "row_id", *VERSION_VALUES]
#: Moments of one event that a single task sorts at most.
BUSY = 100_000


def listing_moments(listings: DataFrame) -> DataFrame:
    """One row per event and scrape time; of several, the one with the largest ``row_id`` counts."""
    require_columns(listings, MOMENT_COLUMNS, "listing_moments")
    latest = F.max_by(F.struct(*VERSION_VALUES), "row_id").alias("_values")
    moments = listings.groupBy("event_key", "scraped_at").agg(F.max("row_id").alias("row_id"), latest)
    return moments.select("event_key", "scraped_at", "row_id", "_values.*")


def versions_of(moments: DataFrame, busy: int = BUSY) -> DataFrame:
    """Unbroken runs of equal values, numbered per event, each valid until the next one begins.

    An event's moments are sorted together, which moves every row once. Only the few events
    with more than ``busy`` moments are cut into time spans, to spread them over many tasks.
    """
    many = F.broadcast(moments.groupBy("event_key").count().where(F.col("count") > busy).select("event_key"))
    return _versions_by_event(moments.join(many, "event_key", "left_anti")).unionByName(_versions_by_span(moments.join(many, "event_key", "left_semi")))


def _versions_by_event(moments: DataFrame) -> DataFrame:
    by_time = Window.partitionBy("event_key").orderBy("scraped_at")
    values = F.struct(*VERSION_VALUES)
    begins = moments.select("event_key", "scraped_at", *VERSION_VALUES, F.lag(values).over(by_time).alias("_before")).where(~values.eqNullSafe(F.col("_before")))
    return begins.select(
        "event_key", F.row_number().over(by_time).alias("version_no"), F.col("scraped_at").alias("valid_from"),
        F.lead("scraped_at").over(by_time).alias("valid_to"), *VERSION_VALUES,
    )


def _versions_by_span(moments: DataFrame) -> DataFrame:
    values = F.struct(*VERSION_VALUES)
    begins = with_neighbours(moments, "event_key", "scraped_at", values).where(~values.eqNullSafe(F.col("before")))
    numbered = with_neighbours(begins.select("event_key", "scraped_at", *VERSION_VALUES), "event_key", "scraped_at", F.col("scraped_at"))
    return numbered.select(
        "event_key", F.col("place").alias("version_no"), F.col("scraped_at").alias("valid_from"), F.col("after").alias("valid_to"), *VERSION_VALUES,
    )


def listings_as_of(versions: DataFrame, moment) -> DataFrame:
    """The versions that held at a moment: every listing as it was known then."""
    at = F.lit(moment)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
