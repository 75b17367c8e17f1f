"""The enriched table every report reads, and the per-value lookup tables.

Enrichment derives, from each current listing alone: local start date, month,
wall-clock start, local time and weekday; the cleaned location and its
coordinates; the online mode (contains rule) and the title topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import dates
from eventlens.functions.text import (
    canonicalize_online, classify_topic, clean_location, mode_contains, mode_equals, mode_exact_case, repair_location, strip_location_punct,
)
from eventlens.operators.geocoding import attach_coordinates, best_geocodes, coerce_coordinates
from eventlens.schema import ENRICHED_COLUMNS, require_columns

ENRICH_INPUT_COLUMNS = ["event_key", "row_id", "event_name", "category", "starts_at_raw", "location_raw", "host", "attendees"]


def enrich_frame(current: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Enriched rows with the raw columns kept alongside (for quality checks)."""
    return enrich_with_best(current, best_geocodes(geocodes))


def enrich_with_best(current: DataFrame, best: DataFrame) -> DataFrame:
    """As ``enrich_frame``, given the geocoder cache already reduced by ``best_geocodes``."""
    require_columns(current, ENRICH_INPUT_COLUMNS, "enrich_listings")
    raw = F.col("starts_at_raw")
    # What several columns build on comes first, so that each text is parsed and cleaned once.
    parsed = current.select(
        "*", dates.event_date(raw).alias("event_date"), dates.starts_at_local(raw).alias("starts_at_local"),
        repair_location(strip_location_punct(F.col("location_raw"))).alias("_place"),
    )
    local = F.col("starts_at_local")
    derived = parsed.select(
        *current.columns, "event_date", dates.event_month(F.col("event_date")).alias("event_month"), "starts_at_local",
        dates.local_time(local).alias("local_time"), dates.weekday(local).alias("weekday"),
        canonicalize_online(F.col("_place")).alias("location"), classify_topic(F.col("event_name")).alias("topic"),
    )
    if "latitude" in current.columns and "longitude" in current.columns:
        # Listings that bring their own coordinates are not looked up.
        located = coerce_coordinates(derived)
    else:
        located = attach_coordinates(derived.drop("latitude", "longitude"), best)
    return located.withColumn("mode", mode_contains(F.col("location")))


def enrich_listings(current: DataFrame, geocodes: DataFrame) -> DataFrame:
    """The enriched rows: one per current listing, with the report columns."""
    return enrich_frame(current, geocodes).select(*ENRICHED_COLUMNS)


def parse_start_times(listings: DataFrame) -> DataFrame:
    """Every distinct raw start-time text with its derived parts."""
    require_columns(listings, ["starts_at_raw"], "parse_start_times")
    raw = F.col("starts_at_raw")
    parts = dates.start_time_columns(raw)
    return (
        listings.select("starts_at_raw").where(raw.isNotNull()).distinct()
        .select("starts_at_raw", *[v.alias(k) for k, v in parts.items()])
    )


def clean_locations(listings: DataFrame) -> DataFrame:
    """Every distinct raw location with its cleaned form."""
    require_columns(listings, ["location_raw"], "clean_locations")
    return (
        listings.select("location_raw").where(F.col("location_raw").isNotNull()).distinct()
        .select("location_raw", clean_location(F.col("location_raw")).alias("location"))
    )


def attendance_modes(listings: DataFrame) -> DataFrame:
    """Every distinct cleaned location with its mode under the three rules."""
    locs = clean_locations(listings).select("location").distinct()
    loc = F.col("location")
    return locs.select(
        "location",
        mode_contains(loc).alias("mode_contains"),
        mode_equals(loc).alias("mode_equals"),
        mode_exact_case(loc).alias("mode_exact_case"),
    )


def classify_topics(listings: DataFrame) -> DataFrame:
    """Every distinct title with its topic."""
    require_columns(listings, ["event_name"], "classify_topics")
    return (
        listings.select("event_name").where(F.col("event_name").isNotNull()).distinct()
        .select("event_name", classify_topic(F.col("event_name")).alias("topic"))
    )
