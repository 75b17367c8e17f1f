"""Feed quality: problem counts of the current listings and a quarantine of bad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.dates import event_date
from eventlens.functions.text import ONLINE, PUBLISHED_CATEGORIES
from eventlens.schema import require_columns


def quality_checks() -> list[tuple[str, object]]:
    """Check name and failing condition over an enriched frame that keeps the raw columns."""
    c = F.col
    return [
        ("null_event_name", c("event_name").isNull()),
        ("null_category", c("category").isNull()),
        ("unpublished_category", c("category").isNotNull() & ~c("category").isin(PUBLISHED_CATEGORIES)),
        ("null_starts_at", c("starts_at_raw").isNull()),
        ("unparsed_starts_at", c("starts_at_raw").isNotNull() & c("event_date").isNull()),
        ("no_clock_time", c("event_date").isNotNull() & c("starts_at_local").isNull()),
        ("null_location", c("location").isNull()),
        ("online_location", c("location") == ONLINE),
        ("unresolved_location", c("location").isNotNull() & (c("location") != ONLINE) & c("latitude").isNull()),
        ("null_host", c("host").isNull()),
        ("bad_attendees", c("attendees").isNull() | (c("attendees") < 0)),
    ]


def listing_quality_report(enriched_raw: DataFrame) -> DataFrame:
    """One row per check, all always present, counting the rows that fail it.

    All checks are counted in one pass and then turned into rows.
    """
    checks = quality_checks()
    require_columns(enriched_raw, ["event_name", "category", "starts_at_raw", "event_date", "starts_at_local",
                                   "location", "latitude", "host", "attendees"], "listing_quality_report")
    counts = enriched_raw.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in checks])
    return counts.unpivot([], [name for name, _ in checks], "check", "row_count")


def quarantine_rules() -> list[tuple[str, object, object]]:
    """Rule name, failing condition and offending raw value over listing rows."""
    c = F.col
    return [
        ("bad_start", c("starts_at_raw").isNull() | event_date(c("starts_at_raw")).isNull(), c("starts_at_raw")),
        ("bad_attendees", c("attendees").isNull() | (c("attendees") < 0), c("attendees").cast("string")),
        ("bad_category", c("category").isNull() | ~c("category").isin(PUBLISHED_CATEGORIES), c("category")),
    ]


def quarantine_listings(listings: DataFrame) -> DataFrame:
    """One row per (listing row, broken rule) with the raw value that broke it.

    Rows are checked independently, so the same function serves batch and
    streaming input.
    """
    require_columns(listings, ["row_id", "event_key", "starts_at_raw", "attendees", "category"], "quarantine_listings")
    broken = F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("reason"), value.alias("raw_value")))
        for name, cond, value in quarantine_rules()
    ])
    return (
        listings.select("row_id", "event_key", F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("q"))
        .select("row_id", F.col("q.reason").alias("reason"), "event_key", F.col("q.raw_value").alias("raw_value"))
    )
