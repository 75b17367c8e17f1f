"""Coordinates from the geocoder result cache.

The cache keeps every candidate the geocoder returned, lookups repeated over
time included.  ``best_geocodes`` reduces it to one usable pair per query;
listings then look up their cleaned location by exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import clean_location
from eventlens.schema import require_columns


def usable_geocodes(geocodes: DataFrame) -> DataFrame:
    """First-ranked candidates with both coordinates present and not NaN."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return geocodes.where(
        (F.col("result_rank") == 0) & lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    )


def best_geocodes(geocodes: DataFrame) -> DataFrame:
    """One coordinate pair per query: the latest usable lookup.

    Ties on ``geocoded_at`` go to the smaller latitude, then longitude.
    """
    require_columns(geocodes, ["query", "result_rank", "latitude", "longitude", "geocoded_at"], "best_geocodes")
    best = F.min(F.struct(
        (-F.unix_micros("geocoded_at")).alias("k"), "latitude", "longitude", "geocoded_at",
    )).alias("b")
    return usable_geocodes(geocodes).groupBy("query").agg(best).select(
        "query", "b.latitude", "b.longitude", "b.geocoded_at"
    )


def coerce_coordinates(df: DataFrame) -> DataFrame:
    """Make ``latitude`` and ``longitude`` numeric: unreadable values and NaN become null.

    Rows are kept; there is no range check.
    """
    require_columns(df, ["latitude", "longitude"], "coerce_coordinates")
    out = df
    for c in ("latitude", "longitude"):
        num = F.col(c).try_cast("double")
        out = out.withColumn(c, F.nanvl(num, F.lit(None).cast("double")))
    return out


def needs_lookup(location: Column) -> Column:
    """A location that may have coordinates: present and not the online marker."""
    return location.isNotNull() & (F.lower(location) != "online")


def attach_coordinates(df: DataFrame, best: DataFrame, location_col: str = "location") -> DataFrame:
    """Left-join ``latitude, longitude`` of the exact-text query of each row's location.

    Rows without a lookup (null or online) join on a key that cannot match
    and is spread by ``row_id``, so the many online rows never pile into one
    shuffle partition.  The cache side is broadcast when Spark's size
    estimate (or, with adaptive execution, its measured size) is under the
    broadcast threshold, and sort-merge joined otherwise.
    """
    loc = F.col(location_col)
    key = F.when(needs_lookup(loc), loc).otherwise(F.concat(F.lit("\u0000"), F.col("row_id").cast("string")))
    right = best.select(F.col("query").alias("_geo_key"), "latitude", "longitude")
    return (
        df.withColumn("_geo_key", key)
        .join(right, "_geo_key", "left")
        .drop("_geo_key")
    )


def geocode_listings(current: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Each current listing with its cleaned location and its coordinates, if any."""
    require_columns(current, ["event_key", "row_id", "location_raw"], "geocode_listings")
    located = current.select("event_key", "row_id", clean_location(F.col("location_raw")).alias("location"))
    return attach_coordinates(located, best_geocodes(geocodes)).select(
        "event_key", "row_id", "location", "latitude", "longitude"
    )


def unresolved_locations(current: DataFrame, geocodes: DataFrame) -> DataFrame:
    """In-person addresses with no usable cache entry, and how many events each has.

    Listings are counted per location first, so only distinct addresses meet
    the cache in the anti-join.
    """
    require_columns(current, ["location_raw"], "unresolved_locations")
    loc = clean_location(F.col("location_raw")).alias("location")
    counts = current.select(loc).where(needs_lookup(F.col("location"))).groupBy("location").agg(
        F.count("*").alias("event_count")
    )
    known = best_geocodes(geocodes).select(F.col("query").alias("location"))
    return counts.join(known, "location", "left_anti")
