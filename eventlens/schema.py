"""Declared schemas and column checks.

``listings`` holds one row per scraped listing snapshot; ``geocodes`` is the
geocoder's result cache with one row per returned candidate; ``stopwords`` is a
list of lower-case function words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

LISTINGS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("event_key", T.StringType(), False),
    T.StructField("source_file", T.StringType(), False),
    T.StructField("scraped_at", T.TimestampType(), False),
    T.StructField("event_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("starts_at_raw", T.StringType()),
    T.StructField("location_raw", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("attendees", T.LongType()),
])
LISTING_COLUMNS = [f.name for f in LISTINGS_SCHEMA.fields]
# Every listing column except the feed position: equal content means a re-delivery.
CONTENT_COLUMNS = [c for c in LISTING_COLUMNS if c != "row_id"]

GEOCODES_SCHEMA = T.StructType([
    T.StructField("query", T.StringType(), False),
    T.StructField("result_rank", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("formatted_address", T.StringType()),
    T.StructField("geocoded_at", T.TimestampType(), False),
])

STOPWORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType(), False)])

ENRICHED_COLUMNS = [
    "event_key", "row_id", "event_name", "category", "host", "attendees",
    "event_date", "event_month", "starts_at_local", "local_time", "weekday",
    "location", "latitude", "longitude", "mode", "topic",
]


class MissingColumnsError(ValueError):
    """Raised when an operator's input lacks columns it reads."""


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Fail early, naming every column ``what`` needs that ``df`` lacks."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise MissingColumnsError(f"{what} needs column(s) {', '.join(missing)}; input has {', '.join(df.columns)}")
