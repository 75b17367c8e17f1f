"""Row filters on the enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.schema import require_columns

ALL_CATEGORIES = "All"


def filter_category(df: DataFrame, category: str = ALL_CATEGORIES) -> DataFrame:
    """Rows of one category by exact text; ``All`` keeps every row, nulls included."""
    require_columns(df, ["category"], "filter_category")
    if category == ALL_CATEGORIES:
        return df
    return df.where(F.col("category") == F.lit(category))


def segment_listings(df: DataFrame, topic: str | None = None, mode: str | None = None) -> DataFrame:
    """Rows of one topic and/or one attendance mode; an absent parameter means any."""
    require_columns(df, [c for c, v in (("topic", topic), ("mode", mode)) if v is not None], "segment_listings")
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    if mode is not None:
        df = df.where(F.col("mode") == F.lit(mode))
    return df


def geolocated(df: DataFrame) -> DataFrame:
    """Rows with both coordinates."""
    require_columns(df, ["latitude", "longitude"], "geolocated")
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
