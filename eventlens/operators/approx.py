"""Approximate statistics with bounded memory per group.

Each estimate is a mergeable sketch aggregated map-side, so a group holding a
large share of the rows never needs its values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.schema import require_columns

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_hosts_by_category(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null hosts per category (HyperLogLog++)."""
    require_columns(df, ["category", "host"], "approx_distinct_hosts_by_category")
    return df.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.approx_count_distinct("host", rsd).alias("distinct_hosts")
    )


def approx_attendance_quantiles_by_category(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of attendance per category."""
    require_columns(df, ["category", "attendees"], "approx_attendance_quantiles_by_category")
    q = F.percentile_approx("attendees", [0.5, 0.9, 0.99], accuracy)
    return (
        df.where(F.col("category").isNotNull() & F.col("attendees").isNotNull())
        .groupBy("category").agg(q.alias("q"))
        .select("category", *[F.col("q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])
    )


def approx_location_medians(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate median attendance per location name."""
    require_columns(df, ["location", "attendees"], "approx_location_medians")
    return (
        df.where(F.col("location").isNotNull())
        .groupBy("location").agg(
            F.count("*").alias("event_count"),
            F.percentile_approx("attendees", 0.5, accuracy).alias("median_attendees"),
        )
        .where(F.col("median_attendees").isNotNull())
    )
