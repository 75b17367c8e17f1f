"""Totals, category and topic breakdowns, and online shares (performance and category views)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import PUBLISHED_CATEGORIES, mode_equals
from eventlens.operators.common import share_of_total, sum0
from eventlens.schema import require_columns


def overview_kpis(df: DataFrame) -> DataFrame:
    """Number of events and total attendees; attendees are 0 when the column is absent."""
    attendees = sum0("attendees") if "attendees" in df.columns else F.lit(0).cast("long")
    return df.agg(F.count("*").alias("total_events"), attendees.cast("long").alias("total_attendees"))


def _by_category(df: DataFrame) -> DataFrame:
    require_columns(df, ["category"], "category report")
    return df.where(F.col("category").isNotNull()).groupBy("category")


def avg_attendance_by_category(df: DataFrame) -> DataFrame:
    """Mean of the non-null attendees per category, highest first."""
    return _by_category(df).agg(F.avg("attendees").alias("avg_attendance")).orderBy(F.desc("avg_attendance"), "category")


def event_count_by_category(df: DataFrame) -> DataFrame:
    """Rows per category, largest first."""
    return _by_category(df).agg(F.count("*").alias("event_count")).orderBy(F.desc("event_count"), "category")


def attendees_by_category(df: DataFrame) -> DataFrame:
    """Sum of non-null attendees per category, largest first."""
    return _by_category(df).agg(sum0("attendees").alias("attendees")).orderBy(F.desc("attendees"), "category")


def topic_counts_by_category(df: DataFrame) -> DataFrame:
    """Topic counts within the three published categories."""
    require_columns(df, ["category", "topic"], "topic_counts_by_category")
    return (
        df.where(F.col("category").isin(PUBLISHED_CATEGORIES))
        .groupBy("category", "topic").agg(F.count("*").alias("event_count"))
    )


def mode_share(df: DataFrame) -> DataFrame:
    """Online against in-person rows by the equality rule, as counts and percentages."""
    require_columns(df, ["location"], "mode_share")
    counts = df.groupBy(mode_equals(F.col("location")).alias("mode")).agg(F.count("*").alias("event_count"))
    return share_of_total(counts)


def category_mode_share(df: DataFrame) -> DataFrame:
    """Online against in-person rows (contains rule) within each category."""
    require_columns(df, ["category", "mode", "attendees"], "category_mode_share")
    counts = (
        df.where(F.col("category").isNotNull())
        .groupBy("category", "mode")
        .agg(F.count("*").alias("event_count"), sum0("attendees").alias("attendees"))
    )
    return share_of_total(counts, by=["category"]).select("category", "mode", "event_count", "attendees", "percentage")


def monthly_category_trends(df: DataFrame) -> DataFrame:
    """Rows and attendees per local month and category."""
    require_columns(df, ["event_month", "category", "attendees"], "monthly_category_trends")
    return (
        df.where(F.col("event_month").isNotNull() & F.col("category").isNotNull())
        .groupBy("event_month", "category")
        .agg(F.count("*").alias("event_count"), sum0("attendees").alias("attendees"))
    )
