"""How totals and events' attendance grew, and whether hosts come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.functions.dates import starts_at, utc_date
from eventlens.schema import require_columns


def kpi_history(listings: DataFrame) -> DataFrame:
    """Events and attendees as they were known at the end of each UTC day.

    An event counts from its first scrape on, with the attendees of its latest snapshot
    scraped by then. Each event adds, on the days it was scraped, what changed against its
    day before; the running sums of all changes are the totals.
    """
    require_columns(listings, ["event_key", "row_id", "scraped_at", "attendees"], "kpi_history")
    latest = F.max_by(F.coalesce("attendees", F.lit(0)), F.struct("scraped_at", "row_id")).alias("attendees")
    daily = listings.groupBy("event_key", utc_date(F.col("scraped_at")).alias("day")).agg(latest)
    before = F.lag("attendees").over(Window.partitionBy("event_key").orderBy("day"))  # a row per day at most
    changes = daily.select("day", F.when(before.isNull(), 1).otherwise(0).alias("events"), (F.col("attendees") - F.coalesce(before, F.lit(0))).alias("attendees"))
    by_day = changes.groupBy("day").agg(F.sum("events").alias("events"), F.sum("attendees").alias("attendees"))
    # From here on one row per day.
    in_order = Window.orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.col("day"))
    totals = by_day.select(
        F.sequence("day", until).alias("days"),
        F.sum("events").over(in_order).alias("total_events"), F.sum("attendees").over(in_order).cast("long").alias("total_attendees"),
    )
    return totals.select(F.explode("days").alias("as_of_date"), "total_events", "total_attendees")


def host_retention(df: DataFrame) -> DataFrame:
    """Of the hosts whose first events fell in a month, the share with events in each month since.

    Every cohort has a row for each month up to the last one with events, empty ones
    included.
    """
    require_columns(df, ["host", "event_month"], "host_retention")
    active = df.where(F.col("host").isNotNull() & F.col("event_month").isNotNull()).select("host", "event_month").distinct()
    cohort = F.min("event_month").over(Window.partitionBy("host"))  # a row per month at most
    since = F.months_between("event_month", "cohort_month").cast("int")
    counts = active.withColumn("cohort_month", cohort).groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active_hosts"))
    # From here on months only: each cohort's counts in one row, then a row per month.
    cohorts = counts.groupBy("cohort_month").agg(F.map_from_entries(F.collect_list(F.struct("months_since", "active_hosts"))).alias("active"))
    last = F.max(F.add_months("cohort_month", F.array_max(F.map_keys("active")))).over(Window.partitionBy())
    months = F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))
    grid = cohorts.withColumn("last", last).select("cohort_month", "active", F.explode(months).alias("months_since"))
    of_all = F.element_at("active", F.lit(0))
    own = F.coalesce(F.try_element_at("active", F.col("months_since")), F.lit(0).cast("long"))
    return grid.select("cohort_month", "months_since", of_all.alias("cohort_hosts"), own.alias("active_hosts"), (own / of_all).alias("retention"))


def attendance_buildup(listings: DataFrame) -> DataFrame:
    """Attendance known a number of days before events began, per category, against their final one.

    Covers events whose attendance was scraped at two moments or more, with the category
    and start of their latest snapshot. An event counts on each day before its start from
    its first scrape on. As in :func:`kpi_history`, only changes are added up: each event
    has a row for each day it was scraped, not for each day it was listed.
    """
    require_columns(listings, ["event_key", "row_id", "scraped_at", "category", "starts_at_raw", "attendees"], "attendance_buildup")
    order, counted = F.struct("scraped_at", "row_id"), F.col("attendees").isNotNull()
    scraped = F.when(counted, F.col("scraped_at"))
    events = listings.groupBy("event_key").agg(
        F.max_by(F.struct("category", "starts_at_raw"), order).alias("current"), F.max_by("attendees", F.when(counted, order)).alias("final"),
        F.min(scraped).alias("first"), F.max(scraped).alias("last"),
    ).where("first < last").select("event_key", "current.category", starts_at(F.col("current.starts_at_raw")).alias("starts_at"), "final")
    rows = listings.where(counted).select("event_key", "scraped_at", "row_id", "attendees")
    rows = rows.join(events.where("category is not null and starts_at is not null"), "event_key").where("scraped_at <= starts_at")
    whole_days = F.expr("cast((unix_micros(starts_at) - unix_micros(scraped_at)) div 86400000000 as int)")
    daily = rows.groupBy("event_key", "category", "final", whole_days.alias("days")).agg(F.max_by("attendees", order).alias("attendees"))
    before = F.lag("attendees").over(Window.partitionBy("event_key").orderBy(F.desc("days")))  # a row per day at most
    changes = daily.select(
        "category", "days", before.isNull().cast("long").alias("events"),
        (F.col("attendees") - F.coalesce(before, F.lit(0))).alias("attendees"), F.when(before.isNull(), F.col("final")).otherwise(0).alias("final"),
    )
    by_day = changes.groupBy("category", "days").agg(*(F.sum(x).alias(x) for x in ("events", "attendees", "final")))
    # From here on one row per category and day.
    nearer = Window.partitionBy("category").orderBy(F.desc("days"))
    known = by_day.select(
        "category", F.sequence(F.coalesce(F.lead("days").over(nearer) + 1, F.lit(0)), "days").alias("days"),
        *(F.sum(x).over(nearer).alias(name) for x, name in (("events", "event_count"), ("attendees", "attendees"), ("final", "final_attendees"))),
    )
    share = F.when(F.col("final_attendees") != 0, F.col("attendees") / F.col("final_attendees"))
    return known.select("category", F.explode("days").alias("days_before"), "event_count", "attendees", "final_attendees", share.alias("share"))
