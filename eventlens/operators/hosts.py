"""Host leaderboards, event lists and topic mix (host view).

Hosts are compared as exact text; null hosts are left out.  Top-n host lists
hold at most ``n`` rows, so they are broadcast to filter the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.common import ordered_list, share_of_total, sum0
from eventlens.schema import require_columns

RANK_BY = ("events", "attendees")


def _hosted(df: DataFrame) -> DataFrame:
    require_columns(df, ["host"], "host report")
    return df.where(F.col("host").isNotNull())


def top_hosts_by_events(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hosts with the most rows; ties to the smaller host."""
    counts = _hosted(df).groupBy("host").agg(F.count("*").alias("event_count"))
    return counts.orderBy(F.desc("event_count"), "host").limit(n)


def top_hosts_by_attendance(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hosts with the largest attendee sum; ties to the smaller host."""
    sums = _hosted(df).groupBy("host").agg(sum0("attendees").alias("attendees"))
    return sums.orderBy(F.desc("attendees"), "host").limit(n)


def host_event_lists(df: DataFrame) -> DataFrame:
    """Every host with its titles in row-id order, repeats and nulls kept."""
    require_columns(df, ["row_id", "event_name"], "host_event_lists")
    return ordered_list(_hosted(df), ["host"], "row_id", "event_name", "events_hosted")


def top_hosts(df: DataFrame, n: int = 10, rank_by: str = "events") -> DataFrame:
    """Top ``n`` hosts by event count (``events``) or attendee sum (``attendees``)."""
    if rank_by == "events":
        return top_hosts_by_events(df, n)
    if rank_by == "attendees":
        return top_hosts_by_attendance(df, n)
    raise ValueError(f"rank_by must be one of {RANK_BY}, not {rank_by!r}")


def top_host_events(df: DataFrame, n: int = 10, rank_by: str = "events") -> DataFrame:
    """Rows whose host is one of the top ``n`` hosts (a broadcast semi-join of at most ``n`` rows)."""
    top = F.broadcast(top_hosts(df, n, rank_by).select("host"))
    return _hosted(df).join(top, "host", "left_semi")


def top_hosts_with_events(df: DataFrame, n: int = 10) -> DataFrame:
    """Top hosts by event count with their title lists; lists are built for those hosts only."""
    top = top_hosts_by_events(df, n)
    rows = _hosted(df).join(F.broadcast(top.select("host")), "host", "left_semi")
    lists = host_event_lists(rows)
    return top.join(lists, "host").select("host", "event_count", "events_hosted")


def top_host_topic_share(df: DataFrame, n: int = 10, rank_by: str = "events") -> DataFrame:
    """Topic mix of the top hosts' rows, pooled across hosts."""
    require_columns(df, ["topic"], "top_host_topic_share")
    counts = top_host_events(df, n, rank_by).groupBy("topic").agg(F.count("*").alias("event_count"))
    return share_of_total(counts)


def host_activity(df: DataFrame) -> DataFrame:
    """Per host: rows, attendees, online rows, event date range and categories."""
    require_columns(df, ["host", "attendees", "mode", "event_date", "category"], "host_activity")
    return _hosted(df).groupBy("host").agg(
        F.count("*").alias("event_count"),
        sum0("attendees").alias("attendees"),
        F.count(F.when(F.col("mode") == "Online", 1)).alias("online_events"),
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
        F.array_sort(F.collect_set("category")).alias("categories"),
    )
