"""Report operators on a small enriched table with ties, nulls and shared coordinates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.operators import categories, hosts, locations, trends
from eventlens.schema import MissingColumnsError

ROWS = [
    # row_id, category, weekday, location, latitude, longitude, host, attendees
    (1, "Business", "Monday", "Hall", 43.5, -79.5, "h1", 10),
    (2, "Business", "Monday", "Annex", 43.5, -79.5, "h1", 20),
    (3, "Business", "Friday", "Hall", None, None, "h2", 30),
    (4, "Business", None, "Hall", 43.5, -79.5, "h1", None),
    (5, "Other", "Sunday", "Online", None, None, None, None),
    (6, None, "Tuesday", "Park", 44.0, -80.0, "h3", 5),
]
SCHEMA = ("row_id long, category string, weekday string, location string, latitude double, longitude double, "
          "host string, attendees long")


@pytest.fixture(scope="module")
def small(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return df.select(
        F.concat(F.lit("e"), F.col("row_id")).alias("event_key"), "*",
        F.concat(F.lit("Event "), F.col("row_id")).alias("event_name"),
        F.lit("Other").alias("topic"),
        F.when(F.col("location") == "Online", "Online").otherwise("In-Person").alias("mode"),
        F.lit(None).cast("date").alias("event_date"),
    )


def test_overview_kpis(small):
    assert tuple(categories.overview_kpis(small).first()) == (6, 65)


def test_overview_kpis_empty_and_without_attendees(spark, small):
    assert tuple(categories.overview_kpis(small.limit(0)).first()) == (0, 0)
    assert tuple(categories.overview_kpis(small.drop("attendees")).first()) == (6, 0)


def test_avg_and_sum_by_category(small):
    avg = {r.category: r.avg_attendance for r in categories.avg_attendance_by_category(small).collect()}
    assert avg == {"Business": 20.0, "Other": None}
    total = {r.category: r.attendees for r in categories.attendees_by_category(small).collect()}
    assert total == {"Business": 60, "Other": 0}


def test_dense_grid_and_best_worst_days(small):
    dense = trends.weekday_category_dense(small)
    assert dense.count() == 14
    best = {r.category: tuple(r)[1:] for r in trends.best_days(small).collect()}
    assert best["Business"] == ("Monday, Friday", 30, "Monday", 2)
    worst = {r.category: tuple(r)[1:] for r in trends.worst_days(small).collect()}
    empty = "Tuesday, Wednesday, Thursday, Saturday, Sunday"
    assert worst["Business"] == (empty, 0, empty, 0)


def test_best_days_on_one_category(small):
    assert [r.category for r in trends.best_days(small, "Other").collect()] == ["Other"]


def test_top_hosts_tie_and_null(small):
    assert [tuple(r) for r in hosts.top_hosts_by_events(small, 2).collect()] == [("h1", 3), ("h2", 1)]
    assert [tuple(r) for r in hosts.top_hosts_by_attendance(small, 2).collect()] == [("h1", 30), ("h2", 30)]


def test_host_lists_keep_order_and_nulls(spark, small):
    df = small.withColumn("event_name", F.when(F.col("row_id") == 2, None).otherwise(F.col("event_name")))
    lists = {r.host: r.events_hosted for r in hosts.host_event_lists(df).collect()}
    assert lists == {"h1": ["Event 1", None, "Event 4"], "h2": ["Event 3"], "h3": ["Event 6"]}


def test_host_lists_across_chunks(spark):
    rows = [(i, "big", f"t{i}") for i in range(3000, 0, -1)]
    df = spark.createDataFrame(rows, "row_id long, host string, event_name string")
    from eventlens.operators.common import ordered_list
    got = ordered_list(df, ["host"], "row_id", "event_name", "events", chunk=64).first().events
    assert got == [f"t{i}" for i in range(1, 3001)]


def test_map_center_and_labels(small):
    assert tuple(locations.map_center(small).first()) == (43.625, -79.625)
    labels = {(r.latitude, r.longitude): r.location for r in locations.coordinate_labels(small).collect()}
    assert labels == {(43.5, -79.5): "Hall", (44.0, -80.0): "Park"}
    aliases = {(r.latitude, r.longitude): (r.names, r.name_count, r.event_count)
               for r in locations.coordinate_aliases(small).collect()}
    assert aliases[(43.5, -79.5)] == (["Annex", "Hall"], 2, 3)


def test_top_locations_report(small):
    rows = [tuple(r) for r in locations.top_locations_report(small).collect()]
    assert rows == [("Hall", 40, 3, 13.33, 20.0, 30, 10), ("Park", 5, 1, 5.0, 5.0, 5, 5)]
    assert locations.location_metrics_long(small).count() == 8


def test_location_stats_median_and_rounding(spark):
    vals = [("A", v) for v in [1, 2, 3, 4]] + [("B", None), ("C", 5), ("C", 5), ("C", 9)]
    df = spark.createDataFrame(vals, "location string, attendees long")
    stats = {r.location: tuple(r)[1:] for r in locations.location_stats(df).collect()}
    assert stats["A"] == (10, 4, 2.5, 2.5, 4, 1)
    assert stats["B"] == (0, 1, 0.0, None, None, None)
    assert stats["C"] == (19, 3, 6.33, 5.0, 9, 5)
    rounding = spark.createDataFrame([("R", 203)] + [("R", 0)] * 199, "location string, attendees long")
    assert locations.location_stats(rounding).first().avg_per_event == 1.01


def test_missing_columns_are_named(small):
    with pytest.raises(MissingColumnsError, match="host"):
        hosts.top_hosts_by_events(small.drop("host"))


def test_results_do_not_change_with_partitioning(small):
    a = sorted(tuple(r) for r in trends.weekday_category_dense(small).collect())
    b = sorted(tuple(r) for r in trends.weekday_category_dense(small.repartition(5)).collect())
    assert a == b


def test_attendance_history_across_chunks(spark):
    import datetime as dt
    from eventlens.operators.snapshots import attendance_history
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # One busy event with snapshots spread over many small chunks, plus a quiet one.
    rows = [("hot", i, base + dt.timedelta(seconds=7 * i), i % 5 if i % 11 else None) for i in range(1, 400)]
    rows += [("quiet", 1000, base, 3), ("quiet", 1001, base, 4)]
    df = spark.createDataFrame(rows, "event_key string, row_id long, scraped_at timestamp, attendees long")
    got = {r.row_id: (r.snapshot_no, r.prev_attendees, r.change) for r in attendance_history(df, chunk_us=60_000_000).collect()}
    ordered = sorted(rows[:-2], key=lambda r: (r[2], r[1]))
    for k, r in enumerate(ordered):
        prev = ordered[k - 1][3] if k else None
        change = None if prev is None or r[3] is None else r[3] - prev
        assert got[r[1]] == (k + 1, prev, change)
    assert got[1000] == (1, None, None) and got[1001] == (2, 3, 1)


def test_grid_extremes_and_weekday_order(small):
    grid = trends.weekday_category_grid(small)
    assert grid.count() == 14
    flagged = trends.group_extremes(trends.weekday_category_dense(small), "event_count", "category")
    best = sorted(r.weekday for r in flagged.where("is_best and category = 'Business'").collect())
    assert best == ["Monday"]
    ordered = [r.weekday for r in trends.order_by_weekday(small.where("weekday is not null")).collect()]
    assert ordered[0] == "Monday" and ordered[-1] == "Sunday"


def test_own_coordinates_are_coerced_not_looked_up(spark):
    from eventlens.operators.enrich import enrich_listings
    from eventlens.schema import GEOCODES_SCHEMA
    rows = [("k1", 1, "Pottery", "Business", "2025-03-01T10:00:00Z", "Hall 1", "h", 3, "43.5", "-79.5"),
            ("k2", 2, "Yoga", "Other", "TBD", "Hall 2", "h", 1, "abc", "NaN")]
    df = spark.createDataFrame(rows, "event_key string, row_id long, event_name string, category string, "
                                     "starts_at_raw string, location_raw string, host string, attendees long, "
                                     "latitude string, longitude string")
    out = {r.event_key: (r.latitude, r.longitude) for r in enrich_listings(df, spark.createDataFrame([], GEOCODES_SCHEMA)).collect()}
    assert out == {"k1": (43.5, -79.5), "k2": (None, None)}
