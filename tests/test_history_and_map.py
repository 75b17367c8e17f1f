"""Hand-worked cases of versions, tiles, address matches, totals by day and returning hosts."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest

from eventlens.operators.address_matching import match_locations, place_matched
from eventlens.operators.growth import attendance_buildup, host_retention, kpi_history
from eventlens.operators.tiles import map_tiles
from eventlens.operators.versions import listing_moments, listings_as_of, versions_of
from eventlens.schema import LISTINGS_SCHEMA


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour, tzinfo=dt.timezone.utc)


def listings(spark, rows):
    """Made-up snapshots of (row_id, event, scraped_at, name, attendees)."""
    return spark.createDataFrame([(i, e, "drop", t, name, "Other", None, None, "host", n) for i, e, t, name, n in rows], LISTINGS_SCHEMA)


def spans(versions):
    return sorted((r.event_key, r.version_no, r.valid_from.day, r.valid_to and r.valid_to.day, r.event_name) for r in versions.collect())


def test_late_snapshots_split_and_join_versions(spark):
    known = [(1, "a", at(1), "Talk", 5), (2, "a", at(5), "Talk", 5), (3, "a", at(9), "Show", 5)]
    assert spans(versions_of(listing_moments(listings(spark, known)))) == [("a", 1, 1, 9, "Talk"), ("a", 2, 9, None, "Show")]
    split = [*known, (4, "a", at(3), "Walk", 5)]
    assert spans(versions_of(listing_moments(listings(spark, split)))) == [
        ("a", 1, 1, 3, "Talk"), ("a", 2, 3, 5, "Walk"), ("a", 3, 5, 9, "Talk"), ("a", 4, 9, None, "Show")]
    joined = [*split, (5, "a", at(3), "Talk", 5)]  # the same moment again, delivered later
    assert spans(versions_of(listing_moments(listings(spark, joined)))) == [("a", 1, 1, 9, "Talk"), ("a", 2, 9, None, "Show")]


def test_versions_across_spans_and_as_of(spark):
    rows = [(i, "a", at(1, 0) + dt.timedelta(minutes=20 * i), None if i % 4 < 2 else "Talk", i // 12) for i in range(60)]
    found = versions_of(listing_moments(listings(spark, rows))).orderBy("version_no").collect()
    expected = [list(g)[0] for _, g in itertools.groupby(rows, key=lambda r: r[3:])]
    assert [(r.version_no, r.event_name, r.attendees) for r in found] == [(i + 1, r[3], r[4]) for i, r in enumerate(expected)]
    assert [r.valid_to for r in found[:-1]] == [r.valid_from for r in found[1:]] and found[-1].valid_to is None
    then = listings_as_of(versions_of(listing_moments(listings(spark, rows))), rows[30][2]).collect()
    assert [(r.event_name, r.attendees) for r in then] == [rows[30][3:]]


def test_tiles_add_up_at_every_level(spark):
    rows = [(43.65, -79.38, "Business", 5), (43.65, -79.38, "Other", None), (43.66, -79.39, None, 7), (-33.9, 151.2, "Other", 2),
            (85.05, -180.0, "Business", 1), (86.0, 0.0, "Other", 9), (10.0, 180.0, "Other", 9), (None, 4.0, "Other", 9), (0.0, 0.0, "Entertainment", 0)]
    tiles = map_tiles(spark.createDataFrame(rows, "latitude double, longitude double, category string, attendees long")).collect()
    assert {z: sum(t.event_count for t in tiles if t.zoom == z) for z in range(19)} == dict.fromkeys(range(19), 6)
    by_place = {(t.zoom, t.x, t.y): t for t in tiles}
    for (z, x, y), t in by_place.items():
        if z < 18:
            below = [by_place[k] for k in itertools.product([z + 1], [2 * x, 2 * x + 1], [2 * y, 2 * y + 1]) if k in by_place]
            assert (t.event_count, t.attendees) == (sum(b.event_count for b in below), sum(b.attendees for b in below))
    whole = by_place[0, 0, 0]
    assert (whole.attendees, whole.color) == (15, "blue") and math.isclose(whole.latitude, (2 * 43.65 + 43.66 - 33.9 + 85.05) / 6)
    assert {(t.x, t.y) for t in tiles if t.zoom == 1} == {(0, 0), (1, 1)}


MATCHES = [
    # address, matching query
    ("HALL 4 118 Larkspur St Eastmere entrance at back", "Hall 4, 118 Larkspur St, Eastmere"),
    ("Hall 4, 1180 Larkspur St, Eastmere", None),
    ("by the hall 4", "Hall 4"),
    ("Café Été upstairs", "CAFÉ ÉTÉ"),
    ("café — été", "CAFÉ ÉTÉ"),  # two queries with the same words: the smaller text wins
    ("Été café", None),
    ("...", None),
]


def test_longest_query_inside_an_address(spark):
    queries = ["Hall 4, 118 Larkspur St, Eastmere", "Hall 4", "118 Larkspur St", "café été", "CAFÉ ÉTÉ", "#!", "Eastmere Hall 4"]
    queries.remove("118 Larkspur St")
    best = spark.createDataFrame([(q, float(i), -1.0) for i, q in enumerate(queries)], "query string, latitude double, longitude double")
    expected = {a: q for a, q in MATCHES} | {"Hall 4, 1180 Larkspur St, Eastmere": "Hall 4"}
    open_addresses = spark.createDataFrame([(a, 2) for a in expected], "location string, event_count long")
    found = match_locations(open_addresses, best)
    assert {r.location: r.query for r in found.collect()} == expected
    assert {r.location: r.latitude for r in found.collect()} == {a: q and float(queries.index(q)) for a, q in expected.items()}
    rows = spark.createDataFrame([(1, "by the hall 4", None, None), (2, "Hall 4", 9.0, 9.0), (3, "Online", None, None), (4, None, None, None)],
                                 "row_id long, location string, latitude double, longitude double")
    assert sorted(tuple(r) for r in place_matched(rows, found).collect()) == [
        (1, "by the hall 4", 1.0, -1.0), (2, "Hall 4", 9.0, 9.0), (3, "Online", None, None), (4, None, None, None)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_totals_as_known_each_day(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(1, "a", at(1), "x", 5), (2, "b", at(1, 23), "x", None), (3, "a", at(4), "x", 2), (9, "a", at(4), "x", -1), (4, "c", at(3, 0), "x", 10), (5, "a", at(4, 1), "x", 100)]
        found = {r.as_of_date.day: (r.total_events, r.total_attendees) for r in kpi_history(listings(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == {1: (2, 5), 2: (2, 5), 3: (3, 15), 4: (3, 9)}
    assert kpi_history(listings(spark, [])).count() == 0


def test_returning_hosts(spark):
    months = {"a": [1, 1, 3], "b": [1, 2], "c": [4], None: [9]}
    rows = [(h, dt.date(2025, m, 1)) for h, ms in months.items() for m in ms] + [("d", None)]
    found = host_retention(spark.createDataFrame(rows, "host string, event_month date")).collect()
    assert sorted((r.cohort_month.month, r.months_since, r.cohort_hosts, r.active_hosts, r.retention) for r in found) == [
        (1, 0, 2, 2, 1.0), (1, 1, 2, 1, 0.5), (1, 2, 2, 1, 0.5), (1, 3, 2, 0, 0.0), (4, 0, 1, 1, 1.0)]


def test_attendance_buildup(spark):
    def event(key, start, *scrapes, category="Other"):
        return [(i, key, "drop", t, "Talk", category, start, None, "host", n) for i, (t, n) in enumerate(scrapes)]

    rows = [
        *event("a", "2025-01-10T12:00:00Z", (at(6), 10), (at(6), 12), (at(9, 13), 20), (at(11), 30)),  # two rows of one moment
        *event("b", "2025-01-10T14:00:00+02:00", (at(8), 5), (at(9), None), (at(9, 12), 4)),
        *event("once", "2025-01-10T12:00:00Z", (at(1), 7), (at(1), 8)),
        *event("undated", None, (at(1), 7), (at(2), 8)),
        *event("no category", "2025-01-10T12:00:00Z", (at(1), 7), (at(2), 8), category=None),
        *event("free", "2025-01-03T12:00:00Z", (at(2), 0), (at(3), 0), category="Business"),
    ]
    found = attendance_buildup(spark.createDataFrame(rows, LISTINGS_SCHEMA)).orderBy("category", "days_before").collect()
    assert [tuple(r) for r in found] == [
        ("Business", 0, 1, 0, 0, None), ("Business", 1, 1, 0, 0, None),
        ("Other", 0, 2, 24, 34, 24 / 34), ("Other", 1, 2, 16, 34, 16 / 34), ("Other", 2, 2, 17, 34, 0.5), ("Other", 3, 1, 12, 30, 0.4), ("Other", 4, 1, 12, 30, 0.4),
    ]
    assert attendance_buildup(spark.createDataFrame([], LISTINGS_SCHEMA)).count() == 0
