"""Scalar expressions on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlens.functions import dates
from eventlens.functions.text import (
    classify_topic, clean_location, marker_color, marker_tooltip, mode_contains, mode_equals, mode_exact_case,
    strip_title_punct, title_tokens,
)
from eventlens.operators.enrich import enrich_listings
from eventlens.sources.tables import read_geocodes, read_listings


def one_col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


LOCATIONS = [
    # raw, cleaned, contains, equals, exact case
    ("Online event", "Online", "Online", "Online", "Online"),
    ("VIRTUAL (Zoom)", "Online", "Online", "Online", "Online"),
    ("Online-only", "Onlineonly", "Online", "In-Person", "Online"),
    ("online-only", "onlineonly", "Online", "In-Person", "In-Person"),
    ("Virtually There", "Virtually There", "In-Person", "In-Person", "In-Person"),
    ("Hall #3,   Main St.", "Hall 3, Main St", "In-Person", "In-Person", "In-Person"),
    ("  Hall #3,   Main St.", "Hall 3, Main St", "In-Person", "In-Person", "In-Person"),
    ("Hall 3Â· Main St", "Hall 3, Main St", "In-Person", "In-Person", "In-Person"),
    ("Hall 3 · Main St", "Hall 3 · Main St", "In-Person", "In-Person", "In-Person"),
    ("Pavilion 20, 1051 Kelburn Ave", "Pavilion 20, 1051 Kelburn Ave", "In-Person", "In-Person", "In-Person"),
    ("  online  event ", "Online", "Online", "Online", "Online"),
    ("Online · link", "Online", "Online", "Online", "Online"),
    ("#!.", "", "In-Person", "In-Person", "In-Person"),
    (None, None, "In-Person", "In-Person", "In-Person"),
]


@pytest.mark.parametrize("raw,cleaned,contains,equals,exact", LOCATIONS)
def test_location_cleaning_and_modes(spark, raw, cleaned, contains, equals, exact):
    df = one_col(spark, [raw]).select(clean_location(F.col("x")).alias("loc"))
    row = df.select("loc", mode_contains(F.col("loc")), mode_equals(F.col("loc")), mode_exact_case(F.col("loc"))).first()
    assert tuple(row) == (cleaned, contains, equals, exact)


STARTS = [
    # raw, event_date, local_time, weekday
    ("2025-03-01T23:30:00-05:00", dt.date(2025, 3, 1), "23:30:00", "Saturday"),
    ("2025-03-01T23:30:00-0500", dt.date(2025, 3, 1), "23:30:00", "Saturday"),
    ("2025-03-03T00:15:00Z", dt.date(2025, 3, 3), "00:15:00", "Monday"),
    ("2025-03-09T02:30:00-05:00", dt.date(2025, 3, 9), "02:30:00", "Sunday"),  # New York's clocks skip this hour
    ("2025-11-02T01:30:00-04:00", dt.date(2025, 11, 2), "01:30:00", "Sunday"),  # and this one they repeat
    ("2025-03-01T23:30:00", dt.date(2025, 3, 1), None, None),
    ("2025-03-01T23:30:00.123-05:00", dt.date(2025, 3, 1), None, None),
    ("2025-02-30T10:00:00-05:00", None, None, None),
    ("2025-03-01", dt.date(2025, 3, 1), None, None),
    ("TBD", None, None, None),
    (" 2025-03-01T23:30:00-05:00", None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_start_time_parts(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        parts = dates.start_time_columns(F.col("x"))
        rows = one_col(spark, [x[0] for x in STARTS]).select("x", parts["event_date"], parts["local_time"], parts["weekday"]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, rows)) == sorted(STARTS)


def test_weekday_follows_written_clock_not_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = one_col(spark, ["2025-03-01T23:30:00-05:00"]).select(
            dates.weekday(dates.starts_at_local(F.col("x"))), dates.starts_at(F.col("x")).cast("long")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == "Saturday"
    assert row[1] == int(dt.datetime(2025, 3, 2, 4, 30, tzinfo=dt.timezone.utc).timestamp())


def test_time_text_and_month(spark):
    parts = dates.start_time_columns(F.col("x"))
    rows = one_col(spark, ["2025-03-15T10:00:00Z", "2025-03-15", "aTbTc"]).select(parts["time_text"], parts["event_month"]).collect()
    assert [tuple(r) for r in rows] == [("10:00:00Z", dt.date(2025, 3, 1)), (None, dt.date(2025, 3, 1)), ("b", None)]


TITLES = [
    ("Trail Hiking", "Technology", "Trail Hiking"),
    ("Startup Yoga!", "Business & Networking", "Startup Yoga"),
    ("Chess Fundamentals", "Health & Wellness", "Chess Fundamentals"),
    ("Networking Night", "Career & Jobs", "Networking Night"),
    ("Power-BI Club", "Other", "PowerBI Club"),
    ("Rock\\Pop (Live)", "Other", "Rock\\Pop Live"),
    ("DJ Set", "Music & Entertainment", "DJ Set"),
    (None, "Other", None),
]


@pytest.mark.parametrize("title,topic,stripped", TITLES)
def test_topics_and_title_punctuation(spark, title, topic, stripped):
    row = one_col(spark, [title]).select(classify_topic(F.col("x")), strip_title_punct(F.col("x"))).first()
    assert tuple(row) == (topic, stripped)


def test_title_tokens(spark):
    row = one_col(spark, ["Book Club's 100 Books — naïve café don't 2nd 🎉 x's"]).select(title_tokens(F.col("x"))).first()
    assert row[0] == ["Book", "Club", "Books", "naïve", "café", "don't", "2nd", "x"]


def test_marker_colour_and_tooltip(spark):
    df = spark.createDataFrame([("Pottery", "Business"), ("Gig", "ENTERTAINMENT"), (None, "Other"), ("X", None)],
                               "n string, c string")
    rows = df.select(marker_color(F.col("c")), marker_tooltip(F.col("n"), F.col("c"))).collect()
    assert [tuple(r) for r in rows] == [("blue", "Pottery (Business)"), ("gray", "Gig (ENTERTAINMENT)"),
                                        ("orange", None), ("gray", None)]


def test_enrichment_cleans_each_location_once(spark, sf0001, capsys):
    enrich_listings(read_listings(spark, sf0001), read_geocodes(spark, sf0001)).explain()
    assert capsys.readouterr().out.count("regexp_replace(location_raw") == 1
