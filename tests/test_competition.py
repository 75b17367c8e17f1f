"""Competing events against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from eventlens.operators.competition import competing_events

SCHEMA = "event_key string, event_date date, topic string, host string, attendees long, latitude double, longitude double"
DAY = dt.date(2025, 5, 1)


def apart(a, b) -> float:
    (p, q), (r, s) = [(math.radians(x[5]), math.radians(x[6])) for x in (a, b)]
    return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))


def by_pairs(rows, radius):
    for a in rows:
        near = [b for b in rows if a[0] != b[0] and a[1:3] == b[1:3] and (a[3] is None or a[3] != b[3]) and apart(a, b) <= radius]
        best = min(near, key=lambda b: (b[4] is None, -(b[4] or 0), b[0]), default=[None])
        yield a[0], len(near), sum(b[4] or 0 for b in near), best[0]


@pytest.mark.parametrize("radius", [0, 2, 500, 30000])
def test_equal_all_pairs(spark, radius):
    rng = random.Random(5)
    places = [(43.65, -79.38), (43.66, -79.39), (43.7, -79.38), (0.0, 180.0), (0.0, -179.99), (90.0, 10.0), (89.99, -170.0), (-33.9, 151.2)]
    rows = [(f"{i:03d}", DAY + dt.timedelta(i % 2), rng.choice(["Art", "Other"]), rng.choice(["a", "a", "b", "A", "", None]), rng.choice([None, 0, 3, 3, 9, -1]), *rng.choice(places)) for i in range(160)]
    odd = [("x", None, "Art", "a", 1, 0.0, 0.0), ("y", DAY, "Art", "a", 1, float("nan"), 0.0), ("z", DAY, "Art", "a", 1, None, 0.0), ("w", DAY, "Art", "a", 1, 0.0, 181.0)]
    found = competing_events(spark.createDataFrame(rows + odd, SCHEMA), radius).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == sorted(by_pairs(rows, radius), key=lambda r: r[0])


def test_no_events(spark):
    assert competing_events(spark.createDataFrame([], SCHEMA)).collect() == []


def test_neighbours_are_summed_where_they_meet(spark, capsys):
    """Sums of numbers need no sorted pairs, whose number grows with the square of the events."""
    rows = [(f"{i}", DAY, "Art", f"host {i}", i, 43.65, -79.38) for i in range(4)]
    competing_events(spark.createDataFrame(rows, SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
