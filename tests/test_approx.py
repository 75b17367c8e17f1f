"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from eventlens.operators import approx
from eventlens.plans.prepare import enriched


def rank_ok(values: list[int], v: int, p: float) -> bool:
    n = len(values)
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    if lo > hi:
        return False
    target = p * n
    best = min(abs(r - target) for r in (lo, hi, min(max(round(target), lo), hi)))
    return best <= 0.01 * n + 1


def test_quantiles_and_medians_within_rank_error(spark, sf001):
    df = enriched(spark, sf001)
    groups = defaultdict(list)
    for r in df.select("category", "attendees").where("category is not null and attendees is not null").collect():
        groups[r.category].append(r.attendees)
    for r in approx.approx_attendance_quantiles_by_category(df).collect():
        vals = sorted(groups[r.category])
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(vals, v, p), (r.category, p, v)
    locs = defaultdict(list)
    for r in df.select("location", "attendees").where("location is not null and attendees is not null").collect():
        locs[r.location].append(r.attendees)
    for r in approx.approx_location_medians(df).collect():
        assert rank_ok(sorted(locs[r.location]), r.median_attendees, 0.5), r.location


def test_distinct_hosts_within_five_percent(spark, sf001):
    df = enriched(spark, sf001)
    exact = {r.category: r.n for r in df.where("category is not null").groupBy("category")
             .agg(F.count_distinct("host").alias("n")).collect()}
    for r in approx.approx_distinct_hosts_by_category(df).collect():
        assert abs(r.distinct_hosts - exact[r.category]) <= 0.05 * exact[r.category], r.category
