"""Physical plans stay on the JVM, prune columns and cut top-n lists before shuffles."""

from __future__ import annotations

import inspect
import re

import pytest

from eventlens.operators.snapshots import merge_listing_snapshots
from eventlens.plans import jobs
from eventlens.sources.tables import read_listings

# Jobs that stage an intermediate table run a Spark job while being built;
# their plans are checked the same way.
JOB_NAMES = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
             if f.__module__ == jobs.__name__ and n not in ("dashboard_refresh",)]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", text)


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.overview_kpis(spark, sf0001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["attendees", "event_key", "row_id", "scraped_at"]


def test_filters_reach_the_geocode_scan(spark, sf0001):
    text = plan_text(jobs.best_geocodes(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(result_rank,0\)", text)


def test_rankings_limit_before_the_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in plan_text(jobs.most_attended(spark, sf0001))
    text = plan_text(jobs.top_hosts_by_events(spark, sf0001))
    assert "TakeOrderedAndProject" in text and "partial_count" in text


def test_snapshot_merge_combines_map_side(spark, sf0001):
    text = plan_text(merge_listing_snapshots(read_listings(spark, sf0001)))
    assert "partial_max_by" in text
