"""Written tables: any order of drops, repeated runs and runs that stopped half-way; and the exported file."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
import tempfile

import pytest

from eventlens.__main__ import main
from eventlens.operators.snapshots import merge_listing_snapshots
from eventlens.operators.versions import listing_moments, versions_of
from eventlens.plans import jobs, tables
from eventlens.sources.dashboard_csv import HEADERS, write_dashboard_csv
from eventlens.sources.tables import read_listings
from eventlens.streaming.versioned import VersionedTables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="tables-", dir="/tmp")


def by_drop(listings, parts: int):
    """The listings dealt out by drop, latest first."""
    names = sorted((r.source_file for r in listings.select("source_file").distinct().collect()), reverse=True)
    return [listings.where(listings.source_file.isin(names[i::parts])) for i in range(parts)]


def test_merging_withdrawing_and_merging_again(spark, odd_dir, root):
    listings = read_listings(spark, odd_dir)
    first, second, third = by_drop(listings, 3)
    tables.merge_drops(spark, second, root)
    # A run that stopped before its marker: its files are there, but nobody reads them.
    VersionedTables(spark, root).write(tables.CURRENT, merge_listing_snapshots(first), 1)
    assert rows(tables.read_written(spark, root, tables.CURRENT)) == rows(merge_listing_snapshots(second))
    both = first.unionByName(second)
    assert rows(tables.merge_drops(spark, both, root)) == rows(merge_listing_snapshots(both))
    versions = VersionedTables(spark, root).committed()
    tables.merge_drops(spark, both, root)
    assert VersionedTables(spark, root).committed() == versions  # nothing new, nothing written

    gone = [r.source_file for r in first.select("source_file").distinct().collect()]
    tables.withdraw_drops(spark, both, root, gone[:1])
    left = tables.withdraw_drops(spark, both, root, gone + ["never delivered"])
    assert rows(left) == rows(merge_listing_snapshots(second)) == rows(tables.withdraw_drops(spark, both, root, gone))
    assert rows(tables.merge_drops(spark, listings, root)) == rows(merge_listing_snapshots(second.unionByName(third)))


def test_history_is_the_same_in_any_order_of_drops(spark, sf0001, root):
    listings = read_listings(spark, sf0001)
    for part in by_drop(listings, 3):
        found = tables.merge_into_history(spark, part, root)
    expected = rows(versions_of(listing_moments(listings)))
    assert rows(found) == expected == rows(tables.merge_into_history(spark, listings, root))


def test_versions_of_busy_events_are_the_same(spark):
    """Made-up moments: a value that returns, a run over two hours, and nothing known at first."""
    values = {"a": ["x", "x", None, "x", "y"], "b": [None, "x"], "c": [None]}
    moments = spark.createDataFrame(
        [(e, dt.datetime(2025, 1, 1, i // 2, i), i, None, None, None, None, v, None) for e, vs in values.items() for i, v in enumerate(vs)],
        "event_key string, scraped_at timestamp, row_id long, event_name string, category string, starts_at_raw string, location_raw string, host string, attendees long")
    found = rows(versions_of(moments))
    assert [(r[0], r[1], r[8]) for r in found] == [("a", 1, "x"), ("a", 2, None), ("a", 3, "x"), ("a", 4, "y"), ("b", 1, None), ("b", 2, "x"), ("c", 1, None)]
    assert rows(versions_of(moments, busy=1)) == found


def test_exported_file_gives_every_value_back(spark, root):
    names = ['say "hi", all', "two\nlines\r\nand\rmore", "back\\slash\\", " spaced ", "émoji 🎉", "'", '"', ",", None, ""]
    values = [(i, x, "Other", "2025-01-01", x or "Hall", 2**53 + i if i else None, x, 43.1 + i / 7, -1e-7 if i else None) for i, x in enumerate(names)]
    frame = spark.createDataFrame(values, "row_id long, event_name string, category string, starts_at_raw string, location string, attendees long, host string, latitude double, longitude double")
    write_dashboard_csv(spark, frame.repartition(4), f"{root}/out.csv")
    with open(f"{root}/out.csv", encoding="utf-8", newline="") as file:
        header, *found = csv.reader(file)
    assert header == list(HEADERS)
    assert [(r[0], r[1], r[2], r[3], r[5]) for r in found] == [(v[1] or "", v[2], v[3], v[4], v[6] or "") for v in values]
    assert [(r[4], float(r[6])) for r in found] == [("" if v[5] is None else str(v[5]), v[7]) for v in values]
    with pytest.raises(FileExistsError):
        os.mkdir(f"{root}/taken")
        open(f"{root}/taken/x", "w").close()
        write_dashboard_csv(spark, frame, f"{root}/taken/x")


def test_exported_rows_are_prepared_once(spark, sf0001, root):
    found = jobs.export_dashboard_csv(spark, sf0001, f"{root}/out.csv")
    assert "Exchange" not in found._jdf.queryExecution().toString()


def test_page_for_a_category_and_list_sizes(spark, sf0001, root, capsys):
    main(["page", "host_analysis", sf0001, f"{root}/page", "--category", "Business", "--hosts-by-events", "5", "--hosts-by-attendance", "20"])
    page = [(r.report, json.loads(r.row)) for r in spark.read.parquet(f"{root}/page").collect()]
    assert {n: sum(r == n for r, _ in page) for n in ("top_hosts_by_events", "top_hosts_by_attendance")} == {"top_hosts_by_events": 5, "top_hosts_by_attendance": 20}
    business = jobs.enriched(spark, sf0001).where("category = 'Business' and host is not null").groupBy("host").count().collect()
    counts = {r.host: r["count"] for r in business}
    assert all(counts[row["host"]] == row["event_count"] for report, row in page if report == "top_hosts_by_events")
    for wrong in (["page", "host_analysis", sf0001, "x", "--hosts-by-events", "4"], ["page", "nothing", sf0001, "x"], ["page", "trends_report", sf0001, "x", "--category", "business"]):
        with pytest.raises(SystemExit):
            main(wrong)
