"""Streams end in the batch results, across restarts, repeated batches and session time zones."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens.operators.enrich import enrich_listings
from eventlens.operators.geocoding import unresolved_locations
from eventlens.operators.hosts import top_hosts_by_events
from eventlens.operators.quality import quarantine_listings
from eventlens.operators.snapshots import drop_volume, merge_listing_snapshots
from eventlens.schema import LISTINGS_SCHEMA
from eventlens.sources.tables import read_geocodes, read_listings
from eventlens.streaming import jobs as S
from eventlens.streaming.listing_log import LOG, ListingLog


def append_ranges(listings, folder, bounds):
    for lo, hi in bounds:
        listings.where((F.col("row_id") >= lo) & (F.col("row_id") < hi)).coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streams_equal_batch_results_across_a_restart(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    listings, geocodes = read_listings(spark, data), read_geocodes(spark, data)
    top = listings.agg(F.max("row_id")).first()[0] + 1
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    starts = {"log": S.start_current_listings, "kpis": S.start_category_kpis, "hosts": S.start_host_counts, "places": S.start_location_counts,
              "drops": S.start_drop_contents, "quarantine": S.start_quarantine,
              "enriched": lambda stream, *where: S.start_enriched_listings(stream, geocodes, *where)}
    for bounds in ([(0, top // 3)], [(top // 3, top // 2), (top // 2, top)]):
        append_ranges(listings, f"{root}/source", bounds)
        queries = [start(S.read_listing_stream(spark, f"{root}/source", 1), f"{root}/{name}", f"{root}/checkpoint_{name}", True) for name, start in starts.items()]
        for query in queries:
            query.awaitTermination()

    current = merge_listing_snapshots(listings)
    assert rows(S.read_current_listings(spark, f"{root}/log")) == rows(current)
    assert rows(S.read_enriched_listings(spark, f"{root}/enriched")) == rows(enrich_listings(current, geocodes))
    kpis = current.where("category is not null").groupBy("category").agg(F.count("*"), F.coalesce(F.sum("attendees"), F.lit(0)))
    assert rows(S.read_counts(spark, f"{root}/kpis", "category")) == rows(kpis)
    assert rows(S.host_leaderboard(S.read_counts(spark, f"{root}/hosts", "host"))) == rows(top_hosts_by_events(current))
    assert rows(S.geocoding_backlog(S.read_counts(spark, f"{root}/places", "location"), geocodes)) == rows(unresolved_locations(current, geocodes))
    assert rows(S.read_drop_volume(spark, f"{root}/drops")) == rows(drop_volume(listings))
    assert rows(spark.read.parquet(f"{root}/quarantine")) == rows(quarantine_listings(listings))


def snapshots(spark, entries):
    """Made-up snapshots of (row_id, event, scraped_at, attendees)."""
    return spark.createDataFrame([(i, e, "drop", t, "Talk", "Other", None, None, "host", n) for i, e, t, n in entries], LISTINGS_SCHEMA)


def test_snapshots_in_the_repeated_autumn_hour_keep_their_order(spark, zone):
    first, second = (dt.datetime(2025, 11, 2, h, 30, tzinfo=dt.timezone.utc) for h in (5, 6))  # both 1:30 in New York
    log = ListingLog(spark, tempfile.mkdtemp(prefix="log-", dir="/tmp"))
    for batch, entry in enumerate([(1, "a", second, 20), (2, "a", first, 10)]):
        changed = log.changes(log.append(snapshots(spark, [entry]), batch)).count()
        assert changed == (batch == 0)
        log.tables.commit(batch)
    found = log.current_listings().select("row_id", F.unix_seconds("scraped_at"), "attendees", "snapshots").collect()
    assert [tuple(r) for r in found] == [(1, int(second.timestamp()), 20, 2)]


def test_compaction_beside_a_running_stream(spark):
    day = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)
    log = ListingLog(spark, tempfile.mkdtemp(prefix="log-", dir="/tmp"))
    assert log.current_listings() is None and not log.compact()
    batches = [[(1, "a", day(1), 1), (2, "b", day(1), 1)], [(3, "a", day(3), 3)], [(4, "a", day(2), 2), (5, "c", day(1), 5)]]
    taken = []

    def check():
        assert rows(log.current_listings()) == rows(merge_listing_snapshots(snapshots(spark, taken)))

    for number, batch in enumerate(batches):
        log.append(snapshots(spark, batch), number)  # written, but not committed yet
        if taken:
            log.compact()
            check()
        log.tables.commit(number)
        taken += batch
        check()
    # A compaction that stopped before its record was published leaves a table that nobody reads.
    merge_listing_snapshots(spark.read.parquet(log.tables.path(LOG, 2))).write.parquet(f"{log.root}/compacted/stopped")
    check()
    assert log.compact() and not log.compact()
    assert log.latest_compaction()["batches"] == [0, 1, 2] and log.entries().count() == 3
    check()


def test_a_repeated_batch_changes_nothing(spark):
    source, root = (tempfile.mkdtemp(prefix="stream-", dir="/tmp") for _ in range(2))
    when = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    snapshots(spark, [(1, "a", when, 5)]).coalesce(1).write.mode("append").parquet(source)
    # A new checkpoint starts over at batch 0, as after a stop between the two commits.
    for attempt in range(2):
        S.start_category_kpis(S.read_listing_stream(spark, source), f"{root}/t", f"{root}/checkpoint{attempt}", True).awaitTermination()
    assert [tuple(r) for r in S.read_counts(spark, f"{root}/t", "category").collect()] == [("Other", 1, 5)]


def test_latency_of_enriched_snapshots(spark, sf0001, zone):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    day = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)
    begun, recorded = dt.datetime.now(), None
    for part in ([(1, "a", day(1), 1), (2, "b", day(2), 1)], [(3, "a", day(3), 3), (4, "b", day(1), 9)]):
        snapshots(spark, part).coalesce(1).write.mode("append").parquet(f"{root}/source")
        S.start_enriched_listings(S.read_listing_stream(spark, f"{root}/source", 1), read_geocodes(spark, sf0001), f"{root}/t", f"{root}/checkpoint", True).awaitTermination()
        times = {r.batch_id: r for r in S.read_batch_latency(spark, f"{root}/t").collect()}
        assert recorded is None or times[0] == recorded
        recorded = times[0]
    found = {r.event_key: r for r in S.read_enrich_latency(spark, f"{root}/t").collect()}
    assert {k: (r.row_id, r.batch_id) for k, r in found.items()} == {"a": (3, 1), "b": (2, 0)}
    assert [times[b].snapshots for b in (0, 1)] == [2, 1] and begun <= times[0].appeared_at <= times[1].appeared_at <= dt.datetime.now()
    assert times[1].max_latency_us == found["a"].latency_us


def test_drop_volume_shuffles_contents_once(spark, capsys):
    """Contents are dealt once; after that only sums per drop travel."""
    source, root = (tempfile.mkdtemp(prefix="stream-", dir="/tmp") for _ in range(2))
    snapshots(spark, [(1, "a", dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), 5)]).write.mode("append").parquet(source)
    S.start_drop_contents(S.read_listing_stream(spark, source), f"{root}/t", f"{root}/checkpoint", True).awaitTermination()
    S.read_drop_volume(spark, f"{root}/t").explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_a_batch_is_logged_as_it_comes(spark):
    """Rows are merged when the log is read or compacted, not once more for each batch."""
    day = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)
    batch = snapshots(spark, [(1, "a", day(1), 1), (2, "a", day(2), 2), (3, "b", day(1), 3)])
    log = ListingLog(spark, tempfile.mkdtemp(prefix="log-", dir="/tmp"))
    assert log.append(batch, 0).count() == 3
    log.tables.commit(0)
    assert rows(log.current_listings()) == rows(merge_listing_snapshots(batch))
    assert log.compact() and rows(log.entries()) == rows(merge_listing_snapshots(batch))


def logged_columns(spark, start):
    """Columns in the log of a stream that took in one made-up row."""
    source, root = (tempfile.mkdtemp(prefix="stream-", dir="/tmp") for _ in range(2))
    snapshots(spark, [(1, "a", dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), 5)]).write.mode("append").parquet(source)
    start(S.read_listing_stream(spark, source), f"{root}/t", f"{root}/checkpoint", True).awaitTermination()
    return ListingLog(spark, f"{root}/t").entries().columns


def test_enrichment_logs_only_the_order_of_snapshots(spark, sf0001):
    start = lambda stream, *where: S.start_enriched_listings(stream, read_geocodes(spark, sf0001), *where)
    assert logged_columns(spark, start) == ["row_id", "event_key", "scraped_at", "snapshots"]


def test_counts_log_only_what_they_count(spark):
    assert logged_columns(spark, S.start_category_kpis) == ["row_id", "event_key", "scraped_at", "category", "attendees", "snapshots"]


def test_a_rescrape_that_changes_nothing_adds_no_counts(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    day = dt.datetime(2024, 5, 1)
    drops = [[(1, "a", "1 Elm St.", 5), (2, "b", "1 Elm St", 7)], [(3, "a", "1 Elm St.", 5), (4, "b", "2 Oak St", 7)]]
    for drop in drops:
        # Made-up listings of (row_id, event, location, attendees).
        made = [(i, e, "drop", day + dt.timedelta(hours=i), "Talk", "Other", None, place, "host", n) for i, e, place, n in drop]
        spark.createDataFrame(made, LISTINGS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/source")
        S.start_location_counts(S.read_listing_stream(spark, f"{root}/source"), f"{root}/places", f"{root}/checkpoint", True).awaitTermination()
    second = ListingLog(spark, f"{root}/places").tables.read(S.COUNTS, 1)
    assert rows(second.select("key", "event_count", "attendees")) == [("1 Elm St", -1, -7), ("2 Oak St", 1, 7)]
    assert rows(S.read_counts(spark, f"{root}/places", "location")) == [("1 Elm St", 1, 5), ("2 Oak St", 1, 7)]
