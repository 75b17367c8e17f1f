"""Streaming jobs over listing drops.

Listings are read as a file stream. Each micro-batch appends what it brings to a log and
to the job's own tables, and a marker then commits all of them together. After a stop,
Spark hands the last batch again: if its marker is there, nothing is done, else its files
are written anew. So every row counts exactly once.

No job keeps state in memory. Those that follow changes look up the batch's own events in
the log, which ``compact_listing_log`` keeps short.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.text import clean_location
from eventlens.operators.enrich import ENRICH_INPUT_COLUMNS, enrich_with_best
from eventlens.operators.geocoding import best_geocodes, needs_lookup
from eventlens.operators.quality import quarantine_listings
from eventlens.operators.snapshots import drop_volume_of_contents, latest_rows
from eventlens.schema import CONTENT_COLUMNS, ENRICHED_COLUMNS, LISTINGS_SCHEMA
from eventlens.streaming.listing_log import ListingLog

ENRICHED, LATENCY, COUNTS, CONTENTS = "enriched", "latency", "counts", "drop_contents"


def read_listing_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Listing drops (Parquet files with the listings schema) as a stream."""
    reader = spark.readStream.schema(LISTINGS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(stream: DataFrame, root: str, checkpoint_dir: str, available_now: bool, handle: Callable[[ListingLog, DataFrame, int], None]) -> StreamingQuery:
    log = ListingLog(stream.sparkSession, root)

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in log.tables.committed():
            handle(log, batch, batch_id)
            log.tables.commit(batch_id)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_current_listings(stream: DataFrame, root: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Keep the current listings as a log; ``read_current_listings`` reads them."""
    return _start(stream, root, checkpoint_dir, available_now, lambda log, batch, batch_id: log.append(batch, batch_id))


def start_enriched_listings(stream: DataFrame, geocodes: DataFrame, root: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Keep the enriched table current, enriching only events whose current snapshot changed.

    Also records when each micro-batch became visible, and how long its snapshots took.
    """
    best = best_geocodes(geocodes)

    def handle(log: ListingLog, batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id, ())
        changed = log.changes(batch, ENRICH_INPUT_COLUMNS, old_columns=()).select("new.*")
        fresh = enrich_with_best(changed, best).select(*ENRICHED_COLUMNS, "scraped_at", F.lit(batch_id).cast("long").alias("batch_id"))
        fresh = log.tables.write(ENRICHED, fresh, batch_id)
        earlier = log.tables.read_all(LATENCY)
        last = earlier and earlier.agg(F.max(F.unix_micros("appeared_at"))).first()[0]
        now = max(int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000), last or 0)  # clocks may be set back
        latency = F.lit(now) - F.unix_micros("scraped_at")
        log.tables.write(LATENCY, fresh.agg(
            F.lit(batch_id).cast("long").alias("batch_id"), F.timestamp_micros(F.lit(now)).alias("appeared_at"),
            F.count("*").alias("snapshots"), F.avg(latency).alias("mean_latency_us"), F.max(latency).alias("max_latency_us")), batch_id)

    return _start(stream, root, checkpoint_dir, available_now, handle)


def _start_counts(stream: DataFrame, root: str, checkpoint_dir: str, available_now: bool, column: str, counted: Callable[[Column], Column], key: Callable[[Column], Column] = lambda c: c) -> StreamingQuery:
    """Keep events and attendees per key: each batch appends what its changed events add and take away."""

    def handle(log: ListingLog, batch: DataFrame, batch_id: int) -> None:
        sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))
        rows = log.changes(log.append(batch, batch_id, [column, "attendees"]), [column, "attendees"]).select(F.inline(sides)).where("row is not null").select("sign", "row.*")
        sums = rows.groupBy(column).agg(F.sum("sign").alias("event_count"), F.sum(F.col("sign") * F.coalesce("attendees", F.lit(0))).alias("attendees"))
        # A key is made once per distinct text and not per event. As it depends on the sums, Spark can't move the filter on it below them.
        changed = F.when((F.col("event_count") != 0) | (F.col("attendees") != 0), key(F.col(column)))
        log.tables.write(COUNTS, sums.select(changed.alias("key"), "event_count", "attendees").where(counted(F.col("key"))), batch_id)

    return _start(stream, root, checkpoint_dir, available_now, handle)


def start_category_kpis(stream: DataFrame, root: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Events and attendees of the current listings per category."""
    return _start_counts(stream, root, checkpoint_dir, available_now, "category", Column.isNotNull)


def start_host_counts(stream: DataFrame, root: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Current events per host; the leaderboard is its top n (``host_leaderboard``)."""
    return _start_counts(stream, root, checkpoint_dir, available_now, "host", Column.isNotNull)


def start_location_counts(stream: DataFrame, root: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Current events per in-person cleaned location; the backlog is those not geocoded."""
    return _start_counts(stream, root, checkpoint_dir, available_now, "location_raw", needs_lookup, clean_location)


def start_drop_contents(stream: DataFrame, root: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Distinct contents of every drop with their copy counts, for drop volume."""

    def handle(log: ListingLog, batch: DataFrame, batch_id: int) -> None:
        log.tables.write(CONTENTS, batch.groupBy(*CONTENT_COLUMNS).agg(F.count("*").alias("copies")), batch_id)

    return _start(stream, root, checkpoint_dir, available_now, handle)


def start_quarantine(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Append quarantine rows of each arriving listing row (exactly-once file sink)."""
    writer = quarantine_listings(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.outputMode("append").start(out_dir)


# Readers of the maintained tables; each is None before the first batch -----------------

def read_current_listings(spark: SparkSession, root: str) -> DataFrame | None:
    """The current listings, from the log of ``start_current_listings``; other streams log fewer columns."""
    return ListingLog(spark, root).current_listings()


def compact_listing_log(spark: SparkSession, root: str) -> bool:
    """Fold the log files written so far into one table; the stream may run meanwhile."""
    return ListingLog(spark, root).compact()


def read_enriched_listings(spark: SparkSession, root: str) -> DataFrame | None:
    rows = ListingLog(spark, root).tables.read_all(ENRICHED)
    return None if rows is None else latest_rows(rows).select(*ENRICHED_COLUMNS)


def read_batch_latency(spark: SparkSession, root: str) -> DataFrame | None:
    """Per micro-batch: when it appeared, how many snapshots it brought, and their mean and largest latency."""
    return ListingLog(spark, root).tables.read_all(LATENCY)


def read_enrich_latency(spark: SparkSession, root: str) -> DataFrame | None:
    """For the snapshot that each event has now, when it appeared in the enriched table and how long after its scrape."""
    rows, batches = ListingLog(spark, root).tables.read_all(ENRICHED), read_batch_latency(spark, root)
    if rows is None or batches is None:
        return None
    latency = F.unix_micros("appeared_at") - F.unix_micros("scraped_at")
    latest = latest_rows(rows.select("event_key", "row_id", "scraped_at", "batch_id"))
    return latest.join(batches.select("batch_id", "appeared_at"), "batch_id").select(
        "event_key", "row_id", "scraped_at", "batch_id", "appeared_at", latency.alias("latency_us"))


def read_counts(spark: SparkSession, root: str, key: str) -> DataFrame | None:
    """Events and attendees per key, from the sums of all batches."""
    steps = ListingLog(spark, root).tables.read_all(COUNTS)
    if steps is None:
        return None
    sums = [F.sum(c).cast("long").alias(c) for c in ("event_count", "attendees")]
    return steps.groupBy(F.col("key").alias(key)).agg(*sums).where("event_count > 0")


def host_leaderboard(host_counts: DataFrame, n: int = 10) -> DataFrame:
    return host_counts.select("host", "event_count").orderBy(F.desc("event_count"), "host").limit(n)


def geocoding_backlog(location_counts: DataFrame, geocodes: DataFrame) -> DataFrame:
    known = best_geocodes(geocodes).select(F.col("query").alias("location"))
    return location_counts.select("location", "event_count").join(known, "location", "left_anti")


def read_drop_volume(spark: SparkSession, root: str) -> DataFrame | None:
    contents = ListingLog(spark, root).tables.read_all(CONTENTS)
    if contents is None:
        return None
    # Batches hold few contents in common. Dealt by drop and event, they need no second shuffle to count events.
    dealt = contents.repartition("source_file", "event_key")
    return drop_volume_of_contents(dealt.groupBy(*CONTENT_COLUMNS).agg(F.sum("copies").alias("copies")))
