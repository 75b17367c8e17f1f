"""Snapshot handling: re-deliveries, the current listings, history and lateness.

The feed delivers a listing again whenever it is re-scraped.  The current
listings hold each event's latest snapshot, chosen by ``(scraped_at,
row_id)``; exact re-deliveries (equal in every column but ``row_id``) are
counted but otherwise ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.operators.common import ordered_list
from eventlens.schema import CONTENT_COLUMNS, LISTING_COLUMNS, require_columns

CURRENT_COLUMNS = LISTING_COLUMNS + ["snapshots"]

# Row ids per block when scanning the feed in arrival order.
ARRIVAL_BLOCK = 1 << 20
# Scrape-time chunk (one hour, in microseconds) for ranking an event's snapshots.
HISTORY_CHUNK_US = 3_600_000_000


def drop_redeliveries(listings: DataFrame) -> DataFrame:
    """One row per distinct content, keeping the smallest ``row_id``."""
    require_columns(listings, LISTING_COLUMNS, "drop_redeliveries")
    return (
        listings.groupBy(*CONTENT_COLUMNS)
        .agg(F.min("row_id").alias("row_id"))
        .select(*LISTING_COLUMNS)
    )


def merge_listing_snapshots(listings: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Current listings: each event's greatest snapshot by ``(scraped_at, row_id)``.

    ``snapshots`` counts every input row of the event, re-deliveries included.
    An input that already carries ``snapshots`` (a previously merged table) is
    folded in with its counts, so merging drops one at a time ends in the same
    table as one merge of all rows.  The merge is an aggregation (values at
    the greatest key, summed counts) combined map-side, so an event re-scraped very
    often reaches the shuffle as one row per map task.

    ``whole_rows`` suits callers that keep every column: rows are then compared and
    shuffled once as a whole, not once per column.
    """
    require_columns(listings, LISTING_COLUMNS, "merge_listing_snapshots")
    weight = F.col("snapshots") if "snapshots" in listings.columns else F.lit(1).cast("long")
    order = F.struct("scraped_at", "row_id")
    rest = [c for c in LISTING_COLUMNS if c not in ("event_key", "scraped_at", "row_id")]
    if whole_rows:
        return latest_rows(listings.select(*LISTING_COLUMNS, weight.alias("snapshots")))
    # One aggregate per column, so a report that reads few columns shuffles only those.
    merged = listings.groupBy("event_key").agg(
        F.max(order).alias("_latest"),
        *[F.max_by(c, order).alias(c) for c in rest],
        F.sum(weight).cast("long").alias("snapshots"),
    )
    return merged.select(*[F.col(f"_latest.{c}").alias(c) if c in ("scraped_at", "row_id") else F.col(c)
                           for c in LISTING_COLUMNS], "snapshots")


def latest_rows(rows: DataFrame) -> DataFrame:
    """Each event's row greatest by ``(scraped_at, row_id)``, with whatever columns the rows have.

    ``snapshots``, if it is among them, is summed.
    """
    rest = [c for c in rows.columns if c not in ("event_key", "scraped_at", "row_id", "snapshots")]
    sums = [F.sum("snapshots").cast("long").alias("snapshots")] if "snapshots" in rows.columns else []
    merged = rows.groupBy("event_key").agg(F.max(F.struct("scraped_at", "row_id", *rest)).alias("_latest"), *sums)
    return merged.select("event_key", "_latest.*", *(["snapshots"] if sums else [])).select(*rows.columns)


def duplicate_listings(listings: DataFrame) -> DataFrame:
    """Groups of two or more rows with identical content, with all their row ids."""
    require_columns(listings, LISTING_COLUMNS, "duplicate_listings")
    groups = (
        listings.groupBy(*CONTENT_COLUMNS)
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("copies"))
        .where("copies >= 2")
    )
    # Row ids of multi-copy groups only, listed in two levels so a huge group
    # of copies is sorted across many tasks.
    members = listings.join(groups.select(*CONTENT_COLUMNS, "first_row_id"), on=[
        listings[c].eqNullSafe(groups[c]) for c in CONTENT_COLUMNS
    ], how="inner").select("first_row_id", listings["row_id"])
    ids = ordered_list(members, ["first_row_id"], "row_id", "row_id", "row_ids")
    return groups.join(ids, "first_row_id").select("first_row_id", "event_key", "scraped_at", "copies", "row_ids")


def attendance_history(listings: DataFrame, chunk_us: int = HISTORY_CHUNK_US) -> DataFrame:
    """Every snapshot with its number within the event and the attendance change.

    Snapshots are ordered by ``(scraped_at, row_id)`` within the event.  To
    keep an event with very many snapshots out of a single task, the ranking
    runs per (event, scrape-time chunk of ``chunk_us`` microseconds); a small
    per-chunk table then supplies each chunk's offset (rows in earlier chunks)
    and the attendance of the snapshot just before it.
    """
    require_columns(listings, ["event_key", "row_id", "scraped_at", "attendees"], "attendance_history")
    rows = listings.select(
        "event_key", "row_id", "scraped_at", "attendees",
        F.floor(F.unix_micros("scraped_at") / F.lit(chunk_us)).alias("_chunk"),
    )
    local = Window.partitionBy("event_key", "_chunk").orderBy("scraped_at", "row_id")
    ranked = rows.select(
        "*",
        F.row_number().over(local).alias("_local_no"),
        F.lag("attendees").over(local).alias("_local_prev"),
    )
    chunks = rows.groupBy("event_key", "_chunk").agg(
        F.count("*").alias("_n"),
        F.max_by("attendees", F.struct("scraped_at", "row_id")).alias("_last"),
    )
    by_event = Window.partitionBy("event_key").orderBy("_chunk")
    offsets = chunks.select(
        "event_key", "_chunk",
        F.coalesce(F.sum("_n").over(by_event.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(by_event).alias("_before"),
    )
    history = ranked.join(offsets, ["event_key", "_chunk"]).select(
        "event_key", "row_id", "scraped_at", "attendees",
        (F.col("_offset") + F.col("_local_no")).cast("int").alias("snapshot_no"),
        F.when(F.col("_local_no") == 1, F.col("_before")).otherwise(F.col("_local_prev")).alias("prev_attendees"),
    )
    return history.withColumn("change", F.col("attendees") - F.col("prev_attendees"))


def late_listings(listings: DataFrame, block: int = ARRIVAL_BLOCK) -> DataFrame:
    """Rows scraped before some row that arrived earlier, with the lateness in µs.

    The running maximum of ``scraped_at`` in arrival order is a prefix scan.
    It runs in blocks of ``block`` row ids: a window within each block, plus
    the maximum of all earlier blocks from a per-block aggregate (one row per
    block), so no task ever sees the whole feed.
    """
    require_columns(listings, ["row_id", "event_key", "scraped_at"], "late_listings")
    rows = listings.select("row_id", "event_key", "scraped_at", F.floor(F.col("row_id") / block).alias("_block"))
    per_block = rows.groupBy("_block").agg(F.max("scraped_at").alias("_block_max"))
    earlier = per_block.select(
        "_block",
        F.max("_block_max").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    within = Window.partitionBy("_block").orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("_within", F.max("scraped_at").over(within)).join(earlier, "_block")
    m = F.greatest("_within", "_before")
    return (
        scanned.where(F.col("scraped_at") < m)
        .select("row_id", "event_key", "scraped_at", (F.unix_micros(m) - F.unix_micros("scraped_at")).alias("lateness_us"))
    )


def drop_volume(listings: DataFrame) -> DataFrame:
    """Rows, events, re-delivered rows and scrape time range of each CSV drop."""
    require_columns(listings, LISTING_COLUMNS, "drop_volume")
    return drop_volume_of_contents(listings.groupBy(*CONTENT_COLUMNS).agg(F.count("*").alias("copies")))


def drop_volume_of_contents(contents: DataFrame) -> DataFrame:
    """The same from each distinct content and its number of ``copies``."""
    return contents.groupBy("source_file").agg(
        F.sum("copies").cast("long").alias("row_count"),
        F.count_distinct("event_key").alias("event_count"),
        (F.sum("copies") - F.count("*")).cast("long").alias("duplicate_rows"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
    )
