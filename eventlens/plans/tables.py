"""Tables that jobs write and later runs build on.

Each run writes the next version of its tables and then one marker that makes them
visible together. A run that stops before its marker leaves nothing behind that readers
see, and the next one writes the same version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.snapshots import CURRENT_COLUMNS, merge_listing_snapshots
from eventlens.operators.versions import listing_moments, versions_of
from eventlens.schema import LISTING_COLUMNS, require_columns
from eventlens.streaming.versioned import VersionedTables

CURRENT, DROPS = "current_listings", "drops"
MOMENTS, VERSIONS = "moments", "versions"


def write_table(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Write a table's next version and return it read back."""
    tables = VersionedTables(spark, root)
    last = tables.latest()
    version = 0 if last is None else last + 1
    written = tables.write(name, df, version)
    tables.commit(version)
    return written


def read_written(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The latest committed version of a table; None if there is none."""
    return VersionedTables(spark, root).read_latest(name)


def _replace(tables: VersionedTables, current: DataFrame, drops: DataFrame) -> DataFrame:
    """Commit both tables together as the next version."""
    last = tables.latest()
    version = 0 if last is None else last + 1
    written = tables.write(CURRENT, current.select(*CURRENT_COLUMNS), version)
    tables.write(DROPS, drops, version)
    tables.commit(version)
    return written


def merge_drops(spark: SparkSession, listings: DataFrame, root: str) -> DataFrame:
    """Merge the drops that the current listings table doesn't have yet; returns the table.

    The drops already merged or withdrawn are recorded beside it, so running this again
    over the same or more listings counts no row twice.
    """
    require_columns(listings, LISTING_COLUMNS, "merge_drops")
    tables = VersionedTables(spark, root)
    held, known = tables.read_latest(CURRENT), tables.read_latest(DROPS)
    if held is None:
        names = listings.select("source_file").distinct()
        return _replace(tables, merge_listing_snapshots(listings), names.withColumn("withdrawn", F.lit(False)))
    fresh = listings.select(*LISTING_COLUMNS).join(known, "source_file", "left_anti")
    if fresh.isEmpty():
        return held
    names = fresh.select("source_file").distinct().withColumn("withdrawn", F.lit(False))
    entries = held.unionByName(fresh.withColumn("snapshots", F.lit(1).cast("long")))
    return _replace(tables, merge_listing_snapshots(entries), known.unionByName(names))


def withdraw_drops(spark: SparkSession, listings: DataFrame, root: str, source_files: list[str]) -> DataFrame:
    """Take drops back out of the current listings table, as if they had never been delivered.

    ``listings`` holds all rows delivered so far. Only events with rows in those drops are
    merged anew; each falls back to its latest remaining snapshot, or goes. The record of
    withdrawn drops keeps later merges from bringing them back.
    """
    tables = VersionedTables(spark, root)
    held, known = tables.read_latest(CURRENT), tables.read_latest(DROPS)
    gone = F.col("source_file").isin(source_files)
    if held is None or known.where(gone & ~F.col("withdrawn")).isEmpty():
        return held
    drops = known.withColumn("withdrawn", F.col("withdrawn") | gone)
    touched = listings.where(gone).select("event_key").distinct()
    left = listings.join(drops.where("not withdrawn"), "source_file", "left_semi").join(touched, "event_key", "left_semi")
    others = held.join(touched, "event_key", "left_anti")
    return _replace(tables, others.unionByName(merge_listing_snapshots(left)), drops)


def merge_into_history(spark: SparkSession, listings: DataFrame, root: str) -> DataFrame:
    """Add snapshots to the written history of every listing; returns its versions.

    Only events that the new snapshots concern are derived anew, from the moments kept
    beside the versions. Snapshots merged before change nothing.
    """
    tables = VersionedTables(spark, root)
    last = tables.latest()
    moments, versions, fresh = tables.read(MOMENTS, last), tables.read(VERSIONS, last), listing_moments(listings)
    version = 0 if last is None else last + 1
    if moments is None:
        written = tables.write(MOMENTS, fresh, version)
        result = tables.write(VERSIONS, versions_of(written), version)
    else:
        touched = fresh.select("event_key").distinct()
        merged = listing_moments(moments.join(touched, "event_key", "left_semi").unionByName(fresh))
        written = tables.write(MOMENTS, moments.join(touched, "event_key", "left_anti").unionByName(merged), version)
        anew = versions_of(written.join(touched, "event_key", "left_semi"))
        result = tables.write(VERSIONS, versions.join(touched, "event_key", "left_anti").unionByName(anew), version)
    tables.commit(version)
    return result
