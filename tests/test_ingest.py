"""CSV drop ingest: text rules, re-deliveries, quarantine and reruns."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from eventlens.operators.snapshots import merge_listing_snapshots
from eventlens.sources.tables import read_listings

HEADER = "Row ID,Event Key,Source File,Scraped At,Event Name,Category,Date & Time,Location,Hosted By,Attendees\n"
# Made-up drop for the test: a doubled quote, an embedded newline, null markers,
# a count written as 12.0, an exact re-delivery and an unreadable row id.
DROP_A = (
    HEADER
    + '1,100000000001,drop_a.csv,2024-01-02T10:00:00Z,"Say ""hi""\nnow",Business,2024-02-01T10:00:00-05:00,Hall 1,h1,12.0\n'
    + '2,100000000002,drop_a.csv,2024-01-02T11:00:00Z,NA,business ,TBD,N/A,,-1\n'
    + '3,100000000001,drop_a.csv,2024-01-02T10:00:00Z,"Say ""hi""\nnow",Business,2024-02-01T10:00:00-05:00,Hall 1,h1,12\n'
    + 'x7,100000000003,drop_a.csv,2024-01-02T12:00:00Z,Bad id,Other,,null,h2,NaN\n'
)
DROP_B = HEADER + "4,100000000001,drop_b.csv,2024-01-03T09:00:00Z,Later,Business,2024-02-01,Hall 1,h1,15\n"


def write_drop(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_merging_drop_by_drop_equals_one_merge(spark, sf0001):
    listings = read_listings(spark, sf0001)
    whole = sorted(tuple(r) for r in merge_listing_snapshots(listings).collect())
    parts = [listings.where(F.col("row_id") % 3 == k) for k in (2, 0, 1)]
    current = merge_listing_snapshots(parts[0])
    for p in parts[1:]:
        current = merge_listing_snapshots(current.unionByName(p.withColumn("snapshots", F.lit(1).cast("long"))))
    assert sorted(tuple(r) for r in current.collect()) == whole


def test_merging_whole_rows_equals_merging_columns(spark, sf0001):
    listings = read_listings(spark, sf0001)
    by_column, whole = (merge_listing_snapshots(listings, whole_rows=w) for w in (False, True))
    assert whole.columns == by_column.columns
    assert sorted(tuple(r) for r in whole.collect()) == sorted(tuple(r) for r in by_column.collect())
