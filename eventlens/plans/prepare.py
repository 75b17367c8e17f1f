"""Preparation shared by every report: current listings, then enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators.enrich import enrich_frame, enrich_listings
from eventlens.operators.snapshots import merge_listing_snapshots
from eventlens.session import materialize
from eventlens.sources.tables import read_geocodes, read_listings, read_stopwords


def current_listings(spark: SparkSession, data_dir: str, whole_rows: bool = False) -> DataFrame:
    return merge_listing_snapshots(read_listings(spark, data_dir), whole_rows)


def enriched(spark: SparkSession, data_dir: str, whole_rows: bool = False) -> DataFrame:
    """The enriched rows of a data folder's listings and geocodes; ``whole_rows`` suits callers that keep most columns."""
    return enrich_listings(current_listings(spark, data_dir, whole_rows), read_geocodes(spark, data_dir))


def enriched_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_frame(current_listings(spark, data_dir), read_geocodes(spark, data_dir))


def stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stopwords(spark, data_dir)


def stage(spark: SparkSession, df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Reports that share a preparation read the staged table instead of
    recomputing it, and its lineage stops at the staged files, so a lost
    executor re-reads files rather than replaying the preparation.
    """
    return materialize(df, purpose, *partition_by)
