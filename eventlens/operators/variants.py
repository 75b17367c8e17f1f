"""Spelling variants in the feed: hosts and categories that differ only by case or spaces.

Reports compare hosts and categories as exact text, so ``Northgate Social
Collective`` and ``NORTHGATE SOCIAL COLLECTIVE `` count apart.  These tables
show such variants, so a data team can decide what to fold together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import PUBLISHED_CATEGORIES
from eventlens.schema import require_columns


def _fold(c):
    return F.lower(F.trim(c))


def host_name_variants(df: DataFrame) -> DataFrame:
    """Per folded host name with two or more spellings: the spellings and their row counts."""
    require_columns(df, ["host"], "host_name_variants")
    spellings = df.where(F.col("host").isNotNull()).groupBy("host").agg(F.count("*").alias("n"))
    return (
        spellings.groupBy(_fold(F.col("host")).alias("host_key"))
        .agg(F.array_sort(F.collect_list(F.struct("host", "n"))).alias("_v"), F.sum("n").alias("event_count"))
        .where(F.size("_v") >= 2)
        .select("host_key", F.transform("_v", lambda v: v["host"]).alias("variants"),
                F.transform("_v", lambda v: v["n"]).alias("variant_counts"), "event_count")
    )


def category_variants(df: DataFrame) -> DataFrame:
    """Every non-null category that is not published text, with its rows and likely published category.

    ``likely_category`` is the published category equal to it after trimming
    and ignoring case, or null when there is none (``Sports``).
    """
    require_columns(df, ["category"], "category_variants")
    published = F.create_map(*[x for c in PUBLISHED_CATEGORIES for x in (F.lit(c.lower()), F.lit(c))])
    return (
        df.where(F.col("category").isNotNull() & ~F.col("category").isin(PUBLISHED_CATEGORIES))
        .groupBy("category").agg(F.count("*").alias("event_count"))
        .select("category", "event_count", published[_fold(F.col("category"))].alias("likely_category"))
    )
