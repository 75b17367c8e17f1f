"""Daily counts and weekday-by-category totals (trends view).

Everything reduces the input to at most eight rows per category in one
aggregation first; the dense grid and the best/worst days work on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.functions.dates import WEEKDAYS, weekday_no
from eventlens.operators.common import sum0
from eventlens.operators.filters import ALL_CATEGORIES, filter_category
from eventlens.schema import require_columns


def events_per_date(df: DataFrame) -> DataFrame:
    """Rows per local calendar date; empty dates are not filled in."""
    require_columns(df, ["event_date"], "events_per_date")
    return df.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(F.count("*").alias("event_count"))


def _weekday_category(df: DataFrame) -> DataFrame:
    require_columns(df, ["weekday", "category", "attendees"], "weekday report")
    return (
        df.where(F.col("weekday").isNotNull() & F.col("category").isNotNull())
        .groupBy("weekday", "category")
        .agg(sum0("attendees").alias("attendees"), F.count("*").alias("event_count"))
        .withColumn("weekday_no", weekday_no(F.col("weekday")))
    )


def attendees_by_weekday_category(df: DataFrame) -> DataFrame:
    """Attendees per observed (weekday, category) pair, Monday first."""
    return _weekday_category(df).select("weekday", "weekday_no", "category", "attendees").orderBy("weekday_no", "category")


def events_by_weekday_category(df: DataFrame) -> DataFrame:
    """Rows per observed (weekday, category) pair, Monday first."""
    return _weekday_category(df).select("weekday", "weekday_no", "category", "event_count").orderBy("weekday_no", "category")


def weekday_category_grid(df: DataFrame) -> DataFrame:
    """The seven weekdays for each non-null category present: (weekday, weekday_no, category)."""
    require_columns(df, ["category"], "weekday_category_grid")
    categories = df.where(F.col("category").isNotNull()).select("category").distinct()
    return _on_each_weekday(categories).select("weekday", "weekday_no", "category")


def _on_each_weekday(df: DataFrame) -> DataFrame:
    """Each row seven times, once per ``weekday`` with its ``weekday_no``."""
    days = F.explode(F.array(*[F.lit(d) for d in WEEKDAYS]))
    return df.withColumn("weekday", days).withColumn("weekday_no", weekday_no(F.col("weekday")))


def order_by_weekday(df: DataFrame, day_col: str = "weekday") -> DataFrame:
    """Add ``weekday_no`` (1 Monday to 7 Sunday) and sort Monday first."""
    return df.withColumn("weekday_no", weekday_no(F.col(day_col))).orderBy("weekday_no")


def group_extremes(df: DataFrame, value: str, group: str) -> DataFrame:
    """Flag the rows equal to their group's maximum (``is_best``) or minimum (``is_worst``).

    Meant for aggregated input such as the dense weekday grid (seven rows per group).
    """
    w = Window.partitionBy(group)
    return df.withColumn("is_best", F.col(value) == F.max(value).over(w)).withColumn(
        "is_worst", F.col(value) == F.min(value).over(w)
    )


def weekday_category_dense(df: DataFrame, category: str = ALL_CATEGORIES) -> DataFrame:
    """Seven rows per category, Monday to Sunday, with zeros for empty pairs.

    Categories come from all rows, even those whose weekday is null.  A
    category's totals, at most eight, are listed in one row, and each of the
    seven days then picks its own from the list.
    """
    require_columns(df, ["weekday", "category", "attendees"], "weekday_category_dense")
    rows = filter_category(df, category).where(F.col("category").isNotNull())
    per_day = rows.groupBy("category", "weekday").agg(
        sum0("attendees").alias("attendees"), F.count("*").alias("event_count")
    )
    totals = F.collect_list(F.struct(F.col("weekday").alias("day"), "attendees", "event_count"))
    days = _on_each_weekday(per_day.groupBy("category").agg(totals.alias("_totals")))
    own = F.get(F.filter("_totals", lambda total: total["day"] == F.col("weekday")), F.lit(0))
    return days.select(
        "weekday", "weekday_no", "category",
        *[F.coalesce(own[c], F.lit(0)).cast("long").alias(c) for c in ("attendees", "event_count")],
    )


def _extreme_days(dense: DataFrame, pick) -> DataFrame:
    days = F.array_sort(F.collect_list(F.struct("weekday_no", "weekday", "attendees", "event_count")))
    agg = dense.groupBy("category").agg(
        days.alias("_days"), pick("attendees").alias("attendees"), pick("event_count").alias("event_count")
    )

    def tied(measure: str):
        hits = F.filter("_days", lambda d: d[measure] == F.col(measure))
        return F.array_join(F.transform(hits, lambda d: d["weekday"]), ", ")

    return agg.select(
        "category",
        tied("attendees").alias("days_by_attendees"), "attendees",
        tied("event_count").alias("days_by_events"), "event_count",
    )


def best_days(df: DataFrame, category: str = ALL_CATEGORIES) -> DataFrame:
    """Weekdays at each category's maximum attendees and event count, all ties kept."""
    return _extreme_days(weekday_category_dense(df, category), F.max)


def worst_days(df: DataFrame, category: str = ALL_CATEGORIES) -> DataFrame:
    """Weekdays at each category's minimum, where a day without events counts as zero."""
    return _extreme_days(weekday_category_dense(df, category), F.min)
