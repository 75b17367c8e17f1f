"""The seven dashboard views as named report tables over the enriched rows.

Each view function maps the (category-filtered) enriched rows to an ordered
mapping of report name to DataFrame.  ``refresh_dashboard`` prepares the rows
once and writes every report of every view for each category choice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import categories, hosts, locations, popularity, trends, wordclouds
from eventlens.operators.filters import ALL_CATEGORIES, filter_category
from eventlens.plans.prepare import enriched, stage, stopwords as read_stop
from eventlens.session import materialize

CATEGORY_CHOICES = ["All", "Business", "Entertainment", "Other"]
HOST_LIST_SIZES = range(5, 21)


def performance_overview(df: DataFrame, stopwords: DataFrame | None = None) -> dict[str, DataFrame]:
    return {
        "overview_kpis": categories.overview_kpis(df),
        "avg_attendance_by_category": categories.avg_attendance_by_category(df),
        "mode_share": categories.mode_share(df),
    }


class TitlePieces(NamedTuple):
    """Counted title words, which the term tables of several views share."""

    stripped: DataFrame
    other_topic: DataFrame


def count_titles(df: DataFrame, stopwords: DataFrame, by=()) -> TitlePieces:
    """Split and count all titles once; runs two Spark jobs."""
    return TitlePieces(materialize(wordclouds.stripped_pieces(df, stopwords, by), "title_pieces"),
                       materialize(wordclouds.other_topic_pieces(df, stopwords, by), "title_pieces"))


def category_analysis(df: DataFrame, stopwords: DataFrame, titles: TitlePieces | None = None) -> dict[str, DataFrame]:
    return {
        "event_count_by_category": categories.event_count_by_category(df),
        "attendees_by_category": categories.attendees_by_category(df),
        "topic_counts_by_category": categories.topic_counts_by_category(df),
        "title_terms_other_topic": wordclouds.title_terms_other_topic(df, stopwords, titles and titles.other_topic),
    }


def popularity_report(df: DataFrame, stopwords: DataFrame, n: int = 10) -> dict[str, DataFrame]:
    top = materialize(popularity.most_attended(df, n), "most_attended")
    return {
        "most_attended": top,
        "least_attended": popularity.least_attended(df, n),
        "title_terms_top_events": wordclouds.title_terms_top_events(df, stopwords, n, top),
    }


def trends_report(df: DataFrame, stopwords: DataFrame | None = None) -> dict[str, DataFrame]:
    return {
        "events_per_date": trends.events_per_date(df),
        "attendees_by_weekday_category": trends.attendees_by_weekday_category(df),
        "events_by_weekday_category": trends.events_by_weekday_category(df),
        "weekday_category_dense": trends.weekday_category_dense(df),
        "best_days": trends.best_days(df),
        "worst_days": trends.worst_days(df),
    }


def host_analysis(df: DataFrame, stopwords: DataFrame | None = None, n_events: int = 10,
                  n_attendance: int = 10) -> dict[str, DataFrame]:
    return {
        "top_hosts_by_events": hosts.top_hosts_by_events(df, n_events),
        "top_hosts_with_events": hosts.top_hosts_with_events(df, n_events),
        "top_hosts_by_attendance": hosts.top_hosts_by_attendance(df, n_attendance),
        "top_host_topic_share": hosts.top_host_topic_share(df, n_events, "events"),
        "top_host_topic_share_by_attendance": hosts.top_host_topic_share(df, n_attendance, "attendees"),
    }


def location_insights(df: DataFrame, stopwords: DataFrame | None = None, n: int = 10) -> dict[str, DataFrame]:
    grid = locations.staged_grid(df)
    return {
        "map_markers": locations.map_markers(df),
        "map_center": locations.map_center(df),
        "top_coordinates_by_attendance": locations.top_coordinates_by_attendance(grid, n),
        "top_coordinates_by_events": locations.top_coordinates_by_events(grid, n),
        "top_locations_report": locations.top_locations_report(grid, n),
        "location_metrics_long": locations.location_metrics_long(grid, n),
    }


def title_distribution(df: DataFrame, stopwords: DataFrame, titles: TitlePieces | None = None) -> dict[str, DataFrame]:
    titles = titles or count_titles(df, stopwords)
    return {
        "title_terms_all": wordclouds.title_terms_all(df, stopwords, titles.stripped),
        "title_terms_other_topic": wordclouds.title_terms_other_topic(df, stopwords, titles.other_topic),
        "title_terms_by_mode": wordclouds.title_terms_by_mode(df, stopwords, titles.stripped),
    }


VIEWS = {
    "performance_overview": performance_overview,
    "category_analysis": category_analysis,
    "popularity_report": popularity_report,
    "trends_report": trends_report,
    "host_analysis": host_analysis,
    "location_insights": location_insights,
    "title_distribution": title_distribution,
}
# Those that take the counted titles.
TITLE_VIEWS = ("category_analysis", "title_distribution")


def as_json_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All report tables of a view as one (report, row) table, each row as JSON text."""
    parts = [t.select(F.lit(name).alias("report"), F.to_json(F.struct(*t.columns)).alias("row")) for name, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_dashboard(spark: SparkSession, enriched_rows: DataFrame, stopwords: DataFrame, out_dir: str,
                      choices=CATEGORY_CHOICES, parallel_jobs: int = 8) -> DataFrame:
    """Write every report table of every view for each category choice.

    The enriched rows are staged once, apart by category choice, and their titles are
    split and counted once for all choices; each report is then its own Parquet
    table at ``<out_dir>/<choice>/<view>/<report>``.  Views are independent,
    so several are built and written at a time.  Returns one row per written
    table with its row count.
    """
    choices = list(choices)
    # The place of a row's category among the choices; 0 if it has none.
    place = F.coalesce(F.array_position(F.array(*[F.lit(c) for c in choices]).cast("array<string>"), F.col("category")), F.lit(0))
    rows = stage(spark, enriched_rows.withColumn("_choice", place.cast("int")), "dashboard_enriched", "_choice")
    words = stopwords.select("word")
    titles = count_titles(rows, words, ["_choice"])

    def chosen(table: DataFrame, choice: str) -> DataFrame:
        return (table if choice == ALL_CATEGORIES else table.where(F.col("_choice") == choices.index(choice) + 1)).drop("_choice")

    def write_view(job):
        choice, view = job
        written = []
        counted = [TitlePieces(*[chosen(t, choice) for t in titles])] if view in TITLE_VIEWS else []
        for report, table in VIEWS[view](filter_category(chosen(rows, choice), choice), words, *counted).items():
            path = f"{out_dir.rstrip('/')}/{choice}/{view}/{report}"
            table.write.mode("overwrite").parquet(path)
            written.append((choice, view, report, spark.read.parquet(path).count()))
        return written

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        written = [w for ws in pool.map(write_view, [(c, v) for c in choices for v in VIEWS]) for w in ws]
    # One row of metadata per written table.
    return spark.createDataFrame(written, "category_choice string, view string, report string, row_count long")


def view_rows(spark: SparkSession, data_dir: str, view: str, category: str = "All") -> DataFrame:
    """One view of a data folder as (report, row) JSON rows; its reports share one staged preparation."""
    df = stage(spark, filter_category(enriched(spark, data_dir), category), view)
    return as_json_rows(VIEWS[view](df, read_stop(spark, data_dir)))


def page(spark: SparkSession, data_dir: str, view: str, category: str = "All", hosts_by_events: int = 10, hosts_by_attendance: int = 10) -> DataFrame:
    """The page that a visitor asks for: a view, a category and, for the host view, the sizes of its two lists."""
    if view not in VIEWS:
        raise ValueError(f"unknown view {view!r}; expected one of {', '.join(VIEWS)}")
    if category not in CATEGORY_CHOICES:
        raise ValueError(f"unknown category {category!r}; expected one of {', '.join(CATEGORY_CHOICES)}")
    for size in (hosts_by_events, hosts_by_attendance):
        if size not in HOST_LIST_SIZES:
            raise ValueError(f"a host list holds {HOST_LIST_SIZES[0]} to {HOST_LIST_SIZES[-1]} hosts, not {size}")
    if view != "host_analysis":
        return view_rows(spark, data_dir, view, category)
    df = stage(spark, filter_category(enriched(spark, data_dir), category), view)
    return as_json_rows(host_analysis(df, None, hosts_by_events, hosts_by_attendance))
