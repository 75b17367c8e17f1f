"""Runnable jobs over a data folder holding ``listings``, ``geocodes`` and ``stopwords``.

Each job takes a session and the folder and returns its result DataFrame,
built lazily from the folder's tables.  Parameters keep the dashboard's
defaults (top 10, All categories, 200 words, collocation threshold 30).

Jobs with an ``out`` parameter write their table there and return it read back; without
it, the table goes to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import (
    address_matching, approx, categories, competition, enrich, filters, geocoding, growth, hosts, locations, popularity, quality, snapshots, terms,
    themes, tiles, trends, variants, wordclouds,
)
from eventlens.plans import tables, views
from eventlens.plans.prepare import current_listings, enriched, enriched_with_raw, stage, stopwords
from eventlens.session import scratch_path
from eventlens.sources import dashboard_csv
from eventlens.sources.tables import read_geocodes, read_listings


# Snapshots and feed monitoring ------------------------------------------------

def merge_listing_snapshots(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The current listings table, after merging the drops it doesn't have yet."""
    return tables.merge_drops(spark, read_listings(spark, data_dir), out or scratch_path(spark, "current"))


def withdraw_drops(spark: SparkSession, data_dir: str, source_files: list[str] | None = None, out: str | None = None) -> DataFrame:
    """The current listings table without some drops; by default, the one with the most rows."""
    listings, out = read_listings(spark, data_dir), out or scratch_path(spark, "current")
    tables.merge_drops(spark, listings, out)
    if source_files is None:
        largest = listings.groupBy("source_file").count().orderBy(F.desc("count"), "source_file").limit(1)
        source_files = [r.source_file for r in largest.collect()]
    return tables.withdraw_drops(spark, listings, out, source_files)


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.duplicate_listings(read_listings(spark, data_dir))


def attendance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.attendance_history(read_listings(spark, data_dir))


def late_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.late_listings(read_listings(spark, data_dir))


def drop_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.drop_volume(read_listings(spark, data_dir))


def quarantine_listings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    rows = quality.quarantine_listings(read_listings(spark, data_dir))
    return tables.write_table(spark, out or scratch_path(spark, "quarantine"), "quarantine", rows)


def listing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.listing_quality_report(enriched_with_raw(spark, data_dir))


def listing_versions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The written history of every listing, after merging the folder's snapshots into it."""
    return tables.merge_into_history(spark, read_listings(spark, data_dir), out or scratch_path(spark, "history"))


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.kpi_history(read_listings(spark, data_dir))


def attendance_buildup(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.attendance_buildup(read_listings(spark, data_dir))


# Geocoding and enrichment -----------------------------------------------------

def best_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.best_geocodes(read_geocodes(spark, data_dir))


def geocode_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.geocode_listings(current_listings(spark, data_dir), read_geocodes(spark, data_dir))


def unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.unresolved_locations(current_listings(spark, data_dir), read_geocodes(spark, data_dir))


def match_unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses the cache misses, each with the longest cached query that its words contain."""
    geocodes = read_geocodes(spark, data_dir)
    unresolved = geocoding.unresolved_locations(current_listings(spark, data_dir), geocodes)
    return address_matching.match_locations(unresolved, geocoding.best_geocodes(geocodes))


def enrich_listings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return tables.write_table(spark, out or scratch_path(spark, "enriched"), "enriched", enriched(spark, data_dir))


def export_dashboard_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the prepared listings to the one CSV file ``out``; returns its records, with their ``row_id``."""
    rows = stage(spark, dashboard_csv.dashboard_rows(enriched_with_raw(spark, data_dir)), "dashboard_rows")
    dashboard_csv.write_dashboard_csv(spark, rows, out or scratch_path(spark, "dashboard_csv") + "/listings.csv")
    return rows


def parse_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.parse_start_times(read_listings(spark, data_dir))


def clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.clean_locations(read_listings(spark, data_dir))


def attendance_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.attendance_modes(read_listings(spark, data_dir))


def classify_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.classify_topics(read_listings(spark, data_dir))


def filter_category(spark: SparkSession, data_dir: str, category: str = "All") -> DataFrame:
    return filters.filter_category(enriched(spark, data_dir), category).select("event_key", "row_id", "category")


def segment_listings(spark: SparkSession, data_dir: str, topic: str | None = None, mode: str | None = None) -> DataFrame:
    return filters.segment_listings(enriched(spark, data_dir), topic, mode).select("event_key", "row_id", "topic", "mode")


# Performance and category views ----------------------------------------------

def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.overview_kpis(enriched(spark, data_dir))


def avg_attendance_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.avg_attendance_by_category(enriched(spark, data_dir))


def event_count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.event_count_by_category(enriched(spark, data_dir))


def attendees_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.attendees_by_category(enriched(spark, data_dir))


def topic_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.topic_counts_by_category(enriched(spark, data_dir))


def mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.mode_share(enriched(spark, data_dir))


def category_mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_mode_share(enriched(spark, data_dir))


def monthly_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.monthly_category_trends(enriched(spark, data_dir))


# Trends view -----------------------------------------------------------------

def events_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.events_per_date(enriched(spark, data_dir))


def attendees_by_weekday_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.attendees_by_weekday_category(enriched(spark, data_dir))


def events_by_weekday_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.events_by_weekday_category(enriched(spark, data_dir))


def weekday_category_dense(spark: SparkSession, data_dir: str, category: str = "All") -> DataFrame:
    return trends.weekday_category_dense(enriched(spark, data_dir), category)


def best_days(spark: SparkSession, data_dir: str, category: str = "All") -> DataFrame:
    return trends.best_days(enriched(spark, data_dir), category)


def worst_days(spark: SparkSession, data_dir: str, category: str = "All") -> DataFrame:
    return trends.worst_days(enriched(spark, data_dir), category)


# Popularity view -------------------------------------------------------------

def most_attended(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return popularity.most_attended(enriched(spark, data_dir), n)


def least_attended(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return popularity.least_attended(enriched(spark, data_dir), n)


# Host view -------------------------------------------------------------------

def top_hosts_by_events(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return hosts.top_hosts_by_events(enriched(spark, data_dir), n)


def top_hosts_by_attendance(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return hosts.top_hosts_by_attendance(enriched(spark, data_dir), n)


def host_event_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return hosts.host_event_lists(enriched(spark, data_dir))


def top_hosts_with_events(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return hosts.top_hosts_with_events(enriched(spark, data_dir), n)


def top_host_events(spark: SparkSession, data_dir: str, n: int = 10, rank_by: str = "events") -> DataFrame:
    return hosts.top_host_events(enriched(spark, data_dir), n, rank_by).select("event_key", "row_id", "host", "topic")


def top_host_topic_share(spark: SparkSession, data_dir: str, n: int = 10, rank_by: str = "events") -> DataFrame:
    return hosts.top_host_topic_share(enriched(spark, data_dir), n, rank_by)


def host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return hosts.host_activity(enriched(spark, data_dir))


def host_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.host_retention(enriched(spark, data_dir))


# Location view ---------------------------------------------------------------

def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.map_markers(enriched(spark, data_dir))


def competing_events(spark: SparkSession, data_dir: str, radius_km: float = 2.0) -> DataFrame:
    """For each placed event, the other hosts' events that compete with it."""
    return competition.competing_events(enriched(spark, data_dir), radius_km)


def map_tiles(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return tables.write_table(spark, out or scratch_path(spark, "tiles"), "map_tiles", tiles.map_tiles(enriched(spark, data_dir)))


def map_center(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.map_center(enriched(spark, data_dir))


def coordinate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.coordinate_labels(enriched(spark, data_dir))


def coordinate_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.coordinate_aliases(enriched(spark, data_dir))


def top_coordinates_by_attendance(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return locations.top_coordinates_by_attendance(enriched(spark, data_dir), n)


def top_coordinates_by_events(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return locations.top_coordinates_by_events(enriched(spark, data_dir), n)


def top_location_names(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return locations.top_location_names(enriched(spark, data_dir), n)


def top_location_events(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return locations.top_location_events(enriched(spark, data_dir), n).select("event_key", "row_id", "location", "attendees")


def location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.location_stats(enriched(spark, data_dir))


def top_locations_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return locations.top_locations_report(enriched(spark, data_dir), n)


def location_metrics_long(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return locations.location_metrics_long(enriched(spark, data_dir), n)


def venue_reports_by_coordinate(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.venue_reports_by_coordinate(enriched(spark, data_dir))


# Title terms -----------------------------------------------------------------

def tokenize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.tokenize_titles(enriched(spark, data_dir), stopwords(spark, data_dir))


def term_frequencies(spark: SparkSession, data_dir: str, max_words: int = terms.MAX_WORDS) -> DataFrame:
    tokens = terms.token_rows(enriched(spark, data_dir), stopwords(spark, data_dir))
    return terms.term_frequencies(tokens, max_words)


def title_collocations(spark: SparkSession, data_dir: str, threshold: float = terms.COLLOCATION_THRESHOLD) -> DataFrame:
    tokens = terms.token_rows(enriched(spark, data_dir), stopwords(spark, data_dir))
    return terms.collocations(tokens, threshold)


def title_terms_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordclouds.title_terms_all(enriched(spark, data_dir), stopwords(spark, data_dir))


def title_terms_other_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordclouds.title_terms_other_topic(enriched(spark, data_dir), stopwords(spark, data_dir))


def title_terms_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordclouds.title_terms_by_mode(enriched(spark, data_dir), stopwords(spark, data_dir))


def title_terms_top_events(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return wordclouds.title_terms_top_events(enriched(spark, data_dir), stopwords(spark, data_dir), n)


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = terms.token_rows(enriched(spark, data_dir), stopwords(spark, data_dir))
    return terms.approx_top_terms(tokens)


def title_themes(spark: SparkSession, data_dir: str, k: int = themes.THEMES, seed: int = 1, out: str | None = None) -> DataFrame:
    """A theme for each event that no topic keyword fits; writes the model and each theme's strongest words."""
    titles = stage(spark, enriched(spark, data_dir).where("topic = 'Other' and event_name is not null").select("event_key", "event_name"), "other_titles")
    model = themes.learn_themes(titles, stopwords(spark, data_dir), k, seed)
    if model is None:
        return titles.select("event_key", F.lit(None).cast("int").alias("theme"))
    out = out or scratch_path(spark, "title_themes")
    model.save(spark, f"{out}/model")
    themes.strongest_words(titles, model).write.parquet(f"{out}/words")
    return model.assign(titles)


def host_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.host_name_variants(enriched(spark, data_dir))


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.category_variants(enriched(spark, data_dir))


# Approximate statistics ------------------------------------------------------

def approx_distinct_hosts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_hosts_by_category(enriched(spark, data_dir))


def approx_attendance_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_attendance_quantiles_by_category(enriched(spark, data_dir))


def approx_location_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_location_medians(enriched(spark, data_dir))


# Dashboard views ---------------------------------------------------------------

def performance_overview(spark: SparkSession, data_dir: str, category: str = "All") -> DataFrame:
    return views.view_rows(spark, data_dir, "performance_overview", category)


def category_analysis(spark: SparkSession, data_dir: str, category: str = "All") -> DataFrame:
    return views.view_rows(spark, data_dir, "category_analysis", category)


def popularity_report(spark: SparkSession, data_dir: str, category: str = "All") -> DataFrame:
    return views.view_rows(spark, data_dir, "popularity_report", category)


def trends_report(spark: SparkSession, data_dir: str, category: str = "All") -> DataFrame:
    return views.view_rows(spark, data_dir, "trends_report", category)


def host_analysis(spark: SparkSession, data_dir: str, category: str = "All") -> DataFrame:
    return views.view_rows(spark, data_dir, "host_analysis", category)


def location_insights(spark: SparkSession, data_dir: str, category: str = "All") -> DataFrame:
    return views.view_rows(spark, data_dir, "location_insights", category)


def title_distribution(spark: SparkSession, data_dir: str, category: str = "All") -> DataFrame:
    return views.view_rows(spark, data_dir, "title_distribution", category)


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every report of every view for each category choice, written under ``out_dir``.

    Without ``out_dir`` the tables go to a fresh folder under the session's
    checkpoint folder.
    """
    target = out_dir or scratch_path(spark, "dashboard")
    return views.refresh_dashboard(spark, enriched(spark, data_dir, whole_rows=True), stopwords(spark, data_dir), target)


def dashboard_page(spark: SparkSession, data_dir: str, view: str = "host_analysis", category: str = "All",
                   hosts_by_events: int = 10, hosts_by_attendance: int = 10) -> DataFrame:
    """One view for a chosen category, as (report, row) JSON rows; the two host lists hold 5 to 20 hosts."""
    return views.page(spark, data_dir, view, category, hosts_by_events, hosts_by_attendance)
