"""View and dashboard jobs, whose output is a bundle of reports, against the single jobs."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from eventlens.operators import locations, popularity, wordclouds
from eventlens.operators.filters import filter_category
from eventlens.operators.terms import token_rows
from eventlens.plans import jobs, views
from eventlens.plans.prepare import enriched, stopwords


def test_view_rows_hold_each_report(spark, sf0001):
    rows = jobs.performance_overview(spark, sf0001).collect()
    by_report = {}
    for r in rows:
        by_report.setdefault(r.report, []).append(json.loads(r.row))
    assert set(by_report) == {"overview_kpis", "avg_attendance_by_category", "mode_share"}
    kpis = jobs.overview_kpis(spark, sf0001).first()
    assert by_report["overview_kpis"] == [{"total_events": kpis.total_events, "total_attendees": kpis.total_attendees}]
    assert len(by_report["mode_share"]) == jobs.mode_share(spark, sf0001).count()


def test_a_view_of_one_category_reads_rows_prepared_once(spark, sf0001):
    view = jobs.category_analysis(spark, sf0001, "Business")
    assert not [x for x in view.inputFiles() if "listings.parquet" in x]
    counts = [json.loads(r.row) for r in view.where("report = 'event_count_by_category'").collect()]
    assert [x["category"] for x in counts] == ["Business"]


def test_dashboard_refresh_writes_every_report_per_choice(spark, sf0001):
    out = tempfile.mkdtemp(prefix="dashboard-", dir="/tmp")
    summary = {(r.category_choice, r.view, r.report): r.row_count
               for r in jobs.dashboard_refresh(spark, sf0001, out).collect()}
    per_view = sum(len(build(enriched(spark, sf0001), stopwords(spark, sf0001))) for build in views.VIEWS.values())
    assert len(summary) == 4 * per_view
    rows = enriched(spark, sf0001)
    assert summary[("All", "trends_report", "best_days")] == jobs.best_days(spark, sf0001).count()
    business = filter_category(rows, "Business")
    assert summary[("Business", "location_insights", "map_markers")] == business.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).count()
    assert summary[("Other", "host_analysis", "top_hosts_by_events")] <= 10
    stored = spark.read.parquet(f"{out}/Business/category_analysis/event_count_by_category").collect()
    assert [r.category for r in stored] == ["Business"]


def made_up_rows(spark):
    """Enriched rows made up for the test: few titles, places and hosts, with nulls among them."""
    titles = ["Python Nights: Data & Tea", "Book swap at the pier", "The book swaps", None, "Pier walk (free)", "Jazz concert 2024"]
    places = [("1 Elm St", 43.5, -79.5), ("Elm St 1", 43.5, -79.5), ("Online", None, None), (None, 44.0, -79.0), ("Pier 4", None, None)]
    made = []
    for i in range(240):
        place, latitude, longitude = places[i % 5]
        category = ["Business", "Other", None, "business"][i // 3 % 4]
        made.append((f"e{i}", i, titles[i % 6], category, place, latitude, longitude, f"host {i % 7}", None if i % 11 == 0 else i % 13,
                     "Online" if place == "Online" else "In-Person", ["Technology", "Other", "Other", "Other", "Other", "Music & Entertainment"][i % 6],
                     dt.date(2024, 5, 1 + i % 9), "Monday" if i % 2 else "Friday"))
    return spark.createDataFrame(made, "event_key string, row_id long, event_name string, category string, location string, latitude double, longitude double, "
                                       "host string, attendees long, mode string, topic string, event_date date, weekday string")


def test_refreshed_reports_equal_those_made_from_the_rows_of_each_choice(spark):
    out = tempfile.mkdtemp(prefix="dashboard-", dir="/tmp")
    rows, words = made_up_rows(spark), spark.createDataFrame([("the",), ("at",)], "word string")
    views.refresh_dashboard(spark, rows, words, out, ["All", "Business"])
    for choice in ("All", "Business"):
        chosen = filter_category(rows, choice)
        single = {
            "category_analysis/title_terms_other_topic": wordclouds.title_terms_other_topic(chosen, words),
            "title_distribution/title_terms_all": wordclouds.title_terms_all(chosen, words),
            "title_distribution/title_terms_other_topic": wordclouds.title_terms_other_topic(chosen, words),
            "title_distribution/title_terms_by_mode": wordclouds.title_terms_by_mode(chosen, words),
            "popularity_report/most_attended": popularity.most_attended(chosen),
            "popularity_report/title_terms_top_events": wordclouds.title_terms_top_events(chosen, words),
            "location_insights/top_coordinates_by_attendance": locations.top_coordinates_by_attendance(chosen),
            "location_insights/top_coordinates_by_events": locations.top_coordinates_by_events(chosen),
            "location_insights/top_locations_report": locations.top_locations_report(chosen),
        }
        for report, table in single.items():
            stored = spark.read.parquet(f"{out}/{choice}/{report}")
            assert stored.dtypes == table.dtypes, report
            assert sorted(map(repr, stored.collect())) == sorted(map(repr, table.collect())), (choice, report)


def test_a_title_is_split_into_words_once(spark):
    tokens = token_rows(made_up_rows(spark), spark.createDataFrame([("the",)], "word string"))
    plan = tokens._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
