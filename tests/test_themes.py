"""Learned title themes: how much they tell about the words, repeatability and the saved model."""

from __future__ import annotations

import math
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from eventlens.operators.themes import ThemeModel, learn_themes, title_words
from eventlens.plans import jobs
from eventlens.plans.prepare import enriched, stopwords


def information(rows) -> float:
    """Mean over all word occurrences of ln(share in the title's theme / share in all titles)."""
    in_theme, themes, words = Counter((r.theme, w) for r in rows for w in r.words), Counter(), Counter()
    for (theme, word), n in in_theme.items():
        themes[theme] += n
        words[word] += n
    total = words.total()
    return sum(n * math.log(n / themes[t] / (words[w] / total)) for (t, w), n in in_theme.items()) / total


def test_themes_of_titles_without_a_topic(spark, sf001):
    out = tempfile.mkdtemp(prefix="themes-", dir="/tmp")
    found = jobs.title_themes(spark, sf001, out=f"{out}/a")
    titles = enriched(spark, sf001).where("topic = 'Other' and event_name is not null").select("event_key", "event_name")
    stop = [r.word for r in stopwords(spark, sf001).collect()]
    rows = titles.join(found, "event_key").select("event_key", "theme", title_words(F.col("event_name"), stop).alias("words")).collect()
    assert len(rows) == titles.count() and {r.theme for r in rows if r.words} <= set(range(10))
    assert all((r.theme is None) == (not r.words) for r in rows)
    assert len({(r.theme, *r.words) for r in rows}) == len({tuple(r.words) for r in rows})
    assert information(rows) >= 0.75
    themes = {r.event_key: r.theme for r in rows}
    assert {r.event_key: r.theme for r in jobs.title_themes(spark, sf001, out=f"{out}/b").collect()} == themes

    saved = ThemeModel.load(spark, f"{out}/a/model")
    assert {r.event_key: r.theme for r in saved.assign(titles).collect()} == themes
    strongest = spark.read.parquet(f"{out}/a/words").groupBy("theme").count().collect()
    assert {r.theme for r in strongest} == set(themes.values()) - {None} and max(r["count"] for r in strongest) == 10


def test_titles_without_words(spark):
    rows = spark.createDataFrame([("a", "12 34"), ("b", "The"), ("c", None)], "event_key string, event_name string")
    stop = spark.createDataFrame([("the",)], "word string")
    assert learn_themes(rows, stop) is None
    model = learn_themes(rows.union(spark.createDataFrame([("d", "Knit the scarf")], rows.schema)), stop, k=3)
    assert {r.event_key: r.theme for r in model.assign(rows).collect()} == {"a": None, "b": None}
