"""Themes of event titles, learned from their words.

A theme is a distribution over words, and every title belongs to the theme under which
its words are most probable. Starting from a grouping by hash, themes and grouping are
improved in turn until no title moves: each round fits a naive Bayes classifier to the
grouping and lets it group the titles anew. A round sends only word sums, and since titles
count as whole numbers, the same titles and seed give the same themes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.functions.text import title_tokens
from eventlens.schema import require_columns
from eventlens.session import materialize

THEMES, MOST_ROUNDS = 10, 40
#: Words are hashed into so many features, which bounds the model whatever the vocabulary.
FEATURES = 1 << 16
SMOOTHING = 0.1
STRONGEST = 10


def title_words(title: Column, stopwords: list[str]) -> Column:
    """The lower-cased words of a title in alphabetical order, without stopwords."""
    return F.array_sort(F.filter(F.transform(title_tokens(title), F.lower), lambda w: ~w.isin(stopwords)))


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="features").transform(df)


@dataclass
class ThemeModel:
    """Learned themes with the stopwords they were learned without."""

    classifier: NaiveBayesModel
    stopwords: list[str]

    def theme_of_words(self, df: DataFrame) -> DataFrame:
        """Add ``theme`` to rows with ``words``; null where there are none."""
        found = self.classifier.transform(_with_features(df))
        return found.select(*df.columns, F.when(F.size("words") > 0, F.col("prediction").cast("int")).alias("theme"))

    def assign(self, titles: DataFrame) -> DataFrame:
        """``event_key, theme`` of each row with a title, also of titles not learned from."""
        require_columns(titles, ["event_key", "event_name"], "title themes")
        rows = titles.where(F.col("event_name").isNotNull()).select("event_key", title_words(F.col("event_name"), self.stopwords).alias("words"))
        return self.theme_of_words(rows).select("event_key", "theme")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        self.classifier.save(f"{path}/classifier")
        spark.createDataFrame([(w,) for w in self.stopwords], "word string").coalesce(1).write.parquet(f"{path}/stopwords")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ThemeModel:
        return cls(NaiveBayesModel.load(f"{path}/classifier"), [r.word for r in spark.read.parquet(f"{path}/stopwords").collect()])


def learn_themes(titles: DataFrame, stopwords: DataFrame, k: int = THEMES, seed: int = 1) -> ThemeModel | None:
    """Learn at most ``k`` themes from all titles; None if no title has a word.

    ``stopwords`` is the fixed list of function words. Titles with the same words are
    counted once, with their number as weight.
    """
    stop = [r.word for r in stopwords.select("word").collect()]
    words = titles.select(title_words(F.col("event_name"), stop).alias("words")).where(F.size("words") > 0)
    bags = materialize(words.groupBy("words").agg(F.count("*").alias("n")), "title_words")
    if bags.isEmpty():
        return None
    bags = _with_features(bags)
    learner = NaiveBayes(labelCol="theme", weightCol="n", smoothing=SMOOTHING)
    model = learner.fit(bags.withColumn("theme", F.pmod(F.xxhash64("words", F.lit(seed)), F.lit(k)).cast("double")))
    for _ in range(MOST_ROUNDS):
        grouped = model.transform(bags).select("words", "n", "features", F.col("prediction").alias("theme"))
        better = learner.fit(grouped)
        moved = better.transform(grouped).where("prediction <> theme")
        model = better
        if moved.isEmpty():
            break
    return ThemeModel(model, stop)


def strongest_words(titles: DataFrame, model: ThemeModel, n: int = STRONGEST) -> DataFrame:
    """The words that mark each theme most: ``theme, rank, word, occurrences``.

    A word's strength is its number of occurrences in the theme times the logarithm of how
    much more frequent it is there than in all titles.
    """
    rows = titles.where(F.col("event_name").isNotNull()).select(title_words(F.col("event_name"), model.stopwords).alias("words"))
    counts = model.theme_of_words(rows).select("theme", F.explode("words").alias("word")).groupBy("theme", "word").agg(F.count("*").alias("occurrences"))
    counts = materialize(counts, "theme_words")
    of_theme = counts.groupBy("theme").agg(F.sum("occurrences").alias("in_theme"))
    of_word = counts.groupBy("word").agg(F.sum("occurrences").alias("of_word"))
    total = of_theme.agg(F.sum("in_theme")).first()[0] or 1
    lift = F.col("occurrences") / F.col("in_theme") / (F.col("of_word") / total)
    ranked = counts.join(of_theme, "theme").join(of_word, "word").withColumn("strength", F.col("occurrences") * F.log(lift))
    place = F.row_number().over(Window.partitionBy("theme").orderBy(F.desc("strength"), "word"))
    return ranked.withColumn("rank", place).where(F.col("rank") <= n).select("theme", "rank", "word", "occurrences")
