"""Places for addresses that the geocoder cache knows under a slightly different text.

An address often carries more than the cached query: a trailing direction, other
punctuation or other case. Here a query matches if its words stand in the address in the
same order without another word in between. The longest match gives the coordinates.

Queries are indexed by their whole word sequence. A small table says for each first word
how long the queries are that begin with it, so an address looks up only those runs of
its words that could be a query, and no two texts are compared that don't agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import ONLINE
from eventlens.schema import require_columns


def address_words(text: Column) -> Column:
    """The runs of Unicode letters and numbers of a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower)


def _query_index(best: DataFrame) -> DataFrame:
    """``words, n_words, first_word, found``: one entry per word sequence, of the smallest query that has it."""
    entries = best.select(F.struct("query", "latitude", "longitude").alias("entry"), address_words(F.col("query")).alias("own"))
    sequences = entries.where(F.size("own") > 0).groupBy(F.array_join("own", " ").alias("words"), F.size("own").alias("n_words"))
    return sequences.agg(F.min("entry").alias("found")).withColumn("first_word", F.substring_index("words", " ", 1))


def match_locations(unresolved: DataFrame, best: DataFrame) -> DataFrame:
    """Each unresolved location with the cached query that matches most of its words.

    ``unresolved`` has ``location, event_count``, one row per location, and ``best`` one
    coordinate pair per query. Ties go to the smaller query. Locations without a match
    keep nulls.
    """
    require_columns(unresolved, ["location", "event_count"], "match_locations")
    require_columns(best, ["query", "latitude", "longitude"], "match_locations")
    index = _query_index(best)
    lengths = index.groupBy("first_word").agg(F.collect_set("n_words").alias("lengths"))
    places = unresolved.select("location", address_words(F.col("location")).alias("own")).select(
        "location", "own", F.posexplode("own").alias("at", "first_word"))
    runs = places.join(lengths, "first_word").select("location", "own", "at", F.explode("lengths").alias("n_words"))
    runs = runs.where(F.col("at") + F.col("n_words") <= F.size("own")).select(
        "location", F.array_join(F.slice("own", F.col("at") + 1, F.col("n_words")), " ").alias("words"))
    longest = F.min(F.struct((-F.col("n_words")).alias("rank"), "found"))["found"]
    matches = runs.join(index, "words").groupBy("location").agg(longest.alias("found"))
    return unresolved.join(matches, "location", "left").select("location", "event_count", "found.query", "found.latitude", "found.longitude")


def place_matched(enriched: DataFrame, matches: DataFrame) -> DataFrame:
    """The enriched rows, with the coordinates of a matching query where their own location has none."""
    require_columns(enriched, ["row_id", "location", "latitude", "longitude"], "place_matched")
    open_rows = F.col("latitude").isNull() & F.col("location").isNotNull() & (F.col("location") != ONLINE)
    # Rows that need nothing get a key of their own, so they don't gather in one task.
    key = F.when(open_rows, F.col("location")).otherwise(F.concat(F.lit("\u0000"), F.col("row_id").cast("string")))
    known = matches.where("query is not null").select(F.col("location").alias("_key"), F.struct("latitude", "longitude").alias("_match"))
    joined = enriched.withColumn("_key", key).join(known, "_key", "left")
    return joined.select(*[F.coalesce(c, f"_match.{c}").alias(c) if c in ("latitude", "longitude") else F.col(c) for c in enriched.columns])
