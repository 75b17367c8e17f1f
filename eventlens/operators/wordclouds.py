"""The word-cloud term tables of the dashboard, one per title selection.

Titles can be split and counted once for many tables: functions with a ``pieces``
parameter then read these counts, and neither the rows nor the stopwords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.operators.filters import segment_listings
from eventlens.operators.popularity import most_attended
from eventlens.operators.terms import strip_titles, title_terms, token_pieces, token_rows
from eventlens.functions.text import OTHER_TOPIC


def stripped_pieces(df: DataFrame, stopwords: DataFrame, by=()) -> DataFrame:
    """Counted words of all stripped titles per mode, for ``title_terms_all`` and ``title_terms_by_mode``."""
    by = [*by, "mode"]
    return token_pieces(token_rows(strip_titles(df), stopwords, keys=(), by=by), by)


def other_topic_pieces(df: DataFrame, stopwords: DataFrame, by=()) -> DataFrame:
    """Counted words of the titles whose topic is Other, for ``title_terms_other_topic``."""
    return token_pieces(token_rows(segment_listings(df, topic=OTHER_TOPIC), stopwords, keys=(), by=by), by)


def title_terms_all(df: DataFrame, stopwords: DataFrame, pieces: DataFrame | None = None) -> DataFrame:
    """Terms of all titles after stripping punctuation (backslash kept)."""
    return title_terms(token_rows(strip_titles(df), stopwords) if pieces is None else pieces)


def title_terms_other_topic(df: DataFrame, stopwords: DataFrame, pieces: DataFrame | None = None) -> DataFrame:
    """Terms of titles whose topic is Other, titles as given."""
    return title_terms(token_rows(segment_listings(df, topic=OTHER_TOPIC), stopwords) if pieces is None else pieces)


def title_terms_by_mode(df: DataFrame, stopwords: DataFrame, pieces: DataFrame | None = None) -> DataFrame:
    """Terms of stripped titles, separately per mode (contains rule)."""
    return title_terms(token_rows(strip_titles(df), stopwords, by=["mode"]) if pieces is None else pieces, by=["mode"])


def title_terms_top_events(df: DataFrame, stopwords: DataFrame, n: int = 10, top: DataFrame | None = None) -> DataFrame:
    """Terms of the stripped titles of each mode's ``n`` most attended rows (exact-case rule), which may be given as ``top``."""
    top = strip_titles(most_attended(df, n) if top is None else top)
    return title_terms(token_rows(top, stopwords, by=["mode"]), by=["mode"])
