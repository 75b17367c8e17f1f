"""Title term tables for word clouds (category, popularity and title views).

Titles are split into word tokens; each token row also carries the next
token of its title, so adjacent pairs need no self-join.  Stopwords are a
small fixed table joined by broadcast.  Counting is a chain of aggregations
over the vocabulary, never a collection of all titles.

Collocations use Dunning's log-likelihood ratio: with pair count ``c12``,
word counts ``c1`` and ``c2`` and ``N`` words,
``L(k, n, p) = k ln(max(p, 1e-10)) + (n - k) ln(max(1 - p, 1e-10))`` and
``score = -2 [L(c12, c1, c2/N) + L(c2 - c12, N - c1, c2/N)
- L(c12, c1, c12/c1) - L(c2 - c12, N - c1, (c2 - c12)/(N - c1))]``,
0 when ``N <= c1`` or ``N <= c2``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.functions.text import strip_title_punct, title_tokens
from eventlens.schema import require_columns
from eventlens.session import materialize

MAX_WORDS = 200
COLLOCATION_THRESHOLD = 30.0
FLOOR = 1e-10


def token_rows(df: DataFrame, stopwords: DataFrame, title_col: str = "event_name",
               keys=("event_key",), by=()) -> DataFrame:
    """One row per title token: keys, by, pos, token, is_stop, next_token, next_is_stop."""
    require_columns(df, [title_col, *keys, *by], "token_rows")
    toks = F.col("_tokens")
    nexts = F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(1)))
    exploded = (
        df.where(F.col(title_col).isNotNull())
        .select(*keys, *by, title_tokens(F.col(title_col)).alias("_tokens"))  # a step of its own, so that each title is split once
        .select(*keys, *by, F.posexplode(F.arrays_zip(toks.alias("t"), nexts.alias("n"))).alias("pos", "z"))
        .select(*keys, *by, "pos", F.col("z.t").alias("token"), F.col("z.n").alias("next_token"))
    )
    # Stopwords are a small fixed list of distinct words.
    stop = stopwords.select(F.col("word").alias("_sw"))
    stop2 = stopwords.select(F.col("word").alias("_sw2"))
    return (
        exploded
        .join(stop, F.lower(F.col("token")) == F.col("_sw"), "left")
        .join(stop2, F.lower(F.col("next_token")) == F.col("_sw2"), "left")
        .select(*keys, *by, "pos", "token", F.col("_sw").isNotNull().alias("is_stop"),
                "next_token", F.col("_sw2").isNotNull().alias("next_is_stop"))
    )


def tokenize_titles(df: DataFrame, stopwords: DataFrame, title_col: str = "event_name", keys=("event_key",)) -> DataFrame:
    """Word tokens of each title with their position and a stopword flag."""
    return token_rows(df, stopwords, title_col, keys).select(*keys, "pos", "token", "is_stop")


def token_pieces(tokens: DataFrame, by=()) -> DataFrame:
    """Token counts with the following word: by, token, is_stop, next_word, n.

    ``next_word`` is the lower-cased next token when both are non-stopwords
    (a candidate pair), else null.  This one map-side combined aggregation
    is the only step that reads token rows; every term table is computed
    from its output, which is vocabulary-sized.  Pieces that were counted before,
    by more columns, are summed; so all functions here that take tokens take them too.
    """
    if "next_word" in tokens.columns:
        return tokens.groupBy(*by, "token", "is_stop", "next_word").agg(F.sum("n").alias("n"))
    pair = ~F.col("is_stop") & F.col("next_token").isNotNull() & ~F.col("next_is_stop")
    return tokens.groupBy(*by, "token", "is_stop", F.when(pair, F.lower("next_token")).alias("next_word")).agg(
        F.count("*").alias("n")
    )


def staged_pieces(tokens: DataFrame, by) -> DataFrame:
    """``token_pieces`` written once, since every term table reads it several times.

    This runs a Spark job when called.
    """
    return materialize(token_pieces(tokens, by), "token_pieces")


def _word_groups(pieces: DataFrame, by) -> DataFrame:
    """Case-folded word groups with plural merge: by, key, target, n, term."""
    spellings = (
        pieces.where(~F.col("is_stop")).groupBy(*by, "token").agg(F.sum("n").alias("_c"))
        .withColumn("key", F.lower("token"))
    )
    groups = spellings.groupBy(*by, "key").agg(
        F.sum("_c").alias("n"),
        F.min(F.struct((-F.col("_c")).alias("c"), F.col("token").alias("t")))["t"].alias("term"),
    )
    plural = F.col("key").endswith("s") & ~F.col("key").endswith("ss")
    candidates = groups.where(plural).select(*by, "key", F.expr("substring(key, 1, length(key) - 1)").alias("target"))
    singulars = groups.select(*by, F.col("key").alias("target"))
    merged = candidates.join(singulars, [*by, "target"], "left_semi")
    return groups.join(merged, [*by, "key"], "left").withColumn("target", F.coalesce("target", "key"))


def _grouped(tokens: DataFrame, by):
    """Give ungrouped input one constant group so every step joins on a key."""
    by = list(by)
    if by:
        return tokens, by, by
    return tokens.withColumn("_all", F.lit(0)), ["_all"], []


def _target_counts(groups: DataFrame, by) -> DataFrame:
    totals = groups.groupBy(*by, "target").agg(F.sum("n").alias("frequency"))
    names = groups.select(*by, F.col("key").alias("target"), "term")
    return totals.join(names, [*by, "target"])


def term_counts(tokens: DataFrame, by=()) -> DataFrame:
    """Word frequencies with plurals merged: by, term, frequency (before any top-n cut)."""
    tokens, keys, out = _grouped(tokens, by)
    groups = _word_groups(staged_pieces(tokens, keys), keys)
    return _target_counts(groups, keys).select(*out, "term", "frequency")


def _top_terms(counts: DataFrame, max_words: int, by) -> DataFrame:
    """The ``max_words`` largest frequencies per group, ties to the smaller term, with weights.

    Grouped input is cut with ``row_number() <= max_words``, planned as a
    partial top-n per partition; ungrouped input with a global ordered limit.
    """
    order = [F.desc("frequency"), F.col("term")]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        top = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_words).drop("_r")
    else:
        top = counts.orderBy(*order).limit(max_words)
    peak = Window.partitionBy(*by) if by else Window.partitionBy()
    return top.withColumn("weight", F.col("frequency") / F.max("frequency").over(peak)).select(
        *by, "term", "frequency", "weight"
    )


def term_frequencies(tokens: DataFrame, max_words: int = MAX_WORDS, by=()) -> DataFrame:
    """The ``max_words`` commonest words (plurals merged) with weight ``frequency / max``."""
    return _top_terms(term_counts(tokens, by), max_words, list(by))


def _llr(k: Column, n: Column, p: Column) -> Column:
    return k * F.log(F.greatest(p, F.lit(FLOOR))) + (n - k) * F.log(F.greatest(1 - p, F.lit(FLOOR)))


def _collocations(pieces: DataFrame, groups: DataFrame, threshold: float, by) -> DataFrame:
    word_counts = groups.select(*by, F.col("key").alias("w"), F.col("n").alias("c"))
    totals = groups.groupBy(*by).agg(F.sum("n").alias("N"))
    pairs = (
        pieces.where(F.col("next_word").isNotNull())
        .groupBy(*by, F.lower("token").alias("w1"), F.col("next_word").alias("w2")).agg(F.sum("n").alias("c12"))
    )
    c1 = word_counts.select(*by, F.col("w").alias("w1"), F.col("c").alias("c1"))
    c2 = word_counts.select(*by, F.col("w").alias("w2"), F.col("c").alias("c2"))
    joined = pairs.join(c1, [*by, "w1"]).join(c2, [*by, "w2"]).join(F.broadcast(totals), by)  # one row a group
    k, a, b, n = (F.col(x).cast("double") for x in ("c12", "c1", "c2", "N"))
    raw = -2 * (_llr(k, a, b / n) + _llr(b - k, n - a, b / n) - _llr(k, a, k / a) - _llr(b - k, n - a, (b - k) / (n - a)))
    score = F.when((n <= a) | (n <= b), F.lit(0.0)).otherwise(raw)
    return (
        joined.select(*by, "w1", "w2", "c12", score.alias("score"))
        .where(F.col("score") > threshold)
        .select(*by, F.concat_ws(" ", "w1", "w2").alias("term"), F.col("c12").alias("frequency"), "score", "w1", "w2")
    )


def collocations(tokens: DataFrame, threshold: float = COLLOCATION_THRESHOLD, by=()) -> DataFrame:
    """Adjacent non-stopword pairs whose log-likelihood ratio exceeds ``threshold``.

    Returns by, term (``"w1 w2"`` lower-cased), frequency (the pair count) and score.
    """
    tokens, keys, out = _grouped(tokens, by)
    pieces = staged_pieces(tokens, keys)
    return _collocations(pieces, _word_groups(pieces, keys), threshold, keys).select(*out, "term", "frequency", "score")


def title_terms(tokens: DataFrame, max_words: int = MAX_WORDS, threshold: float = COLLOCATION_THRESHOLD, by=()) -> DataFrame:
    """Word-cloud terms: collocations as phrases, their counts taken from both words.

    Each collocation's count is subtracted from the (plural-merged) group of
    each of its words; groups left at 0 or less are dropped.
    """
    tokens, keys, out = _grouped(tokens, by)
    pieces = staged_pieces(tokens, keys)
    groups = _word_groups(pieces, keys)
    pairs = _collocations(pieces, groups, threshold, keys)
    spent = (
        pairs.select(*keys, F.explode(F.array("w1", "w2")).alias("key"), "frequency")
        .join(groups.select(*keys, "key", "target"), [*keys, "key"])
        .groupBy(*keys, "target").agg(F.sum("frequency").alias("_spent"))
    )
    remaining = (
        _target_counts(groups, keys).join(spent, [*keys, "target"], "left")
        .select(*keys, "term", (F.col("frequency") - F.coalesce("_spent", F.lit(0))).alias("frequency"))
        .where(F.col("frequency") > 0)
    )
    phrases = pairs.select(*keys, "term", "frequency")
    return _top_terms(remaining.unionByName(phrases).select(*out, "term", "frequency"), max_words, out)


def strip_titles(df: DataFrame, title_col: str = "event_name") -> DataFrame:
    """Titles with ASCII punctuation except the backslash deleted."""
    return df.withColumn(title_col, strip_title_punct(F.col(title_col)))


def approx_top_terms(tokens: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Most frequent lower-cased non-stopword title words (no plural merge).

    Counted exactly with a map-side combined aggregation over the
    vocabulary, which spills rather than growing without bound; an exact
    answer is within every error allowance.
    """
    counts = token_pieces(tokens).where(~F.col("is_stop")).groupBy(F.lower("token").alias("word")).agg(
        F.sum("n").alias("frequency"))
    return counts.orderBy(F.desc("frequency"), "word").limit(max_words)
