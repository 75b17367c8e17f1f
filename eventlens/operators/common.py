"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def sum0(c) -> Column:
    """Sum of the non-null values; 0 when there are none (as a report shows it)."""
    return F.coalesce(F.sum(c), F.lit(0))


def share_of_total(df: DataFrame, count_col: str = "event_count", by=(), out: str = "percentage") -> DataFrame:
    """Add ``count / total * 100`` where total sums ``count_col`` within ``by``.

    Meant for small, already aggregated inputs: the window covers one group's
    aggregated rows, never raw rows.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return df.withColumn(out, F.col(count_col) / F.sum(count_col).over(w) * 100)


def top_n(df: DataFrame, n: int, order, by=(), rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows per ``by`` group in ``order``.

    With groups this is ``row_number() <= n``, which Spark plans as a partial
    per-partition limit before the shuffle, so a huge group never travels
    whole.  Without groups it is a global ordered limit.
    """
    if not by and rank_col is None:
        return df.orderBy(*order).limit(n)
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    rank = rank_col or "_rank"
    out = df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
    return out if rank_col else out.drop(rank)


def ordered_list(df: DataFrame, group_cols, order_col: str, value_col: str, out: str,
                 chunk: int = 1 << 16) -> DataFrame:
    """One row per group with ``value_col`` listed in ``order_col`` order, nulls kept.

    Built in two levels so a group holding a large share of the rows is
    sorted in many tasks: rows are first collected and sorted per group and
    ``order_col`` range of ``chunk`` values, then the sorted chunks are
    concatenated in range order.  ``order_col`` must be an integral column
    with distinct values within a group.
    """
    group_cols = list(group_cols)
    piece = F.floor(F.col(order_col) / F.lit(chunk)).alias("_chunk")
    pieces = (
        df.select(*group_cols, piece, F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v")).alias("_item"))
        .groupBy(*group_cols, "_chunk")
        .agg(F.array_sort(F.collect_list("_item")).alias("_items"))
    )
    return (
        pieces.groupBy(*group_cols)
        .agg(F.array_sort(F.collect_list(F.struct(F.col("_chunk").alias("c"), F.col("_items").alias("items")))).alias("_chunks"))
        .select(*group_cols, F.transform(F.flatten(F.transform("_chunks", lambda p: p["items"])), lambda x: x["v"]).alias(out))
    )


def with_neighbours(df: DataFrame, key: str, order: str, value: Column, span_us: int = 3_600_000_000) -> DataFrame:
    """Add each row's place within its key, and ``value`` of the rows before and after it.

    Rows are ordered by the timestamp ``order``, distinct within a key. The windows cover
    one key and time span of ``span_us`` microseconds each; a small table with a row per
    span then carries places and values over the borders, so that a key with very many
    rows is spread over many tasks. Adds ``place``, ``before`` and ``after``.
    """
    rows = df.select("*", F.floor(F.unix_micros(order) / F.lit(span_us)).alias("_span"), F.struct(value.alias("v")).alias("_own"))
    within = Window.partitionBy(key, "_span").orderBy(order)
    spans = rows.groupBy(key, "_span").agg(
        F.count("*").alias("_rows"), F.min_by("_own", order).alias("_first"), F.max_by("_own", order).alias("_last"),
    )
    by_key = Window.partitionBy(key).orderBy("_span")
    borders = spans.select(
        key, "_span",
        F.coalesce(F.sum("_rows").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_ahead"),
        F.lag("_last").over(by_key).alias("_left"), F.lead("_first").over(by_key).alias("_right"),
    )
    local = rows.select(
        "*", F.row_number().over(within).alias("_no"), F.lag("_own").over(within).alias("_prev"), F.lead("_own").over(within).alias("_next"),
    )
    return local.join(borders, [key, "_span"]).select(
        *df.columns, (F.col("_ahead") + F.col("_no")).cast("int").alias("place"),
        F.coalesce("_prev", "_left")["v"].alias("before"), F.coalesce("_next", "_right")["v"].alias("after"),
    )
