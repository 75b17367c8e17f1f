"""Most and least attended events per attendance mode (popularity view).

The mode here is the exact-case rule.  Ranking is ``row_number() <= n`` per
mode, which Spark executes as a per-partition top-n before the shuffle, so
only ``n`` rows per mode and partition move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import mode_exact_case
from eventlens.operators.common import top_n
from eventlens.schema import require_columns

RANKED_COLUMNS = ["mode", "rank", "event_key", "row_id", "event_name", "attendees", "category"]


def _ranked(df: DataFrame, n: int, descending: bool) -> DataFrame:
    require_columns(df, ["event_key", "row_id", "event_name", "attendees", "category", "location"], "attendance ranking")
    order = F.col("attendees").desc_nulls_last() if descending else F.col("attendees").asc_nulls_last()
    rows = df.select(mode_exact_case(F.col("location")).alias("mode"), "event_key", "row_id", "event_name", "attendees", "category")
    return top_n(rows, n, [order, F.col("row_id")], by=["mode"], rank_col="rank").select(*RANKED_COLUMNS)


def most_attended(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most attended rows of each mode; null attendance last, ties to the smaller row id."""
    return _ranked(df, n, descending=True)


def least_attended(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` least attended rows of each mode; zero and negative counts rank lowest."""
    return _ranked(df, n, descending=False)
