"""The prepared listings as one CSV file, for a dashboard that loads a single file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.locations import UNKNOWN_LOCATION
from eventlens.schema import require_columns
from eventlens.session import join_files, scratch_path

#: Headers of the file, in order, and the column each one holds.
HEADERS = {
    "Event Name": "event_name", "Category": "category", "Date & Time": "starts_at_raw", "Location": "location",
    "Attendees": "attendees", "Hosted By": "host", "latitude": "latitude", "longitude": "longitude",
}
#: Rows in a part of the file, about.
PART_ROWS = 1_000_000


def dashboard_rows(enriched: DataFrame) -> DataFrame:
    """``row_id`` and the columns of the file; a missing location gets a name."""
    require_columns(enriched, ["row_id", *HEADERS.values()], "dashboard_rows")
    return enriched.select("row_id", "event_name", "category", "starts_at_raw", F.coalesce("location", F.lit(UNKNOWN_LOCATION)).alias("location"),
                           "attendees", "host", "latitude", "longitude")


def _field(column: str) -> Column:
    """A quoted field with doubled quotes; empty for null."""
    text = F.col(column).cast("string")
    return F.coalesce(F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))


def write_dashboard_csv(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Write the rows in order of ``row_id`` to one UTF-8 CSV file with a header row.

    Many tasks sort and write a range of rows each. Their files are then joined byte by
    byte, so no task and no memory holds the whole. The parts are compressed, as they are
    only read once. The file appears when it is complete.
    """
    parts = scratch_path(spark, "csv_parts")
    line = F.concat_ws(",", *[_field(c) for c in HEADERS.values()]).alias("value")
    ranges = max(1, -(-rows.count() // PART_ROWS))
    rows.repartitionByRange(ranges, "row_id").sortWithinPartitions("row_id").select(line).write.text(parts, compression="gzip")
    join_files(spark, parts, path, ",".join(HEADERS) + "\n")
