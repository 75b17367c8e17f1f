"""Map markers, coordinate rankings and venue statistics (location view).

Locations are ranked by coordinate pair but reported by name: each pair is
labelled with the first non-null name seen there, the names of both top-n
pair lists are unioned, and the statistics then cover every row with one of
those names, with or without coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.functions.text import marker_color, marker_tooltip
from eventlens.operators.common import sum0
from eventlens.operators.filters import geolocated
from eventlens.schema import require_columns
from eventlens.session import materialize

UNKNOWN_LOCATION = "Unknown Location"
COORDS = ["latitude", "longitude"]
STAT_COLUMNS = ["location", "attendees", "event_count", "avg_per_event", "median_attendees", "max_attendees", "min_attendees"]
LONG_METRICS = ["attendees", "avg_per_event", "max_attendees", "min_attendees"]


def map_markers(df: DataFrame) -> DataFrame:
    """One marker per geolocated row: colour by category, tooltip and popup fields."""
    require_columns(df, ["event_key", "row_id", "event_name", "location", "category", "attendees"], "map_markers")
    return geolocated(df).select(
        "event_key", "row_id", "latitude", "longitude",
        marker_color(F.col("category")).alias("color"),
        marker_tooltip(F.col("event_name"), F.col("category")).alias("tooltip"),
        "event_name", "location", "category", "attendees",
    )


def map_center(df: DataFrame) -> DataFrame:
    """Mean coordinate of the geolocated rows (one row; nulls when there are none)."""
    return geolocated(df).agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))


def _first_label():
    # Smallest row id among the rows with a name; min skips the null structs.
    return F.min(F.when(F.col("location").isNotNull(), F.struct("row_id", "location")))["location"]


def coordinate_labels(df: DataFrame) -> DataFrame:
    """Each coordinate pair named by its first (smallest row id) non-null location."""
    require_columns(df, ["row_id", "location"], "coordinate_labels")
    return geolocated(df).groupBy(*COORDS).agg(_first_label().alias("location"))


def coordinate_aliases(df: DataFrame) -> DataFrame:
    """Each coordinate pair with all its distinct names, to expose venues listed twice."""
    require_columns(df, ["location"], "coordinate_aliases")
    return geolocated(df).groupBy(*COORDS).agg(
        F.array_sort(F.collect_set("location")).alias("names"),
        F.count("*").alias("event_count"),
    ).select(*COORDS, "names", F.size("names").alias("name_count"), "event_count")


def _coordinate_totals(df: DataFrame) -> DataFrame:
    if _is_grid(df):
        return _grid_coordinate_totals(df)
    require_columns(df, ["row_id", "location", "attendees"], "coordinate ranking")
    return geolocated(df).groupBy(*COORDS).agg(
        sum0("attendees").alias("attendees"),
        F.count("*").alias("event_count"),
        F.coalesce(_first_label(), F.lit(UNKNOWN_LOCATION)).alias("location"),
    )


def top_coordinates_by_attendance(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pairs with the most attendees, labelled; ties to smaller latitude, longitude."""
    return (
        _coordinate_totals(df).orderBy(F.desc("attendees"), *COORDS).limit(n)
        .select(*COORDS, "location", "attendees")
    )


def top_coordinates_by_events(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pairs with the most rows, labelled; ties to smaller latitude, longitude."""
    return (
        _coordinate_totals(df).orderBy(F.desc("event_count"), *COORDS).limit(n)
        .select(*COORDS, "location", "event_count")
    )


def venue_grid(df: DataFrame) -> DataFrame:
    """Rows counted per (location, latitude, longitude, attendees), with the first row id.

    Every location report can be computed from this venue-sized table, so
    jobs that need several of them stage it once instead of re-reading the
    rows for each.  The rankings, names and statistics of top locations take
    such a table in place of rows.
    """
    require_columns(df, ["row_id", "location", "latitude", "longitude", "attendees"], "venue_grid")
    return df.groupBy("location", *COORDS, "attendees").agg(
        F.count("*").alias("_c"), F.min("row_id").alias("_first_row")
    )


def _is_grid(df: DataFrame) -> bool:
    return {"_c", "_first_row"} <= {*df.columns}


def staged_grid(df: DataFrame) -> DataFrame:
    """The venue grid of some rows, written once; a grid is returned as it is."""
    return df if _is_grid(df) else materialize(venue_grid(df), "venue_grid")


def _grid_coordinate_totals(grid: DataFrame) -> DataFrame:
    label = F.min(F.when(F.col("location").isNotNull(), F.struct("_first_row", "location")))["location"]
    return geolocated(grid).groupBy(*COORDS).agg(
        sum0(F.col("attendees") * F.col("_c")).cast("long").alias("attendees"),
        F.sum("_c").alias("event_count"),
        F.coalesce(label, F.lit(UNKNOWN_LOCATION)).alias("location"),
    )


def _names_from_grid(grid: DataFrame, n: int) -> DataFrame:
    totals = _grid_coordinate_totals(grid)
    by_att = totals.orderBy(F.desc("attendees"), *COORDS).limit(n).select("location")
    by_evt = totals.orderBy(F.desc("event_count"), *COORDS).limit(n).select("location")
    return by_att.unionByName(by_evt).where(F.col("location") != UNKNOWN_LOCATION).distinct()


def top_location_names(df: DataFrame, n: int = 10) -> DataFrame:
    """Distinct labels of both top-pair lists, without the unknown label (at most 2n rows)."""
    return _names_from_grid(staged_grid(df), n)


def top_location_events(df: DataFrame, n: int = 10) -> DataFrame:
    """Rows whose location name is a top name, with or without coordinates."""
    names = F.broadcast(top_location_names(df, n))
    return df.join(names, "location", "left_semi")


def _stats_from_values(values: DataFrame, keys=("location",)) -> DataFrame:
    """Attendance statistics from (keys..., attendees, _c) row counts, exact median included."""
    keys = list(keys)
    known = F.col("attendees").isNotNull()
    by_key = Window.partitionBy(*keys)
    running = by_key.orderBy(F.col("attendees").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    scanned = values.select(
        *keys, "attendees", "_c",
        F.sum(F.when(known, F.col("_c"))).over(running).alias("_upto"),
        F.sum(F.when(known, F.col("_c"))).over(by_key).alias("_n"),
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    first = F.col("_upto") - F.col("_c") + 1

    def value_at(pos):
        return F.max(F.when(known & (first <= pos) & (F.col("_upto") >= pos), F.col("attendees")))

    stats = scanned.groupBy(*keys).agg(
        sum0(F.col("attendees") * F.col("_c")).cast("long").alias("attendees"),
        F.sum("_c").alias("event_count"),
        ((value_at(lo) + value_at(hi)) / 2).cast("double").alias("median_attendees"),
        F.max("attendees").alias("max_attendees"),
        F.min("attendees").alias("min_attendees"),
    )
    avg = F.rint(F.col("attendees") / F.col("event_count") * 100) / 100
    return stats.select(*keys, "attendees", "event_count", avg.alias("avg_per_event"),
                        "median_attendees", "max_attendees", "min_attendees")


def location_stats(df: DataFrame) -> DataFrame:
    """Attendance statistics per location name, with an exact median.

    Rows are first counted per (location, attendees), a map-side combined
    aggregation, so a busy name such as Online becomes one row per distinct
    attendance value.  The median is then read off the running counts of
    those values.
    """
    require_columns(df, ["location", "attendees"], "location_stats")
    values = df.where(F.col("location").isNotNull()).groupBy("location", "attendees").agg(F.count("*").alias("_c"))
    return _stats_from_values(values)


def top_locations_report(df: DataFrame, n: int = 10) -> DataFrame:
    """Statistics of the top location names, largest attendance first.

    The venue grid is staged once (a Spark job runs when this is called);
    the rankings, the names and the statistics all read it.
    """
    grid = staged_grid(df)
    names = F.broadcast(_names_from_grid(grid, n))
    values = grid.join(names, "location", "left_semi").groupBy("location", "attendees").agg(F.sum("_c").alias("_c"))
    return _stats_from_values(values).orderBy(F.desc("attendees"), "location")


def location_metrics_long(df: DataFrame, n: int = 10) -> DataFrame:
    """The top-location statistics as (location, metric, value), four metrics each."""
    report = top_locations_report(df, n).select("location", *[F.col(m).cast("double").alias(m) for m in LONG_METRICS])
    return report.unpivot("location", LONG_METRICS, "metric", "value")


def venue_reports_by_coordinate(df: DataFrame) -> DataFrame:
    """Attendance statistics per coordinate pair, with every name the venue is listed under.

    A venue listed under a second name is reported once here, unlike the
    name-based location statistics.  Same measures as ``location_stats``.
    """
    require_columns(df, ["location", "latitude", "longitude", "attendees"], "venue_reports_by_coordinate")
    grid = geolocated(df).groupBy(*COORDS, "location", "attendees").agg(F.count("*").alias("_c"))
    names = grid.groupBy(*COORDS).agg(F.array_sort(F.collect_set("location")).alias("names"))
    values = grid.groupBy(*COORDS, "attendees").agg(F.sum("_c").alias("_c"))
    stats = _stats_from_values(values, COORDS)
    return names.join(stats, COORDS).select(*COORDS, "names", *[c for c in STAT_COLUMNS if c != "location"])
