"""Map tiles: the event map summarised on the usual grid of web maps, for every zoom level."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import CATEGORY_COLORS, DEFAULT_COLOR, marker_color
from eventlens.operators.common import sum0
from eventlens.schema import require_columns

FINEST_ZOOM = 18
#: The grid has no place for latitudes beyond this.
MOST_LATITUDE = 85.05
COLORS = sorted([*CATEGORY_COLORS.values(), DEFAULT_COLOR])


def map_tiles(df: DataFrame, finest: int = FINEST_ZOOM) -> DataFrame:
    """Events, attendees, mean position and prevailing colour of each tile that has events.

    Rows are summed once, on the finest grid. A tile's number at a coarser zoom level is
    its own, halved once per level, so each fine tile then adds its sums to the one above
    it at every level, combined before they are sent: even the single tile of level 0 gets
    one row from each task.
    """
    require_columns(df, ["latitude", "longitude", "category", "attendees"], "map_tiles")
    lat, lon, size = F.col("latitude"), F.col("longitude"), float(2**finest)
    on_grid = df.where(lat.between(-MOST_LATITUDE, MOST_LATITUDE) & (lon >= -180) & (lon < 180))
    x = F.floor((lon + 180) / 360 * size).cast("int")
    y = F.floor((1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2 * size).cast("int")
    color = marker_color(F.col("category"))
    counts = [F.count(F.when(F.col("_color") == c, 1)).alias(f"_{c}") for c in COLORS]
    fine = on_grid.select(x.alias("x"), y.alias("y"), "attendees", "latitude", "longitude", color.alias("_color")).groupBy("x", "y").agg(
        F.count("*").alias("event_count"), sum0("attendees").alias("attendees"), F.sum("latitude").alias("latitude"), F.sum("longitude").alias("longitude"), *counts)

    sums = ["event_count", "attendees", "latitude", "longitude", *[f"_{c}" for c in COLORS]]
    levels = fine.select("*", F.explode(F.sequence(F.lit(0), F.lit(finest))).alias("zoom"))
    halved = [F.expr(f"shiftright({c}, {finest} - zoom)").alias(c) for c in ("x", "y")]
    tiles = levels.select("zoom", *halved, *sums).groupBy("zoom", "x", "y").agg(*[F.sum(c).alias(c) for c in sums])
    # The first colour, in alphabetical order, of those with the most events.
    most = F.greatest(*[F.col(f"_{c}") for c in COLORS])
    prevailing = F.coalesce(*[F.when(F.col(f"_{c}") == most, c) for c in COLORS])
    return tiles.select(
        "zoom", "x", "y", "event_count", F.col("attendees").cast("long").alias("attendees"),
        (F.col("latitude") / F.col("event_count")).alias("latitude"), (F.col("longitude") / F.col("event_count")).alias("longitude"), prevailing.alias("color"),
    )
