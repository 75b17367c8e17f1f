"""Events that compete: other hosts' events on the same day and topic, nearby.

Distances are taken between events and points, at which the events are summed. They meet
in cubes around the globe's surface, which have no seam at longitude 180 and none at the
poles. What an event's own host has nearby is subtracted, and the strongest event of another
host is one of the two strongest of different hosts at some point. Within a day and topic,
events and hosts go by numbers, so that neighbours are summed up where they meet and never
listed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.operators.common import sum0
from eventlens.schema import require_columns
from eventlens.session import materialize

EARTH_KM = 6371.0
#: Edge of a cube in radii searched; a search then touches about two cubes.
CUBE_RADII = 4
DAY = ["event_date", "topic"]
POINT = [*DAY, "latitude", "longitude"]


def _distance(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Kilometres along the great circle."""
    half = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _near(rows: DataFrame, others: DataFrame, same: list[str], radius_km: float) -> DataFrame:
    """Each row with the other rows at most ``radius_km`` away that agree in the ``same`` columns, without their places."""
    reach = 2 * EARTH_KM * math.sin(min(radius_km / (2 * EARTH_KM), math.pi / 2)) + 0.001  # straight through the globe
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    cube = {name: lambda shift, at=at: F.floor((at * EARTH_KM + shift) / (CUBE_RADII * reach)).cast("int") for name, at in axes.items()}
    searched = rows.select("*", *[F.sequence(c(-reach), c(reach)).alias(n) for n, c in cube.items()]).withColumnsRenamed({"latitude": "_lat", "longitude": "_lon"})
    for name in axes:
        searched = searched.withColumn(name, F.explode(name))
    placed = others.select("*", *[c(0.0).alias(n) for n, c in cube.items()])
    met = searched.join(placed, [*same, *axes]).where(_distance(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude")) <= radius_km)
    return met.drop("latitude", "longitude", "_lat", "_lon", *axes)


def _numbered(events: DataFrame) -> DataFrame:
    """Number the events of a day and topic, strongest first, and their hosts by their strongest event.

    Adds ``number``, ``host_number`` and ``host_events``, the host's events on that day and topic.
    """
    ranked = events.withColumn("number", F.row_number().over(Window.partitionBy(*DAY).orderBy(F.desc_nulls_last("attendees"), "event_key")))
    of_host, hosted = Window.partitionBy(*DAY, "host"), F.col("host").isNotNull()
    return ranked.select(
        "event_key", *POINT, "attendees", "number",
        # An event without a host stands for a host of its own.
        F.when(hosted, F.min("number").over(of_host)).otherwise(F.col("number")).alias("host_number"),
        F.when(hosted, F.count("*").over(of_host)).otherwise(F.lit(1)).alias("host_events"),
    )


def _points(hosts: DataFrame) -> DataFrame:
    """The strongest events of two different hosts at each point, the first with the sums of the whole point."""
    at_point = Window.partitionBy(*POINT)
    rows = hosts.select(
        *POINT, "host_number", "strongest", F.row_number().over(at_point.orderBy("strongest")).alias("_rank"),
        *[F.sum(c).over(at_point).alias(c) for c in ("events", "attendees")],
    ).where("_rank <= 2")
    sums = [F.when(F.col("_rank") == 1, F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("events", "attendees")]
    return rows.select(*POINT, F.col("host_number").alias("rival_host"), "strongest", *sums)


def competing_events(df: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Per event, how many events compete with it, their attendees, and the best attended one.

    Two events compete if date and topic agree, their hosts differ and they are at most
    ``radius_km`` apart. An event without a host competes with all others. Events without
    a date or a valid position are left out; an event without competitors has zeros and a
    null ``top_rival``. Among equally attended rivals the smallest ``event_key`` is named,
    and one of unknown attendance only if all are. ``event_key`` must be unique.
    """
    require_columns(df, ["event_key", "event_date", "topic", "host", "attendees", "latitude", "longitude"], "competing_events")
    valid = df.where(F.col("event_date").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    events = materialize(_numbered(valid.select("event_key", *POINT, "host", "attendees")), "numbered_events")
    # Dealt by point once, for the sums per host and those per point.
    hosts = events.repartition(*POINT).groupBy(*POINT, "host_number").agg(
        F.count("*").alias("events"), sum0("attendees").alias("attendees"), F.min("number").alias("strongest"))

    asking = events.select("event_key", *POINT, "host_number", "host_events", F.coalesce("attendees", F.lit(0)).alias("own_attendees"))
    key = ["event_key", *DAY, "host_events", "own_attendees"]
    rival = F.when(F.col("rival_host") != F.col("host_number"), F.col("strongest"))
    nearby = _near(asking, _points(hosts), DAY, radius_km).select(*key, "events", "attendees", rival.alias("rival"))
    # Most hosts have one event on a day and topic; only the others' events have to be looked for.
    several = F.col("host_events") > 1
    own = _near(asking.where(several), hosts.drop("strongest"), [*DAY, "host_number"], radius_km).select(
        *key, (-F.col("events")).alias("events"), (-F.col("attendees")).alias("attendees"), F.lit(None).cast("int").alias("rival"))
    found = nearby.unionByName(own).groupBy(*key).agg(F.sum("events").alias("events"), F.sum("attendees").alias("attendees"), F.min("rival").alias("rival"))
    answers = found.select(
        "event_key", *DAY, "rival", (F.col("events") - F.when(several, 0).otherwise(1)).alias("competitors"),
        (F.col("attendees") - F.when(several, 0).otherwise(F.col("own_attendees"))).cast("long").alias("rival_attendees"),
    )
    names = events.select(*DAY, F.col("number").alias("rival"), F.col("event_key").alias("top_rival"))
    return answers.join(names, [*DAY, "rival"], "left").select("event_key", "competitors", "rival_attendees", "top_rival")
