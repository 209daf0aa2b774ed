"""One city name per station: settle spelling variants and place stations without a city."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.session import stored

EARTH_RADIUS_KM = 6371.0
# Edges of the grid cells, as straight lines on a globe of radius 1: from about 50 km to the whole globe.
CELL_EDGES = (2**-7, 2**-4, 2**-1, 4.0)
AXES = ("x", "y", "z")


def first_records(records: DataFrame) -> DataFrame:
    """Each station's record that comes first by page and position; records without an id are left out."""
    chosen = F.min_by("record", F.struct("page", "position")).alias("record")
    return records.where("record.id is not null").groupBy(F.col("record.id").alias("location_id")).agg(chosen)


def _on_globe(stations: DataFrame) -> DataFrame:
    """Stations with both coordinates, as points x, y, z on a globe of radius 1."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return stations.where("latitude is not null and longitude is not null").withColumns(
        {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    )


def _distance_km() -> Column:
    """Great-circle distance between the positions (latitude, longitude) and (other_latitude, other_longitude)."""
    lat, other = F.radians("latitude"), F.radians("other_latitude")
    across = F.sin((F.radians("other_longitude") - F.radians("longitude")) / 2)
    half = F.pow(F.sin((other - lat) / 2), 2) + F.cos(lat) * F.cos(other) * F.pow(across, 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _met(seekers: DataFrame, places: DataFrame, edge: float) -> DataFrame:
    """Pairs of points on the globe at most ``edge`` apart in a straight line, found in a grid of cubes of that edge."""
    cells = places.select(
        F.col("location_id").alias("neighbour_id"),
        F.col("latitude").alias("other_latitude"),
        F.col("longitude").alias("other_longitude"),
        *[F.col(a).alias(f"other_{a}") for a in AXES],
        *[F.floor(F.col(a) / edge).alias(f"cell_{a}") for a in AXES],
    )
    for a in AXES:
        here = F.floor(F.col(a) / edge)
        seekers = seekers.withColumn(f"cell_{a}", F.explode(F.array(here - 1, here, here + 1)))
    apart = F.sqrt(sum((F.pow(F.col(a) - F.col(f"other_{a}"), 2) for a in AXES), F.lit(0.0)))
    return seekers.join(cells, [f"cell_{a}" for a in AXES]).where(apart <= edge)


def stations_within(stations: DataFrame, radius_km: float) -> DataFrame:
    """``location_id``, ``neighbour_id`` and ``distance_km`` of stations at most ``radius_km`` apart, each with itself too.

    ``stations`` has one row per ``location_id``; those that miss a coordinate take no part.
    """
    points = stored(_on_globe(stations))
    # The straight line under the arc, and a little more for rounding.
    edge = straight_line(radius_km) * (1 + 1e-9) + 1e-9
    pairs = _met(points, points, edge).withColumn("distance_km", _distance_km())
    return pairs.where(F.col("distance_km") <= radius_km).select("location_id", "neighbour_id", "distance_km")


def stations_by_area(stations: DataFrame, radius_km: float) -> DataFrame:
    """Stations dealt to areas, so that a station's own area holds all others within ``radius_km`` of it.

    Each station comes once per area around it that has stations of its own, as a point x, y, z on a globe of
    radius 1; ``at_home`` marks the one it lies in. Stations that miss a coordinate take no part.
    """
    edge = straight_line(radius_km) * (1 + 1e-9) + 1e-9
    points = stored(_on_globe(stations).select("location_id", *AXES))
    home = {f"area_{a}": F.floor(F.col(a) / edge) for a in AXES}
    areas = points.select(*[c.alias(name) for name, c in home.items()]).distinct()
    around = points
    for name, cell in home.items():
        around = around.withColumn(name, F.explode(F.array(cell - 1, cell, cell + 1)))
    at_home = F.lit(True)
    for name, cell in home.items():
        at_home = at_home & (F.col(name) == cell)
    return around.join(areas, list(home), "left_semi").withColumn("at_home", at_home)


def straight_line(distance_km: float) -> float:
    """The straight line under an arc of ``distance_km``, on a globe of radius 1."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def nearest_stations(seekers: DataFrame, places: DataFrame) -> DataFrame:
    """``location_id`` of each seeker, ``neighbour_id`` and ``distance_km`` of the nearest of ``places``.

    Both have ``location_id``, ``latitude`` and ``longitude``; those that miss a coordinate take no part.
    Of equally near places the one with the lowest id counts.

    The globe lies in a grid of cubes. A seeker is joined with the places in its cube and the 26 around
    it. A place outside these is more than an edge away, so one found within an edge is the nearest.
    The others seek again in larger cubes; the last ones span the globe.
    """
    seeking, found = _on_globe(seekers), None
    fixed = _on_globe(places)
    for edge in CELL_EDGES:
        seeking = stored(seeking)
        if found is not None and seeking.isEmpty():
            break
        best = F.min(F.struct(_distance_km().alias("distance_km"), "neighbour_id")).alias("best")
        near = _met(seeking, fixed, edge).groupBy("location_id").agg(best).select("location_id", "best.neighbour_id", "best.distance_km")
        found = near if found is None else found.unionByName(near)
        seeking = seeking.join(near, "location_id", "left_anti")
    return found


def repair_station_cities(records: DataFrame) -> DataFrame:
    """Every station of ``records`` once, with the city it belongs to and where that is known from.

    Localities that differ only in case or outer white space are one city, under the spelling most
    of its stations use (of equally common ones the first in code-point order): ``registered``. A station
    without one takes the city of the nearest station that has: ``nearest``. If there is none, or
    the station has no position, the city stays NULL: ``none``.
    """
    record = F.col("record")
    spelling = F.regexp_replace(record["locality"], r"(?U)^\s+|\s+$", "")
    stations = first_records(records).select(
        "location_id",
        record["locality"].alias("registered_city"),
        F.when(spelling != "", spelling).alias("spelling"),
        F.lower(spelling).alias("name"),
        record["coordinates"]["latitude"].alias("latitude"),
        record["coordinates"]["longitude"].alias("longitude"),
    )
    used = stations.where("spelling is not null").groupBy("name", "spelling").agg((-F.count(F.lit(1))).alias("negated"))
    names = used.groupBy("name").agg(F.min(F.struct("negated", "spelling"))["spelling"].alias("city"))
    named = stored(stations.join(names, "name", "left").drop("name", "spelling"))
    placed = named.where("city is not null")
    near = nearest_stations(named.where("city is null"), placed)
    near = near.join(placed.select(F.col("location_id").alias("neighbour_id"), F.col("city").alias("near_city")), "neighbour_id")
    source = F.when(F.col("city").isNotNull(), "registered").when(F.col("near_city").isNotNull(), "nearest").otherwise("none")
    return named.join(near, "location_id", "left").select(
        "location_id",
        "registered_city",
        F.coalesce("city", "near_city").alias("city"),
        source.alias("city_source"),
        "neighbour_id",
        "distance_km",
    )
