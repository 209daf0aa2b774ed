"""Stations that keep disagreeing with the ones around them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.operators.cities import AXES, first_records, stations_by_area, straight_line

RADIUS_KM, LEAST_NEIGHBOURS, FACTOR = 25.0, 3, 2.0
SPAN = 28
DAYS = [f"day_{i}" for i in range(SPAN)]
COMPARED = "location_id long, parameter string, own double, reference double"


def _compare(radius_km: float, least: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compares the stations at home in an area with those around them, for one parameter and span of days."""
    reach = straight_line(radius_km) ** 2

    def compare(area: pd.DataFrame) -> pd.DataFrame:
        points = [area[a].to_numpy() for a in AXES]
        values = np.ascontiguousarray(area[DAYS].to_numpy(dtype=float).T)
        ids, found = area["location_id"].to_numpy(), [(np.empty(0, np.int64), np.empty(0), np.empty(0))]
        for at in np.flatnonzero(area["at_home"].to_numpy()):
            near = sum((p - p[at]) ** 2 for p in points) <= reach
            near[at] = False
            near = np.flatnonzero(near)
            if len(near) < max(least, 1):
                continue
            own = values[:, at]
            days = np.flatnonzero(~np.isnan(own))
            others = np.sort(values[np.ix_(days, near)], axis=1)  # missing means come last
            count = len(near) - np.isnan(others).sum(axis=1)
            enough = np.flatnonzero(count >= max(least, 1))
            low, high = (count[enough] - 1) // 2, count[enough] // 2
            middle = others[enough, low] * 0.5 + others[enough, high] * 0.5
            found.append((np.full(len(enough), ids[at]), own[days[enough]], middle))
        compared = pd.DataFrame(dict(zip(("location_id", "own", "reference"), map(np.concatenate, zip(*found)))))
        return compared.assign(parameter=area["parameter"].iloc[0])[["location_id", "parameter", "own", "reference"]]

    return compare


def suspect_stations(
    staging: DataFrame, records: DataFrame, radius_km: float = RADIUS_KM, least: int = LEAST_NEIGHBOURS, factor: float = FACTOR
) -> DataFrame:
    """Per station and parameter, how often its daily mean lies far from the median of its neighbours' means.

    A day is compared when ``least`` stations within ``radius_km`` have a mean too. It is off when the own mean
    is above ``factor`` times the median or below the median divided by it. A station that is off on
    more than half of its days is suspect. Stations without a full position take no part.
    """
    day = F.unix_date("measurement_date")
    means = [F.avg(F.when(F.pmod(day, F.lit(SPAN)) == i, F.col("value_normalized"))).alias(name) for i, name in enumerate(DAYS)]
    spans = staging.groupBy("location_id", "parameter", F.floor(day / SPAN).alias("span")).agg(*means)
    coordinates = F.col("record")["coordinates"]
    places = first_records(records).select(
        "location_id", coordinates["latitude"].alias("latitude"), coordinates["longitude"].alias("longitude")
    )
    # Neighbours meet inside an area's task: a row per pair and day would grow with the square of a city's stations.
    areas = stations_by_area(places, radius_km)
    met = spans.hint("merge").join(areas, "location_id").groupBy(*[f"area_{a}" for a in AXES], "parameter", "span")
    compared = met.applyInPandas(_compare(radius_km, least), COMPARED)
    off = (F.col("own") > F.col("reference") * factor) | (F.col("own") < F.col("reference") / factor)
    return (
        compared.groupBy("location_id", "parameter")
        .agg(
            F.count(F.lit(1)).alias("days_compared"),
            F.count_if(off).alias("days_off"),
            F.avg("own").alias("own_mean"),
            F.avg("reference").alias("reference_mean"),
        )
        .withColumn("suspect", F.col("days_off") * 2 > F.col("days_compared"))
    )
