"""Highest running means of the day, which daily means hide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlake.functions import rules
from airlake.functions.numeric import round_half_up

SPAN_HOURS, LEAST_HOURS = 8, 6


def station_peaks(staging: DataFrame, parameter: str, span: int = SPAN_HOURS, least: int = LEAST_HOURS) -> DataFrame:
    """Per station and UTC date, the highest mean over ``span`` consecutive clock hours that end on it.

    An hour's value is the mean of its readings. A span counts if ``least`` of its hours have a value, and
    weighs these equally; its last hours may be the ones without. Readings are folded to hours first, so
    a window holds the clock hours of one station, however many readings it sends.
    """
    hour = (F.unix_seconds(F.date_trunc("hour", "measurement_datetime")) / 3600).cast("bigint")
    hours = (
        staging.where(F.col("parameter") == parameter)
        .groupBy("location_id", hour.alias("hour"))
        .agg(F.avg("value_normalized").alias("value"))
    )
    by_station = Window.partitionBy("location_id")
    # Spans can also end in the hours without a value that follow one with a value.
    latest = F.col("hour") + (span - least)
    until = F.least(latest, F.lead("hour").over(by_station.orderBy("hour")) - 1)
    ends = hours.withColumn("until", until).select(
        "location_id", "hour", "value", F.explode(F.sequence("hour", "until")).alias("end")
    )
    own = F.when(F.col("end") == F.col("hour"), F.col("value"))
    within = by_station.orderBy("end").rangeBetween(1 - span, 0)
    spans = ends.select("location_id", "end", F.avg(own).over(within).alias("mean"), F.count(own).over(within).alias("hours"))
    date = F.to_date(F.timestamp_seconds(F.col("end") * 3600)).alias("measurement_date")
    return spans.where(F.col("hours") >= least).groupBy("location_id", date).agg(F.max("mean").alias("peak"))


def daily_peak(staging: DataFrame, stations: DataFrame, parameter: str = "o3") -> DataFrame:
    """Per city and date, the mean of its stations' highest 8-hour means, against the guideline.

    A station registered under several cities counts for each; stations without a city are left out.
    """
    cities = stations.select("location_id", F.col("locality").alias("city")).where("city is not null").distinct()
    days = station_peaks(staging, parameter).join(cities, "location_id").groupBy("city", "measurement_date")
    rolled = days.agg(
        F.count(F.lit(1)).alias("station_count"),
        round_half_up(F.avg("peak"), 2).alias("city_peak_value"),
        F.max("peak").alias("highest_peak_value"),
    )
    return rolled.withColumn("exceeds_who_guideline", F.col("city_peak_value") > rules.GUIDELINE_LIMITS[parameter])
