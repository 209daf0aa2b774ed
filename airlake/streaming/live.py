"""Keep each city's air quality of the last 24 hours current from the message stream.

Readings of the stream are merged into a table of one reading per station, parameter and instant. Then the
windows of the dates that a batch touched are worked out anew, whether its readings are fresh or days late.
Both steps give the same result when a batch comes again after a stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from airlake import schemas
from airlake.functions.numeric import round_half_up
from airlake.operators.marts import aqi_category, exceeds_guideline
from airlake.operators.merge import as_raw_readings, match_stream_sensors
from airlake.operators.staging import add_time_dims, conform_readings, deduplicate_readings, filter_valid_readings, normalize_units
from airlake.plans.warehouse import Warehouse
from airlake.streaming.messages import classified_readings
from airlake.streaming.tables import BATCH, run_to_end, set_aside_rejects

LIVE_READINGS, LIVE_CITY_AQI, UNRESOLVED = "live_readings", "live_city_aqi", "live_unresolved_rows"
WINDOW_HOURS = 24
LIVE_COLUMNS = StructType(
    [
        StructField("city", StringType()),
        StructField("parameter", StringType()),
        StructField("window_end", TimestampType()),
        StructField("city_avg_value", DoubleType()),
        StructField("station_count", LongType()),
        StructField("total_readings", LongType()),
        StructField("aqi_category", StringType()),
        StructField("exceeds_who_guideline", BooleanType()),
    ]
)
LIVE_SCHEMA = StructType([*LIVE_COLUMNS.fields, StructField("window_date", DateType())])


def city_windows(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """City figures of every full UTC hour whose preceding 24 hours hold a reading.

    ``readings`` are staging rows, one per station, parameter and instant. They are added up by station and hour
    before each hour is dealt to the 24 windows that it is part of. A station counts for each city that
    ``stations`` names for it.
    """
    hour = F.date_trunc("hour", "measurement_datetime").alias("hour")
    hours = readings.groupBy("location_id", "parameter", hour).agg(
        F.sum("value_normalized").alias("total"), F.count(F.lit(1)).alias("n")
    )
    ends = F.transform(F.sequence(F.lit(1), F.lit(WINDOW_HOURS)), lambda h: F.timestamp_add("HOUR", h, F.col("hour")))
    windows = hours.withColumn("window_end", F.explode(ends)).groupBy("location_id", "parameter", "window_end")
    means = windows.agg((F.sum("total") / F.sum("n")).alias("mean"), F.sum("n").alias("n"))
    cities = stations.select("location_id", F.col("locality").alias("city")).dropna().distinct()
    days = means.join(cities, "location_id").groupBy("city", "parameter", "window_end").agg(
        round_half_up(F.avg("mean"), 2).alias("city_avg_value"),
        F.count(F.lit(1)).alias("station_count"),
        F.sum("n").alias("total_readings"),
    )
    mean, parameter = F.col("city_avg_value"), F.col("parameter")
    return days.select(
        "*",
        aqi_category(mean, parameter).alias("aqi_category"),
        exceeds_guideline(mean, parameter).alias("exceeds_who_guideline"),
    )


def _merge(wh: Warehouse, incoming: DataFrame) -> list[dt.date]:
    """Merge staging rows into the table of live readings; returns the dates that they fall on."""
    dates = [r["measurement_date"] for r in incoming.select("measurement_date").distinct().collect()]
    held = wh.table(LIVE_READINGS).where(F.col("measurement_date").isin(dates))
    best = deduplicate_readings(held.unionByName(incoming), "measurement_datetime")
    wh.insert(LIVE_READINGS, best, mode="replace_partitions")
    return dates


def _refresh(wh: Warehouse, stations: DataFrame, dates: list[dt.date]) -> None:
    """Work out the windows that readings of ``dates`` are part of: those ending on these dates or the next."""
    day = dt.timedelta(days=1)
    ending = sorted({d + k * day for d in dates for k in (0, 1)})
    needed = sorted({d - k * day for d in ending for k in (0, 1)})
    readings = wh.table(LIVE_READINGS).where(F.col("measurement_date").isin(needed))
    windows = city_windows(readings, stations).withColumn("window_date", F.to_date("window_end"))
    wh.insert(LIVE_CITY_AQI, windows.where(F.col("window_date").isin(ending)), mode="replace_partitions")


def keep_live_city_aqi(
    wh: Warehouse, messages: DataFrame, checkpoint: str, sensors: DataFrame, stations: DataFrame, consumed_at: str | None = None
) -> DataFrame:
    """Bring the live table up to date with a stream of topic messages and return it.

    Stream rows take parameter and units from ``sensors``, one row per known sensor. Rows of unknown sensors and
    messages that can't be decoded are set aside in tables of their own.
    """
    wh.create_table(LIVE_READINGS, schemas.STAGING_MEASUREMENTS, ("measurement_date",))
    wh.create_table(LIVE_CITY_AQI, LIVE_SCHEMA, ("window_date",))
    wh.create_table(UNRESOLVED, StructType([*schemas.RAW_MEASUREMENTS_STREAM.fields, BATCH]), ("batch",))

    def update(arrived: DataFrame, batch: int) -> None:
        read = classified_readings(arrived, consumed_at).persist()
        set_aside_rejects(wh, read, batch)
        matched = match_stream_sensors(read.where(F.col("reason").isNull()), sensors).persist()
        wh.insert(UNRESOLVED, matched.where("not resolved").withColumn("batch", F.lit(batch)), mode="replace_partitions")
        rows = conform_readings(as_raw_readings(matched.where("resolved")))
        valid = add_time_dims(normalize_units(filter_valid_readings(rows, "measurement_datetime")))
        dates = _merge(wh, valid.select(*schemas.STAGING_COLUMNS))
        if dates:
            _refresh(wh, stations, dates)
        matched.unpersist()
        read.unpersist()

    run_to_end(messages, checkpoint, update)
    return wh.table(LIVE_CITY_AQI).select(*LIVE_COLUMNS.fieldNames())
