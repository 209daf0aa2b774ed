"""City-day fact and station dimension built from staging readings.

Plan shape (both marts): aggregate staging first on keys that include
location_id, then join the much smaller aggregate to the station rows, then
roll up.  Every aggregation is a hash aggregate with map-side partial
aggregation, so a station holding a large share of readings never lands in
one task; the station join sees station-days, not readings.  Distinct hours
are carried as a 24-bit mask (``bit_or``) rather than a distinct count,
which keeps the station-day aggregate free of Expand and sort fallbacks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions import rules
from airlake.functions.numeric import ratio, round_half_up

STATION_DAY_KEYS = (
    "location_id",
    "city",
    "station_name",
    "parameter",
    "measurement_date",
    "latitude",
    "longitude",
)
CITY_DAY_KEYS = ("city", "measurement_date", "parameter")


def station_rows(stations: DataFrame) -> DataFrame:
    """Distinct station rows; the join side of both marts."""
    return stations.distinct()


def enrich_with_stations(staging: DataFrame, stations: DataFrame) -> DataFrame:
    """Each staging row with its station's city, name and registered position.

    A left join, so readings of unknown stations stay with NULL attributes.
    """
    side = (
        station_rows(stations).select(
            "location_id",
            F.col("locality").alias("city"),
            F.col("name").alias("station_name"),
            F.col("latitude").alias("station_latitude"),
            F.col("longitude").alias("station_longitude"),
        )
    )
    return staging.join(side, "location_id", "left").select(
        *schemas.STAGING_COLUMNS, "city", "station_name", "station_latitude", "station_longitude"
    )


def _station_position_days(staging: DataFrame) -> DataFrame:
    # Pre-aggregate readings to one row per station, parameter, day and reported position.
    hour_bit = F.expr("shiftleft(1L, cast(measurement_hour AS INT))")
    return staging.groupBy("location_id", "parameter", "measurement_date", "latitude", "longitude").agg(
        F.sum("value_normalized").alias("value_sum"),
        F.count(F.lit(1)).alias("reading_count"),
        F.min("value_normalized").alias("min_value"),
        F.max("value_normalized").alias("max_value"),
        F.bit_or(hour_bit).alias("hour_mask"),
    )


def station_daily(staging: DataFrame, stations: DataFrame) -> DataFrame:
    """Station-day rows per (station, city, name, parameter, date, reading position).

    Same result as grouping the enriched readings, computed on pre-aggregated
    station-position-days so the station join is small.
    """
    pre = _station_position_days(staging)
    side = (
        station_rows(stations).select(
            "location_id", F.col("locality").alias("city"), F.col("name").alias("station_name")
        )
    )
    joined = pre.join(side, "location_id", "left")
    # A station id matching two station rows with the same city and name counts its readings twice,
    # exactly as a row-level join would.
    return joined.groupBy(*STATION_DAY_KEYS).agg(
        (F.sum("value_sum") / F.sum("reading_count")).alias("avg_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("reading_count").cast("bigint").alias("reading_count"),
        F.bit_count(F.bit_or("hour_mask")).cast("bigint").alias("hours_with_readings"),
    )


def city_daily(station_days: DataFrame) -> DataFrame:
    """City-day-parameter rollup: mean of station means, extremes, coverage and centroid."""
    return station_days.groupBy(*CITY_DAY_KEYS).agg(
        round_half_up(F.avg("avg_value"), 2).alias("city_avg_value"),
        round_half_up(F.max("max_value"), 2).alias("city_max_value"),
        round_half_up(F.min("min_value"), 2).alias("city_min_value"),
        F.count_distinct("location_id").alias("station_count"),
        F.sum("reading_count").cast("bigint").alias("total_readings"),
        round_half_up(F.avg(F.col("hours_with_readings") / F.lit(rules.HOURS_PER_DAY) * 100.0), 1).alias(
            "avg_coverage_pct"
        ),
        F.avg("latitude").alias("city_latitude"),
        F.avg("longitude").alias("city_longitude"),
    )


def aqi_category(
    mean: Column, parameter: Column, scales: Mapping[str, rules.CategoryScale] = rules.AQI_SCALES
) -> Column:
    """Health category of a rounded mean; NULL for parameters without a scale."""
    expr = None
    for name, scale in scales.items():
        label = None
        for bound, text in scale.bands:
            label = F.when(mean <= bound, F.lit(text)) if label is None else label.when(mean <= bound, F.lit(text))
        label = label.otherwise(F.lit(scale.above)) if label is not None else F.lit(scale.above)
        expr = F.when(parameter == name, label) if expr is None else expr.when(parameter == name, label)
    return expr if expr is not None else F.lit(None).cast("string")


def exceeds_guideline(
    mean: Column, parameter: Column, limits: Mapping[str, float] = rules.GUIDELINE_LIMITS
) -> Column:
    """True when the rounded mean is strictly above the parameter's limit; never NULL."""
    expr = F.lit(False)
    for name, limit in limits.items():
        expr = F.when((parameter == name) & (mean > limit), F.lit(True)).otherwise(expr)
    return F.coalesce(expr, F.lit(False))


def classify_aqi(city_days: DataFrame) -> DataFrame:
    """Adds aqi_category to city-days with a city."""
    return city_days.where(F.col("city").isNotNull()).select(
        *CITY_DAY_KEYS,
        "city_avg_value",
        aqi_category(F.col("city_avg_value"), F.col("parameter")).alias("aqi_category"),
    )


def flag_exceedance(city_days: DataFrame) -> DataFrame:
    """Adds exceeds_who_guideline to city-days with a city."""
    return city_days.where(F.col("city").isNotNull()).select(
        *CITY_DAY_KEYS,
        "city_avg_value",
        exceeds_guideline(F.col("city_avg_value"), F.col("parameter")).alias("exceeds_who_guideline"),
    )


def city_daily_aqi(staging: DataFrame, stations: DataFrame) -> DataFrame:
    """The city-day fact: city_daily plus category and flag, NULL cities dropped."""
    days = city_daily(station_daily(staging, stations)).where(F.col("city").isNotNull())
    mean, parameter = F.col("city_avg_value"), F.col("parameter")
    return days.select(
        *[c for c in schemas.FACT_COLUMNS if c not in ("aqi_category", "exceeds_who_guideline")],
        aqi_category(mean, parameter).alias("aqi_category"),
        exceeds_guideline(mean, parameter).alias("exceeds_who_guideline"),
    )


def _station_activity_core(staging: DataFrame) -> DataFrame:
    # Two hash-aggregate levels: station-day-parameter counts, then per station.
    # Both distinct counts run on the reduced rows and need no Expand.
    per_day = staging.groupBy("location_id", "measurement_date", "parameter").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_day.groupBy("location_id").agg(
        F.min("measurement_date").alias("first_reading_date"),
        F.max("measurement_date").alias("last_reading_date"),
        F.size(F.collect_set("measurement_date")).cast("bigint").alias("active_days"),
        F.size(F.collect_set("parameter")).cast("bigint").alias("parameters_observed"),
        F.sum("n").cast("bigint").alias("total_readings"),
    )


def station_activity(staging: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station with readings: registered attributes, activity span, days, parameters, readings."""
    core = _station_activity_core(staging)
    side = (
        station_rows(stations).select(
            "location_id",
            F.col("name").alias("station_name"),
            F.col("locality").alias("city"),
            "latitude",
            "longitude",
            "parameters",
            "sensor_count",
        )
    )
    return core.join(side, "location_id", "left").select(
        "location_id",
        "station_name",
        "city",
        "latitude",
        "longitude",
        "parameters",
        "sensor_count",
        "first_reading_date",
        "last_reading_date",
        "active_days",
        "parameters_observed",
        "total_readings",
        (F.datediff("last_reading_date", "first_reading_date") + 1).cast("bigint").alias("date_range_days"),
    )


def reliability_tier(
    uptime_ratio: Column, thresholds: tuple[tuple[float, str], ...] = rules.TIER_THRESHOLDS
) -> Column:
    """Tier of the unrounded ratio; a NULL ratio is the lowest tier."""
    expr = None
    for bound, label in thresholds:
        expr = F.when(uptime_ratio >= bound, F.lit(label)) if expr is None else expr.when(
            uptime_ratio >= bound, F.lit(label)
        )
    return expr.otherwise(F.lit(rules.LOWEST_TIER)) if expr is not None else F.lit(rules.LOWEST_TIER)


def uptime_and_tier(activity: DataFrame) -> DataFrame:
    """Adds uptime_pct (1 decimal) and reliability_tier to station activity rows."""
    share = ratio(F.col("active_days"), F.col("date_range_days"))
    return activity.withColumns(
        {
            "uptime_pct": round_half_up(share * F.lit(100.0), 1),
            "reliability_tier": reliability_tier(share),
        }
    )


def dim_stations(staging: DataFrame, stations: DataFrame) -> DataFrame:
    """The station dimension: one row per station with readings (and per matching station row)."""
    return uptime_and_tier(station_activity(staging, stations)).select(*schemas.DIM_COLUMNS)
