"""Merge stream readings into the batch readings before cleaning.

Stream rows carry ids, value, time and position but no parameter, units or
station name.  Each sensor's latest batch reading supplies them: a per-sensor
aggregate (one row per station-sensor, the size of the sensor inventory) that
the stream rows join on (location_id, sensors_id).  Stream rows whose sensor
never appears in the batch are set aside by an anti-join on the same key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airlake import schemas
from airlake.functions import rules
from airlake.operators.staging import (
    DATED_KEYS,
    conform_readings,
    deal_by_date,
    deduplicate,
    filter_valid_readings,
    with_dated_columns,
)

SENSOR_KEYS = ("location_id", "sensors_id")
MERGED_STAGING = StructType([*schemas.STAGING_MEASUREMENTS.fields, StructField("source", StringType())])
SOURCE_BATCH = "batch"
SOURCE_STREAM = "stream"


def latest_sensor_attributes(raw: DataFrame) -> DataFrame:
    """Per (location_id, sensors_id): parameter, units, location of its latest dated reading.

    Ties on the time go to the greatest (parameter, units, location), NULL lowest.
    """
    latest = F.max(F.struct("datetime", "parameter", "units", "location")).alias("_latest")
    return (
        raw.where(F.col("datetime").isNotNull() & F.col("location_id").isNotNull() & F.col("sensors_id").isNotNull())
        .groupBy(*SENSOR_KEYS)
        .agg(latest)
        .select(*SENSOR_KEYS, "_latest.parameter", "_latest.units", "_latest.location")
    )


def match_stream_sensors(stream: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every stream row once, with its sensor's parameter, units and location, and whether the sensor is known.

    ``attributes`` is what ``latest_sensor_attributes`` gives.
    """
    return stream.join(attributes.withColumn("_known", F.lit(True)), list(SENSOR_KEYS), "left").select(
        *schemas.STREAM_COLUMNS, "parameter", "units", "location", F.col("_known").isNotNull().alias("resolved")
    )


def resolve_stream_sensors(stream: DataFrame, raw: DataFrame) -> DataFrame:
    """Stream rows with the parameter, units and location of their sensor's latest batch reading.

    Both sides grow with the network, and Spark guesses the parsed messages at a small part of
    their size, so the join is a merge join: neither side is ever collected to be broadcast.
    """
    attributes = latest_sensor_attributes(raw).hint("merge")
    return stream.join(attributes, list(SENSOR_KEYS), "inner").select(
        *schemas.STREAM_COLUMNS, "parameter", "units", "location"
    )


def unresolved_stream_rows(stream: DataFrame, raw: DataFrame) -> DataFrame:
    """Stream rows whose sensor has no dated batch reading (NULL ids included)."""
    attributes = latest_sensor_attributes(raw).select(*SENSOR_KEYS)
    return stream.join(attributes, list(SENSOR_KEYS), "left_anti").select(*schemas.STREAM_COLUMNS)


def as_raw_readings(resolved: DataFrame) -> DataFrame:
    """Resolved stream readings in the schema of batch readings."""
    return resolved.select(
        "location_id",
        "sensors_id",
        "location",
        F.col("datetime_utc").alias("datetime"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        "parameter",
        "units",
        "value",
    )


def union_sources(raw: DataFrame, resolved: DataFrame) -> DataFrame:
    """Batch readings and resolved stream readings in the batch schema, tagged by source."""
    batch = raw.select(*schemas.RAW_MEASUREMENT_COLUMNS, F.lit(SOURCE_BATCH).alias("source"))
    return batch.unionByName(as_raw_readings(resolved).withColumn("source", F.lit(SOURCE_STREAM)))


def clean_merged_readings(
    merged: DataFrame,
    factors: Mapping[str, float] = rules.PPM_TO_UGM3,
    value_range: tuple[float, float] = rules.VALID_VALUE_RANGE,
) -> DataFrame:
    """Staging rows plus source from tagged readings: batch beats stream on the same key.

    The rows come dealt out for a table partitioned by date.
    """
    valid = filter_valid_readings(conform_readings(merged, keep=("source",)), "measurement_datetime", value_range)
    ranked = deal_by_date(valid.withColumn("_is_batch", F.col("source") == SOURCE_BATCH))
    single = deduplicate(ranked, DATED_KEYS, ("_is_batch", "sensors_id", "value"))
    return with_dated_columns(single, factors).select(*schemas.STAGING_COLUMNS, "source")


def staging_with_stream(raw: DataFrame, stream: DataFrame) -> DataFrame:
    """Clean batch and resolved stream readings together into staging rows with a source column."""
    return clean_merged_readings(union_sources(raw, resolve_stream_sensors(stream, raw)))
