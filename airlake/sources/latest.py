"""Responses of the latest-readings endpoint, exploded into reading records.

Bodies are parsed into VARIANT, so records keep whatever shape they had; a
failed, truncated or non-object response yields nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions import json as J

OK_STATUS = 200


def latest_records(responses: DataFrame) -> DataFrame:
    """One row per JSON-object element of ``results`` of each successful response.

    Columns: poll_id, location_id (the polled station), polled_at, position
    (0-based index in results) and record (VARIANT).
    """
    bodies = J.with_parsed(responses.where(F.col("status") == OK_STATUS), F.col("body"), "_document")
    # A list has no field of that name, so only an object can give results.
    results = F.try_variant_get("_document", "$.results", "array<variant>")
    parsed = bodies.select("poll_id", "location_id", "polled_at", results.alias("results"))
    return (
        parsed.select("poll_id", "location_id", "polled_at", F.posexplode("results").alias("position", "record"))
        .where(J.is_object(F.col("record")))
        .withColumn("position", F.col("position").cast("int"))
    )


def read_latest_responses(responses: DataFrame) -> DataFrame:
    """poll_id, location_id, polled_at, position and the record as JSON text."""
    return latest_records(responses).select(
        "poll_id", "location_id", "polled_at", "position", F.to_json("record").alias("record")
    )


QUIET_AFTER_HOURS = 24.0


def station_freshness(responses: DataFrame, quiet_after_hours: float = QUIET_AFTER_HOURS) -> DataFrame:
    """Per polled station: polls, last poll, newest reading it reported, and the lag.

    Failed and empty polls count as polls. A reading's time is its datetime.utc
    (or a bare datetime string). A station is quiet when its newest reading is
    more than ``quiet_after_hours`` older than its last poll, or when it has
    reported none: the poller asks in vain or republishes an old reading.
    """
    when = J.field(F.col("record"), "$.datetime")
    reading_time = F.when(J.is_object(when), J.as_instant(J.field(when, "$.utc"))).otherwise(J.as_instant(when))
    polled = responses.groupBy("location_id").agg(
        F.count_distinct("poll_id").alias("polls"), F.max("polled_at").alias("last_polled_at")
    )
    newest = latest_records(responses).groupBy("location_id").agg(F.max(reading_time).alias("latest_reading_utc"))
    lag_hours = (F.col("last_polled_at").cast("double") - F.col("latest_reading_utc").cast("double")) / 3600.0
    return polled.join(newest, "location_id", "left").select(
        "location_id",
        "polls",
        "last_polled_at",
        "latest_reading_utc",
        F.round(lag_hours, 1).alias("lag_hours"),
        F.coalesce(lag_hours > quiet_after_hours, F.lit(True)).alias("quiet"),
    )


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Latest-readings responses saved one file per poll under ``location_id=<id>/`` folders.

    Gives the landed responses' columns: the folder names the polled station,
    the file's modification time is the poll time, a file is a status-200
    body, and the poll id is a hash of the file path.
    """
    files = spark.read.text(path, wholetext=True)
    station = F.regexp_extract(F.col("_metadata.file_path"), r"location_id=([0-9]+)/", 1)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("poll_id"),
        station.try_cast("bigint").alias("location_id"),
        F.col("_metadata.file_modification_time").alias("polled_at"),
        F.lit(OK_STATUS).alias("status"),
        F.col("value").alias("body"),
    )
