"""Explicit schemas of the landed inputs and of every table the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---- landed inputs ---------------------------------------------------------

SENSOR_PARAMETER = _schema(
    ("id", LongType()), ("name", StringType()), ("units", StringType()), ("display_name", StringType())
)
SENSOR = _schema(("id", LongType()), ("name", StringType()), ("parameter", SENSOR_PARAMETER))
COORDINATES = _schema(("latitude", DoubleType()), ("longitude", DoubleType()))
STATION_RECORD = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("locality", StringType()),
    ("timezone", StringType()),
    ("is_mobile", BooleanType()),
    ("is_monitor", BooleanType()),
    ("coordinates", COORDINATES),
    ("sensors", ArrayType(SENSOR)),
)
STATION_PAGES = _schema(
    ("page", LongType()),
    ("fetched_at", TimestampType()),
    ("found", LongType()),
    ("results", ArrayType(STATION_RECORD)),
)

# One data line of an archive CSV file, every field as text.
ARCHIVE_TEXT_FIELDS = (
    "location_id",
    "sensors_id",
    "location",
    "datetime",
    "lat",
    "lon",
    "parameter",
    "units",
    "value",
)
ARCHIVE_CSV = _schema(*[(name, StringType()) for name in ARCHIVE_TEXT_FIELDS])
ARCHIVE_ROWS = _schema(("file_path", StringType()), *[(name, StringType()) for name in ARCHIVE_TEXT_FIELDS])
ARCHIVE_LISTING = _schema(("file_path", StringType()), ("size_bytes", LongType()), ("modified_at", TimestampType()))

LATEST_RESPONSES = _schema(
    ("poll_id", LongType()),
    ("location_id", LongType()),
    ("polled_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

# A record of the readings topic as a broker delivers it (the Kafka source schema).
TOPIC_MESSAGES = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestamp_type", IntegerType()),
)

# ---- tables the jobs write -------------------------------------------------

RAW_LOCATIONS = _schema(
    ("location_id", LongType()),
    ("name", StringType()),
    ("locality", StringType()),
    ("timezone", StringType()),
    ("is_mobile", BooleanType()),
    ("is_monitor", BooleanType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("parameters", StringType()),
    ("sensor_count", LongType()),
)

RAW_MEASUREMENTS = _schema(
    ("location_id", LongType()),
    ("sensors_id", LongType()),
    ("location", StringType()),
    ("datetime", TimestampType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("parameter", StringType()),
    ("units", StringType()),
    ("value", DoubleType()),
)
RAW_MEASUREMENT_COLUMNS = tuple(f.name for f in RAW_MEASUREMENTS.fields)

ARCHIVE_REJECTS = _schema(
    ("file_path", StringType()),
    *[(name, StringType()) for name in ARCHIVE_TEXT_FIELDS],
    ("reason", StringType()),
)

RAW_MEASUREMENTS_STREAM = _schema(
    ("location_id", LongType()),
    ("sensors_id", LongType()),
    ("value", DoubleType()),
    ("datetime_utc", TimestampType()),
    ("datetime_local", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("produced_at", TimestampType()),
    ("consumed_at", TimestampType()),
)
STREAM_COLUMNS = tuple(f.name for f in RAW_MEASUREMENTS_STREAM.fields)

STAGING_MEASUREMENTS = _schema(
    ("location_id", LongType()),
    ("sensors_id", LongType()),
    ("location", StringType()),
    ("measurement_datetime", TimestampType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("parameter", StringType()),
    ("units", StringType()),
    ("value", DoubleType()),
    ("value_normalized", DoubleType()),
    ("measurement_date", DateType()),
    ("measurement_hour", LongType()),
    ("day_of_week", LongType()),
)
STAGING_COLUMNS = tuple(f.name for f in STAGING_MEASUREMENTS.fields)

FCT_CITY_DAILY_AQI = _schema(
    ("city", StringType()),
    ("measurement_date", DateType()),
    ("parameter", StringType()),
    ("city_avg_value", DoubleType()),
    ("city_max_value", DoubleType()),
    ("city_min_value", DoubleType()),
    ("station_count", LongType()),
    ("total_readings", LongType()),
    ("avg_coverage_pct", DoubleType()),
    ("city_latitude", DoubleType()),
    ("city_longitude", DoubleType()),
    ("aqi_category", StringType()),
    ("exceeds_who_guideline", BooleanType()),
)
FACT_COLUMNS = tuple(f.name for f in FCT_CITY_DAILY_AQI.fields)

DIM_STATIONS = _schema(
    ("location_id", LongType()),
    ("station_name", StringType()),
    ("city", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("parameters", StringType()),
    ("sensor_count", LongType()),
    ("first_reading_date", DateType()),
    ("last_reading_date", DateType()),
    ("active_days", LongType()),
    ("parameters_observed", LongType()),
    ("total_readings", LongType()),
    ("date_range_days", LongType()),
    ("uptime_pct", DoubleType()),
    ("reliability_tier", StringType()),
)
DIM_COLUMNS = tuple(f.name for f in DIM_STATIONS.fields)

CHECK_RESULTS = _schema(
    ("table_name", StringType()),
    ("column_name", StringType()),
    ("check_name", StringType()),
    ("violations", LongType()),
    ("passed", BooleanType()),
)
