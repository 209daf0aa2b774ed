"""Station metadata: explode fetched pages into records and flatten them.

A station list arrives as pages of nested records (up to 1,000 per page).
Everything here is a projection or an explode, so it runs per row with no
shuffle; only ``station_ids`` and ``limit_stations`` deduplicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def station_records(pages: DataFrame) -> DataFrame:
    """One row per element of ``results``: page, 0-based position, record.

    A page whose results are NULL (a failed fetch) or empty adds nothing; a
    station listed on two pages gives two rows.
    """
    return pages.select(
        "page", F.posexplode("results").alias("position", "record")
    ).select("page", F.col("position").cast("int").alias("position"), "record")


def read_station_pages(pages: DataFrame) -> DataFrame:
    """page, position and id of every station record on every page."""
    return station_records(pages).select("page", "position", F.col("record.id").alias("id"))


def _flat_columns(record: Column) -> list[Column]:
    return [
        record["id"].alias("location_id"),
        record["name"].alias("name"),
        record["locality"].alias("locality"),
        record["timezone"].alias("timezone"),
        F.coalesce(record["is_mobile"], F.lit(False)).alias("is_mobile"),
        F.coalesce(record["is_monitor"], F.lit(False)).alias("is_monitor"),
        record["coordinates"]["latitude"].alias("latitude"),
        record["coordinates"]["longitude"].alias("longitude"),
    ]


def _json_list_item(text: Column) -> Column:
    # JSON text of one string (quoted and escaped) or null, taken out of a one-element array.
    return F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)


def _sensor_columns(record: Column) -> list[Column]:
    sensors = F.coalesce(record["sensors"], F.array())
    names = F.transform(sensors, lambda s: _json_list_item(s["parameter"]["name"]))
    return [
        # Elements joined with a comma and one space: ["pm25", "o3", "pm25"].
        F.concat(F.lit("["), F.array_join(names, ", "), F.lit("]")).alias("parameters"),
        F.size(sensors).cast("bigint").alias("sensor_count"),
    ]


def flatten_stations(records: DataFrame) -> DataFrame:
    """Station attribute columns; absent flags are false, absent positions NULL."""
    r = F.col("record")
    return records.select("page", "position", *_flat_columns(r))


def summarize_sensors(records: DataFrame) -> DataFrame:
    """parameters (JSON list of each sensor's parameter name) and sensor_count per record."""
    r = F.col("record")
    return records.select("page", "position", r["id"].alias("location_id"), *_sensor_columns(r))


def station_table(records: DataFrame) -> DataFrame:
    """Rows of the raw station table: one per record, repeats kept."""
    r = F.col("record")
    return records.select(*_flat_columns(r), *_sensor_columns(r))


def station_ids(stations: DataFrame) -> DataFrame:
    """Distinct non-null station ids of a station table."""
    return stations.select("location_id").where(F.col("location_id").isNotNull()).distinct()


def limit_stations(stations: DataFrame, n: int | None = 20) -> DataFrame:
    """The n smallest distinct station ids (all of them when n is 0 or None)."""
    ids = station_ids(stations)
    if not n:
        return ids
    # Top-n is a bounded take-ordered, not a global sort.
    return ids.orderBy("location_id").limit(n)


def read_station_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Station pages fetched as JSON files (one page object per file) in the landed-pages shape.

    Each file holds ``{"meta": {"page": n, "found": m}, "results": [...]}``;
    the page number and count come from ``meta`` and the fetch time from the
    file's modification time.  A file without ``results`` yields a page with
    NULL results, which adds no records.
    """
    from pyspark.sql.types import LongType, StructField, StructType

    from airlake import schemas

    meta = StructType([StructField("page", LongType()), StructField("found", LongType())])
    page_schema = StructType([StructField("meta", meta), StructField("results", schemas.STATION_PAGES["results"].dataType)])
    raw = spark.read.schema(page_schema).option("multiLine", True).json(path)
    return raw.select(
        F.col("meta.page").alias("page"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("meta.found").alias("found"),
        "results",
    )
