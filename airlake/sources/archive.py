"""The per-station daily CSV archive: layout, windows, typing and rejects.

Archive files live at
``locationid={id}/year={YYYY}/month={MM}/location-{id}-{YYYYMMDD}.csv.gz``.
A line belongs to the station and day named by its file, whatever the line
itself says.  Lines are read as text and typed with native expressions; a
line that cannot be typed is quarantined with a reason while the rest of its
file still loads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions import rules
from airlake.functions import text as T
from airlake.functions.once import computed_once

TEXT_COLUMNS = ("file_path",) + schemas.ARCHIVE_TEXT_FIELDS


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def with_file_parts(lines: DataFrame) -> DataFrame:
    """Adds path_location_id and file_date, both read from file_path."""
    return lines.withColumns(
        {
            "path_location_id": T.path_station_id(F.col("file_path")),
            "file_date": T.path_file_date(F.col("file_path")),
        }
    )


def in_file_window(start: dt.date | str, end: dt.date | str) -> Column:
    """Predicate: the file-name date lies in [start, end]."""
    return T.path_file_date(F.col("file_path")).between(F.lit(as_date(start)), F.lit(as_date(end)))


def archive_manifest(
    stations: DataFrame, run_date: dt.date | str, lookback_days: int = rules.LOOKBACK_DAYS
) -> DataFrame:
    """Files one daily run expects: each known station for each day run_date-lookback..run_date.

    Each station row is expanded by a generated date sequence (no join), so the
    work is linear in the number of stations.
    """
    run = F.lit(as_date(run_date))
    days = F.sequence(F.date_sub(run, lookback_days), run)
    ids = stations.select("location_id").where(F.col("location_id").isNotNull()).distinct()
    return ids.select("location_id", F.explode(days).alias("file_date")).select(
        "location_id", "file_date", T.archive_path(F.col("location_id"), F.col("file_date")).alias("file_path")
    )


def read_archive_window(lines: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Archive lines of files dated start..end (by file name), repeats kept, text unchanged."""
    return with_file_parts(lines).where(
        F.col("file_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    )


def _reject_reason() -> Column:
    """Why a line with its typed fields cannot be loaded; an empty number is none."""
    unread = [F.col(f"typed_{n}").isNull() & (F.coalesce(F.col(n), F.lit("")) != "") for n in ("lat", "lon", "value")]
    return (
        F.when(F.col("typed_location_id").isNull(), F.lit("bad_location_id"))
        .when(F.col("typed_sensors_id").isNull(), F.lit("bad_sensors_id"))
        .when(unread[0] | unread[1] | unread[2], F.lit("bad_number"))
    )


def type_archive_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and ``reason`` (NULL when the line parses).

    Typed columns: file_date, typed_location_id, typed_sensors_id, typed_datetime,
    typed_lat, typed_lon, typed_value.
    """
    typed = computed_once(
        lines,
        {
            "typed_location_id": T.parse_integer(F.col("location_id")),
            "typed_sensors_id": T.parse_integer(F.col("sensors_id")),
            "typed_datetime": T.parse_instant(F.col("datetime")),
            "typed_lat": T.parse_number(F.col("lat")),
            "typed_lon": T.parse_number(F.col("lon")),
            "typed_value": T.parse_number(F.col("value")),
        },
    )
    return typed.withColumns({"file_date": T.path_file_date(F.col("file_path")), "reason": _reject_reason()})


def _accepted(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNull())


def parse_archive_rows(lines: DataFrame) -> DataFrame:
    """Lines whose ids are integers and whose numbers are empty or numeric, typed."""
    return _accepted(type_archive_lines(lines)).select(
        "file_path",
        "file_date",
        F.col("typed_location_id").alias("location_id"),
        F.col("typed_sensors_id").alias("sensors_id"),
        "location",
        F.col("typed_datetime").alias("datetime"),
        F.col("typed_lat").alias("lat"),
        F.col("typed_lon").alias("lon"),
        "parameter",
        "units",
        F.col("typed_value").alias("value"),
    )


def raw_readings(lines: DataFrame) -> DataFrame:
    """Accepted lines in the raw readings schema."""
    return parse_archive_rows(lines).select(*schemas.RAW_MEASUREMENT_COLUMNS)


def archive_row_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be typed, text unchanged, with reason bad_location_id,
    bad_sensors_id or bad_number."""
    return type_archive_lines(lines).where(F.col("reason").isNotNull()).select(*TEXT_COLUMNS, "reason")


def accepted_and_rejected(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every line in the raw readings schema, plus ``rejected``: its text and the reason, NULL if accepted.

    Columns named in ``keep`` come first, unchanged.
    """
    typed = type_archive_lines(lines)
    readings = [F.col(f"typed_{n}" if f"typed_{n}" in typed.columns else n).alias(n) for n in schemas.RAW_MEASUREMENT_COLUMNS]
    rejected = F.when(F.col("reason").isNotNull(), F.struct(*TEXT_COLUMNS, "reason"))
    return typed.select(*keep, *readings, rejected.alias("rejected"))


def restrict_to_known_stations(lines: DataFrame, station_ids: DataFrame) -> DataFrame:
    """Lines of files whose path names a known station (a semi-join on the path's id)."""
    ids = station_ids.select(F.col("location_id").alias("known_id"))
    return lines.join(
        ids, T.path_station_id(lines["file_path"]) == ids["known_id"], "left_semi"
    )


def load_summary(accepted: DataFrame) -> DataFrame:
    """Rows and non-empty files loaded per station (from file_path) plus a total row.

    Accepted rows are first folded to one row per file, then per station, so
    the total adds up stations, not rows. An empty load has a total of 0.
    """
    per_file = accepted.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
    per_file = per_file.withColumn("location_id", T.path_station_id(F.col("file_path")))
    rows = F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_loaded")
    files = F.count(F.lit(1)).cast("bigint").alias("files_loaded")
    stations = per_file.groupBy("location_id").agg(rows, files)
    total = stations.agg(
        F.lit(None).cast("bigint").alias("location_id"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum("files_loaded"), F.lit(0)).cast("bigint").alias("files_loaded"),
    )
    return stations.where(F.col("location_id").isNotNull()).unionByName(total)


def archive_file_status(manifest: DataFrame, listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Account for each expected file: missing, listed but without lines ('empty'), or loaded.

    Listing and lines are cut to the manifest's date span before the joins, so
    only the window's files are aggregated.
    """
    span = manifest.agg(F.min("file_date").alias("lo"), F.max("file_date").alias("hi")).first()
    if span is None or span["lo"] is None:
        window_lines, window_listing = lines.limit(0), listing.limit(0)
    else:
        window_lines = lines.where(in_file_window(span["lo"], span["hi"]))
        window_listing = listing.where(in_file_window(span["lo"], span["hi"]))
    per_file = (
        type_archive_lines(window_lines)
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(F.col("reason").isNull()).alias("rows_accepted"),
        )
    )
    listed = window_listing.select("file_path", "size_bytes", F.lit(True).alias("in_listing")).dropDuplicates(
        ["file_path"]
    )
    joined = manifest.join(listed, "file_path", "left").join(per_file, "file_path", "left")
    line_count = F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
    listed_flag = F.coalesce(F.col("in_listing"), F.lit(False))
    return joined.select(
        "location_id",
        "file_date",
        "file_path",
        listed_flag.alias("listed"),
        "size_bytes",
        line_count.alias("line_count"),
        F.coalesce(F.col("rows_accepted"), F.lit(0)).cast("bigint").alias("rows_accepted"),
        F.when(~listed_flag & (line_count == 0), F.lit("missing"))
        .when(line_count == 0, F.lit("empty"))
        .otherwise(F.lit("loaded"))
        .alias("status"),
    )


def read_archive_files(
    spark: SparkSession,
    root: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    skip_corrupt_files: bool = False,
) -> DataFrame:
    """Read gzip CSV archive files under ``root`` into archive lines (file_path + text fields).

    The header must match the nine archive columns (a file with other headers
    raises).  Short lines keep NULL in their missing fields and extra fields
    are ignored.  With ``start``/``end`` the year=/month= folders outside the
    range are pruned before listing files, and files are kept by the date in
    their name.  Corrupt files raise unless ``skip_corrupt_files``.
    """
    reader = (
        spark.read.schema(schemas.ARCHIVE_CSV)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .option("basePath", root)
        .option("pathGlobFilter", "*.csv.gz")
        .option("ignoreCorruptFiles", skip_corrupt_files)
    )
    pattern = f"{root.rstrip('/')}/locationid=*/year=*/month=*"
    df = reader.csv(pattern)
    relative = F.regexp_extract(F.col("_metadata.file_path"), r"(locationid=[^/]+/year=[^/]+/month=[^/]+/[^/]+)$", 1)
    df = df.withColumn("file_path", relative)
    if start is not None and end is not None:
        lo, hi = as_date(start), as_date(end)
        month_key = F.col("year").cast("int") * 100 + F.col("month").cast("int")
        df = df.where(month_key.between(lo.year * 100 + lo.month, hi.year * 100 + hi.month)).where(
            in_file_window(lo, hi)
        )
    return df.select(*TEXT_COLUMNS)
