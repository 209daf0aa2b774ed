"""Clean raw readings into staging: conform, range filter, unit conversion,
UTC time parts and one reading per station, parameter and instant.

The chain is per-row until ``deduplicate``, which is a single hash shuffle on
(location_id, parameter, instant).  Deduplication is an aggregation that keeps
the maximum of an ordered struct, so map-side partial aggregation collapses
repeated lines before they cross the network and the survivor never depends
on input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions import rules

DEDUP_KEYS = ("location_id", "parameter", "measurement_datetime")
DEALT_BY, STATION_SHARES = ("measurement_date", "station_share"), 64
# The same readings as DEDUP_KEYS tell apart, in the order of a dated table's files: the sort that finds
# duplicates also serves the write.
DATED_KEYS = ("measurement_date", "parameter", "station_share", "location_id", "measurement_datetime")


def conform_readings(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Staging names: datetime -> measurement_datetime, lat/lon -> latitude/longitude.

    Columns named in ``keep`` are carried along after the staging columns.
    """
    return raw.select(
        "location_id",
        "sensors_id",
        "location",
        F.col("datetime").cast("timestamp").alias("measurement_datetime"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "parameter",
        "units",
        "value",
        *keep,
    )


def valid_reading(
    time_col: str = "datetime",
    value_col: str = "value",
    value_range: tuple[float, float] = rules.VALID_VALUE_RANGE,
) -> Column:
    """A time is present and lo <= raw value < hi (NaN and NULL fail)."""
    lo, hi = value_range
    value = F.col(value_col)
    return F.col(time_col).isNotNull() & value.isNotNull() & (value >= lo) & (value < hi)


def filter_valid_readings(
    df: DataFrame,
    time_col: str = "datetime",
    value_range: tuple[float, float] = rules.VALID_VALUE_RANGE,
) -> DataFrame:
    """Keep rows with a time and a raw value in range, tested before any conversion."""
    return df.where(valid_reading(time_col, "value", value_range))


def normalized_value(factors: Mapping[str, float] = rules.PPM_TO_UGM3) -> Column:
    """value converted from ppm with the factor table; anything else passes through."""
    expr = None
    for parameter, factor in factors.items():
        hit = (F.col("units") == "ppm") & (F.col("parameter") == parameter)
        expr = F.when(hit, F.col("value") * F.lit(factor)) if expr is None else expr.when(
            hit, F.col("value") * F.lit(factor)
        )
    return F.col("value") if expr is None else expr.otherwise(F.col("value"))


def normalize_units(df: DataFrame, factors: Mapping[str, float] = rules.PPM_TO_UGM3) -> DataFrame:
    """Adds value_normalized; units keeps its original text."""
    return df.withColumn("value_normalized", normalized_value(factors))


def add_time_dims(df: DataFrame, time_col: str = "measurement_datetime") -> DataFrame:
    """Adds UTC measurement_date, measurement_hour (0-23) and day_of_week (Sunday 1)."""
    ts = F.col(time_col)
    return df.withColumns(
        {
            "measurement_date": F.to_date(ts),
            "measurement_hour": F.hour(ts).cast("bigint"),
            "day_of_week": F.dayofweek(ts).cast("bigint"),
        }
    )


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    preference: Sequence[str],
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``preference`` values, in order.

    Remaining columns break exact ties, so the result is deterministic.  The
    max-of-struct aggregation combines map-side before the shuffle.  Rows that were already
    dealt out by columns which follow from the keys are not shuffled again when ``dealt_by``
    names these.
    """
    grouped = (*dealt_by, *[k for k in keys if k not in dealt_by])
    others = [c for c in df.columns if c not in grouped and c not in preference]
    best = F.max(F.struct(*[F.col(c) for c in (*preference, *others)])).alias("_best")
    return df.groupBy(*grouped).agg(best).select(
        *grouped, *[F.col(f"_best.{c}").alias(c) for c in (*preference, *others)]
    ).select(*df.columns)


def deal_by_date(df: DataFrame, time_col: str = "measurement_datetime") -> DataFrame:
    """Readings dealt out by UTC date and a share of the stations: measurement_date and station_share.

    All readings of a station and day meet in one task, so duplicates are found and a table
    partitioned by date is written without another shuffle. Large dates are split by station.
    """
    share = F.pmod(F.hash("location_id"), F.lit(STATION_SHARES))
    return df.withColumns({"measurement_date": F.to_date(time_col), "station_share": share}).repartition(*DEALT_BY)


def with_dated_columns(dealt: DataFrame, factors: Mapping[str, float] = rules.PPM_TO_UGM3) -> DataFrame:
    """Adds what staging has besides to readings that ``deal_by_date`` gave their date.

    The date stays the column that they are sorted by, so writing them needs no other sort.
    """
    return add_time_dims(normalize_units(dealt, factors).withColumnRenamed("measurement_date", "_date")).withColumn(
        "measurement_date", F.col("_date")
    )


def deduplicate_readings(filtered: DataFrame, time_col: str = "datetime") -> DataFrame:
    """One reading per (location_id, parameter, time): largest sensors_id, then largest value."""
    return deduplicate(filtered, ("location_id", "parameter", time_col), ("sensors_id", "value"))


def clean_readings(
    raw: DataFrame,
    factors: Mapping[str, float] = rules.PPM_TO_UGM3,
    value_range: tuple[float, float] = rules.VALID_VALUE_RANGE,
    by_date: bool = False,
) -> DataFrame:
    """Raw readings -> staging rows (the staging table's columns, in order).

    Converted values and time parts follow from the other columns, so they are added to the
    rows that stay. With ``by_date`` the rows come dealt out for a table partitioned by date.
    """
    valid = filter_valid_readings(conform_readings(raw), "measurement_datetime", value_range)
    if by_date:
        single = deduplicate(deal_by_date(valid), DATED_KEYS, ("sensors_id", "value"))
        return with_dated_columns(single, factors).select(*schemas.STAGING_COLUMNS)
    single = deduplicate_readings(valid, "measurement_datetime")
    return add_time_dims(normalize_units(single, factors)).select(*schemas.STAGING_COLUMNS)


def station_unit_mix(raw: DataFrame) -> DataFrame:
    """Per station and parameter: the distinct units its raw readings were reported in.

    A station that switches units (ppm to ppb, a Greek mu for the micro sign)
    breaks conversions silently; this lists units_seen, the units joined in
    code-point order (NULL when none was given), and the readings.  Readings are counted per unit first,
    so the set is built over a handful of rows per station-parameter.
    """
    per_unit = raw.groupBy("location_id", "parameter", "units").agg(F.count(F.lit(1)).alias("n"))
    return per_unit.groupBy("location_id", "parameter").agg(
        F.count("units").alias("units_seen"),
        F.when(F.count("units") > 0, F.array_join(F.array_sort(F.collect_list("units")), ", ")).alias("units"),
        F.sum("n").cast("bigint").alias("readings"),
    )
