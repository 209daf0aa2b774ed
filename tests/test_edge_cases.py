"""Hand-computed cases for cleaning, the fact, the dimension and station/archive ingest."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators import marts, staging
from airlake.sources import archive, stations

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).astimezone(UTC).replace(tzinfo=None)


def raw_rows(spark, rows):
    """rows: (location_id, sensors_id, datetime text, parameter, units, value)."""
    full = [(loc, sid, f"station-{loc}", ts(t) if t else None, 20.0, -100.0, p, u, v) for loc, sid, t, p, u, v in rows]
    return spark.createDataFrame(full, schemas.RAW_MEASUREMENTS)


def staged(spark, rows):
    return {(r.parameter, r.units, r.value): r for r in staging.clean_readings(raw_rows(spark, rows)).collect()}


def test_ppm_gases_are_converted(spark):
    rows = [(1, i, f"2024-01-06T0{i}:00:00+00:00", p, "ppm", v) for i, (p, v) in enumerate(
        [("co", 0.5), ("no2", 0.02), ("so2", 0.01), ("o3", 0.05), ("no", 0.01), ("nox", 0.03)])]
    out = {r.parameter: r.value_normalized for r in staging.clean_readings(raw_rows(spark, rows)).collect()}
    expected = {"co": 572.5, "no2": 37.6, "so2": 26.2, "o3": 98.0, "no": 12.3, "nox": 56.4}
    assert out == pytest.approx(expected)


def test_other_units_pass_through(spark):
    rows = [
        (1, 1, "2024-01-06T00:00:00Z", "no2", "ppb", 20.0),
        (1, 2, "2024-01-06T01:00:00Z", "pm25", "ppm", 3.0),
        (1, 3, "2024-01-06T02:00:00Z", "co", "PPM", 1.0),
        (1, 4, "2024-01-06T03:00:00Z", "co", "ppm", 9999.0),
    ]
    out = {r.parameter + r.units: r.value_normalized for r in staging.clean_readings(raw_rows(spark, rows)).collect()}
    assert out == pytest.approx({"no2ppb": 20.0, "pm25ppm": 3.0, "coPPM": 1.0, "coppm": 11448855.0})


def test_range_filter_on_raw_value(spark):
    rows = [
        (1, 1, "2024-01-06T00:00:00Z", "pm25", "µg/m³", 0.0),
        (1, 1, "2024-01-06T01:00:00Z", "pm25", "µg/m³", 9999.99),
        (1, 1, "2024-01-06T02:00:00Z", "pm25", "µg/m³", 10000.0),
        (1, 1, "2024-01-06T03:00:00Z", "pm25", "µg/m³", -0.1),
        (1, 1, "2024-01-06T04:00:00Z", "pm25", "µg/m³", None),
        (1, 1, "2024-01-06T05:00:00Z", "pm25", "µg/m³", float("nan")),
        (1, 1, "2024-01-06T06:00:00Z", "temperature", "c", -3.0),
        (1, 1, None, "pm25", "µg/m³", 5.0),
    ]
    kept = sorted(r.value for r in staging.clean_readings(raw_rows(spark, rows)).collect())
    assert kept == [0.0, 9999.99]


def test_time_parts_are_utc(spark):
    rows = [(1, 1, "2024-01-06T20:00:00-06:00", "pm25", "µg/m³", 1.0)]
    (row,) = staging.clean_readings(raw_rows(spark, rows)).collect()
    assert (row.measurement_date, row.measurement_hour, row.day_of_week) == (dt.date(2024, 1, 7), 2, 1)


def test_dedup_prefers_higher_sensor_then_value(spark):
    rows = [
        (1, 100, "2024-01-06T00:00:00Z", "pm25", "µg/m³", 9.0),
        (1, 150, "2024-01-06T00:00:00Z", "pm25", "µg/m³", 3.0),
        (2, 7, "2024-01-06T00:00:00Z", "pm25", "µg/m³", 5.0),
        (2, 7, "2024-01-06T00:00:00Z", "pm25", "µg/m³", 0.5),
    ]
    out = {r.location_id: (r.sensors_id, r.value) for r in staging.clean_readings(raw_rows(spark, rows)).collect()}
    assert out == {1: (150, 3.0), 2: (7, 5.0)}


def test_dedup_ignores_input_order(spark):
    rows = [(1, s, "2024-01-06T00:00:00Z", "pm25", "µg/m³", float(v)) for s in (1, 2, 3) for v in (1, 2, 3)]
    forward = raw_rows(spark, rows)
    backward = raw_rows(spark, list(reversed(rows))).repartition(3)
    a = staging.deduplicate_readings(forward).collect()
    b = staging.deduplicate_readings(backward).collect()
    assert a == b and [(r.sensors_id, r.value) for r in a] == [(3, 3.0)]


def station_df(spark, rows):
    """rows: (location_id, name, locality)."""
    full = [(i, n, c, "UTC", False, False, 20.0, -100.0, "[]", 0) for i, n, c in rows]
    return spark.createDataFrame(full, schemas.RAW_LOCATIONS)


def staging_df(spark, rows, filtered=True):
    """rows: (location_id, instant text, parameter, value, latitude, longitude)."""
    raw = spark.createDataFrame(
        [(loc, 1, "s", ts(t), lat, lon, p, "µg/m³", v) for loc, t, p, v, lat, lon in rows], schemas.RAW_MEASUREMENTS
    )
    if filtered:
        return staging.clean_readings(raw)
    # Staging rows as they reach the marts, without the range filter.
    return staging.add_time_dims(staging.normalize_units(staging.conform_readings(raw))).select(*schemas.STAGING_COLUMNS)


def test_city_mean_is_mean_of_station_means(spark):
    rows = [
        (1, "2024-01-06T00:00:00Z", "pm25", 10.0, 20.0, -100.0),
        (1, "2024-01-06T01:00:00Z", "pm25", 20.0, 20.0, -100.0),
        (1, "2024-01-06T02:00:00Z", "pm25", 30.0, 20.0, -100.0),
        (2, "2024-01-06T00:00:00Z", "pm25", 40.0, 22.0, -102.0),
    ]
    fact = marts.city_daily_aqi(staging_df(spark, rows), station_df(spark, [(1, "A", "X"), (2, "B", "X")]))
    (r,) = fact.collect()
    assert (r.city_avg_value, r.city_min_value, r.city_max_value) == (30.0, 10.0, 40.0)
    assert (r.station_count, r.total_readings, r.avg_coverage_pct) == (2, 4, 8.3)
    assert (r.city_latitude, r.city_longitude) == (21.0, -101.0)
    assert (r.aqi_category, r.exceeds_who_guideline) == ("Unhealthy for Sensitive Groups", True)


def test_moving_station_weighs_per_position(spark):
    rows = [
        (1, "2024-01-06T00:00:00Z", "pm25", 10.0, 20.0, -100.0),
        (1, "2024-01-06T01:00:00Z", "pm25", 20.0, 20.0, -100.0),
        (1, "2024-01-06T02:00:00Z", "pm25", 60.0, 21.0, -100.0),
    ]
    (r,) = marts.city_daily_aqi(staging_df(spark, rows), station_df(spark, [(1, "A", "X")])).collect()
    assert (r.city_avg_value, r.station_count, r.total_readings) == (37.5, 1, 3)


def test_unknown_station_and_null_city_give_no_fact_row(spark):
    rows = [(5, "2024-01-06T00:00:00Z", "pm25", 10.0, 20.0, -100.0), (6, "2024-01-06T00:00:00Z", "pm25", 10.0, 20.0, -100.0)]
    fact = marts.city_daily_aqi(staging_df(spark, rows), station_df(spark, [(6, "B", None)]))
    assert fact.count() == 0


@pytest.mark.parametrize(
    "parameter,mean,category,flag",
    [
        ("pm25", 15.0, "Good", False),
        ("pm25", 15.004, "Good", False),
        ("pm25", 15.01, "Moderate", True),
        ("pm25", 25.0, "Moderate", True),
        ("pm25", 50.0, "Unhealthy for Sensitive Groups", True),
        ("pm25", 100.0, "Unhealthy", True),
        ("pm25", 250.0, "Very Unhealthy", True),
        ("pm25", 250.01, "Hazardous", True),
        ("pm10", 45.0, "Good", False),
        ("pm10", 100.0, "Moderate", True),
        ("pm10", 150.0, "Unhealthy for Sensitive Groups", True),
        ("pm10", 900.0, "Unhealthy", True),
        ("no2", 25.0, None, False),
        ("no2", 25.01, None, True),
        ("o3", 100.0, None, False),
        ("o3", 100.01, None, True),
        ("co", 99999.0, None, False),
    ],
)
def test_bands_and_flags_read_rounded_mean(spark, parameter, mean, category, flag):
    rows = [(1, "2024-01-06T00:00:00Z", parameter, mean, 20.0, -100.0)]
    (r,) = marts.city_daily_aqi(staging_df(spark, rows, filtered=False), station_df(spark, [(1, "A", "X")])).collect()
    assert (r.aqi_category, r.exceeds_who_guideline) == (category, flag)


def activity_df(spark, rows):
    cols = "location_id bigint, active_days bigint, date_range_days bigint"
    return spark.createDataFrame(rows, cols)


def test_uptime_and_tiers(spark):
    out = {
        r.location_id: (r.uptime_pct, r.reliability_tier)
        for r in marts.uptime_and_tier(
            activity_df(spark, [(1, 9, 10), (2, 7, 10), (3, 6, 10), (4, 1, 1), (5, 2249, 2500), (6, 0, 0)])
        ).collect()
    }
    assert out == {
        1: (90.0, "High"),
        2: (70.0, "Medium"),
        3: (60.0, "Low"),
        4: (100.0, "High"),
        5: (90.0, "Medium"),
        6: (None, "Low"),
    }


def test_dimension_keeps_unknown_stations_with_null_metadata(spark):
    rows = [(9, "2024-01-06T00:00:00Z", "pm25", 1.0, 20.0, -100.0), (9, "2024-01-08T00:00:00Z", "pm10", 1.0, 20.0, -100.0)]
    (r,) = marts.dim_stations(staging_df(spark, rows), station_df(spark, [(1, "A", "X")])).collect()
    assert (r.location_id, r.station_name, r.city) == (9, None, None)
    assert (r.active_days, r.parameters_observed, r.date_range_days, r.total_readings) == (2, 2, 3, 2)
    assert (r.uptime_pct, r.reliability_tier) == (66.7, "Low")


def pages_df(spark, records):
    return spark.createDataFrame([(1, dt.datetime(2025, 1, 1), len(records), records)], schemas.STATION_PAGES)


def test_station_with_only_id_and_name(spark):
    records = [(7, "Only", None, None, None, None, None, None)]
    (r,) = stations.station_table(stations.station_records(pages_df(spark, records))).collect()
    assert (r.is_mobile, r.is_monitor, r.latitude, r.longitude, r.parameters, r.sensor_count) == (
        False, False, None, None, "[]", 0)


def test_sensor_names_keep_order_and_repeats(spark):
    sensor = lambda name: (1, name, (1, name, "u", name.upper()))
    records = [(7, "S", "C", "UTC", True, None, (20.0, None), [sensor("pm25"), sensor("o3"), sensor("pm25"), (2, "x", None)])]
    (r,) = stations.station_table(stations.station_records(pages_df(spark, records))).collect()
    assert r.parameters == '["pm25", "o3", "pm25", null]' and r.sensor_count == 4
    assert (r.is_mobile, r.is_monitor, r.latitude, r.longitude) == (True, False, 20.0, None)


def test_failed_and_empty_pages_add_nothing(spark):
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), 0, None), (2, dt.datetime(2025, 1, 1), 0, [])], schemas.STATION_PAGES)
    assert stations.station_records(df).count() == 0


def lines_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ARCHIVE_ROWS)


PATH = "locationid=1/year=2024/month=01/location-1-20240106.csv.gz"


def test_archive_line_typing_and_rejects(spark):
    base = ["1", "100", "North", "2024-01-06T20:00:00-06:00", "20.0", "-100.0", "pm25", "µg/m³", "12.5"]
    variants = {
        "plain": base,
        "empty_lat_value": base[:4] + ["", "-100.0"] + base[6:8] + [""],
        "spaces": [" 1 ", "+100"] + base[2:8] + [" 1e1 "],
        "nan": base[:8] + ["NaN"],
        "inf": base[:8] + ["-Infinity"],
        "bad_dt": base[:3] + ["2025-11-31T25:00:00-06:00"] + base[4:],
        "no_dt": base[:3] + [""] + base[4:],
        "id_x": ["x"] + base[1:],
        "id_float": ["1.0"] + base[1:],
        "sid_empty": ["1", ""] + base[2:],
        "value_abc": base[:8] + ["abc"],
        "value_hex": base[:8] + ["0x1p3"],
        "value_suffix": base[:8] + ["1d"],
        "short": base[:4] + [None] * 5,
        "id_null": [None] + base[1:],
    }
    df = lines_df(spark, [(PATH, *v) for v in variants.values()]).withColumn("case", F.lit(None))
    names = list(variants)
    typed = archive.type_archive_lines(lines_df(spark, [(PATH, *v) for v in variants.values()])).collect()
    got = {names[i]: row for i, row in enumerate(sorted(typed, key=lambda r: names.index(_case(r, variants))))}
    assert got["plain"].reason is None and got["plain"].typed_value == 12.5
    assert got["plain"].typed_datetime == dt.datetime(2024, 1, 7, 2, 0)
    assert got["empty_lat_value"].reason is None and got["empty_lat_value"].typed_lat is None
    assert got["spaces"].reason is None and (got["spaces"].typed_location_id, got["spaces"].typed_value) == (1, 10.0)
    assert got["nan"].reason is None and got["inf"].typed_value == float("-inf")
    assert got["bad_dt"].reason is None and got["bad_dt"].typed_datetime is None
    assert got["no_dt"].reason is None and got["no_dt"].typed_datetime is None
    assert got["short"].reason is None and got["short"].typed_value is None
    assert [got[k].reason for k in ("id_x", "id_float", "id_null")] == ["bad_location_id"] * 3
    assert got["sid_empty"].reason == "bad_sensors_id"
    assert [got[k].reason for k in ("value_abc", "value_hex", "value_suffix")] == ["bad_number"] * 3
    assert df.count() == len(variants)


def _case(row, variants):
    fields = [row.location_id, row.sensors_id, row.location, row.datetime, row.lat, row.lon, row.parameter, row.units, row.value]
    for name, v in variants.items():
        if list(v) == fields:
            return name
    raise AssertionError(fields)


def test_manifest_spans_eight_days_across_months(spark):
    ids = spark.createDataFrame([(1,), (1,), (None,)], "location_id bigint")
    rows = archive.archive_manifest(ids, dt.date(2024, 3, 3), 7).orderBy("file_date").collect()
    assert [r.file_date for r in rows] == [dt.date(2024, 2, 25) + dt.timedelta(days=i) for i in range(8)]
    assert rows[0].file_path == "locationid=1/year=2024/month=02/location-1-20240225.csv.gz"
    assert rows[-1].file_path == "locationid=1/year=2024/month=03/location-1-20240303.csv.gz"


def test_known_stations_judged_by_path(spark):
    other = "locationid=2/year=2024/month=01/location-2-20240106.csv.gz"
    lines = lines_df(spark, [(PATH, "2", "1", "a", "", "", "", "pm25", "c", "1"), (other, "1", "1", "a", "", "", "", "pm25", "c", "1")])
    ids = spark.createDataFrame([(1,)], "location_id bigint")
    kept = archive.restrict_to_known_stations(lines, ids).collect()
    assert [r.file_path for r in kept] == [PATH]
