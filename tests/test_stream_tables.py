"""Named stream tables, live windows, lags and reconciliation, on made-up messages."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators import reconcile
from airlake.plans import jobs
from airlake.plans.warehouse import Warehouse
from airlake.sources.landing import Landing
from airlake.streaming import ingest, lag, live, messages, tables
from tests.conftest import data_root

CONSUMED = "2025-12-01 00:00:00"


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 11, day, hour, minute)


def message(station, sensor, when, value, late=1.0, **more) -> str:
    produced = (when + dt.timedelta(hours=late)).isoformat() + "+00:00"
    record = {"location_id": station, "sensorsId": sensor, "datetime": {"utc": when.isoformat() + "Z"}, "value": value}
    return json.dumps(record | {"produced_at": produced} | more)


def topic(spark, path: str, values: list[str | None], first: int = 0):
    """Append one file of messages to a file-backed topic."""
    rows = [(b"k", v and v.encode(), "t", 0, first + i, at(1), 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, schemas.TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(path)


def stream(spark, path: str):
    return ingest.read_message_stream(spark, "parquet", path, max_per_trigger=1)


def test_each_message_is_parsed_once(spark):
    frame = messages.stream_readings(Landing(spark, os.path.join(data_root(), "sf0.001")).sensor_messages(), CONSUMED)
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"parse_?json", plan, re.IGNORECASE)) == 1


@pytest.mark.parametrize("text,reason", [
    ('{"a": 1}', None), (' {"a": [1, {"b": 2}]}\n', None), ("{}", None), ("[1]", "not_object"), ("null", "not_object"), ("7", "not_object"),
    ('{"a": 1} x', "invalid_json"), ('{"a": 1}, {"b": 2}', "invalid_json"), ('{"a": 1}], [{"b": 2}', "invalid_json"), ("", "invalid_json"),
    ('{"a": 1, "a": 2}', "invalid_json"), ('{"a": NaN}', "invalid_json"), ('{"a": 1}, 5', "invalid_json"), (None, "null_value"),
])
def test_text_after_a_document_is_refused(spark, text, reason):
    frame = spark.createDataFrame([(None if text is None else text.encode(),)], "value binary")
    row = messages.classify_messages(frame).first()
    assert row["reason"] == reason and (row["payload"] is None) == (reason in ("invalid_json", "null_value"))


def test_an_empty_topic_ends_both_sessions(spark, scratch_dir):
    path = f"{scratch_dir}/topic"
    topic(spark, path, [])
    paths = ingest.StreamTables(f"{scratch_dir}/stream", f"{scratch_dir}/rejects", f"{scratch_dir}/checkpoint")
    assert ingest.resume_ingest(spark, path, paths, CONSUMED).count() == 0


def test_load_figures_hold_over_stops_and_repeated_batches(spark, scratch_dir):
    path, wh = f"{scratch_dir}/topic", Warehouse.create(spark, prefix="test")
    good = [message(1, 1, at(3), 5.0), message(1, 1, at(3), 5.0), message(1, 2, at(4), 1.0), '{"value": 3}']
    topic(spark, path, [*good, None, "{bad", "[1]"])
    tables.ingest_tables(wh, stream(spark, path), f"{scratch_dir}/c", CONSUMED)
    topic(spark, path, [message(1, 1, at(3, 5), 6.0), "{bad"], first=7)
    tables.ingest_tables(wh, stream(spark, path), f"{scratch_dir}/c", CONSUMED)
    expected = {("written", at(3).date(), None, 3), ("written", at(4).date(), None, 1), ("written", None, None, 1),
                ("rejected", None, "null_value", 1), ("rejected", None, "invalid_json", 2), ("rejected", None, "not_object", 1),
                ("total_written", None, None, 5)}
    summary = lambda: {tuple(r) for r in tables.stream_load_summary(wh.table(tables.LOAD_LOG)).collect()}
    assert summary() == expected
    # Without its progress the stream hands out the same batches again; they replace themselves.
    tables.ingest_tables(wh, stream(spark, path), f"{scratch_dir}/again", CONSUMED)
    assert summary() == expected and wh.table(tables.STREAM_TABLE).count() == 5 and wh.table(tables.REJECTS).count() == 4
    nothing = Warehouse.create(spark, prefix="test")
    topic(spark, f"{scratch_dir}/none", [])
    tables.ingest_tables(nothing, stream(spark, f"{scratch_dir}/none"), f"{scratch_dir}/d", CONSUMED)
    assert [tuple(r) for r in tables.stream_load_summary(nothing.table(tables.LOAD_LOG)).collect()] == [("total_written", None, None, 0)]


def windows_by_hand(readings, cities) -> set[tuple]:
    """(station, parameter, instant, value) -> city, parameter, window end, mean, stations, readings."""
    held = defaultdict(lambda: defaultdict(list))
    for station, parameter, when, value in readings:
        hour = when.replace(minute=0)
        for k in range(1, 25):
            for city in cities.get(station, ()):
                held[city, parameter, hour + dt.timedelta(hours=k)][station].append(value)
    return {(*key, round(statistics.mean(map(statistics.mean, own.values())), 2), len(own), sum(map(len, own.values())))
            for key, own in held.items()}


def test_live_windows_take_late_readings_and_survive_restarts(spark, scratch_dir):
    path, wh = f"{scratch_dir}/topic", Warehouse.create(spark, prefix="test")
    sensors = spark.createDataFrame(
        [(1, 1, "pm25", "µg/m³", "n"), (1, 2, "pm25", "µg/m³", "n"), (2, 3, "pm25", "µg/m³", "n"), (3, 4, "o3", "ppm", "n")],
        "location_id long, sensors_id long, parameter string, units string, location string")
    rows = [(1, "A"), (2, "A"), (2, "B"), (3, None)]
    stations = spark.createDataFrame([(i, None, c, None, False, False, None, None, "[]", 0) for i, c in rows], schemas.RAW_LOCATIONS)
    keep = lambda: live.keep_live_city_aqi(wh, stream(spark, path), f"{scratch_dir}/c", sensors, stations, CONSUMED)
    topic(spark, path, [message(1, 1, at(8, 10, 30), 20.0), message(1, 1, at(8, 10, 30), 20.0, late=3), message(2, 3, at(8, 12), 40.0),
                        message(9, 9, at(8), 1.0), message(3, 4, at(8), 1.0), message(2, 3, at(8, 13), -1.0), "{bad"])
    keep()
    # A second sensor replaces a reading, one arrives five days late, and the stream starts over.
    topic(spark, path, [message(1, 2, at(8, 10, 30), 30.0), message(1, 1, at(3, 23, 59), 10.0, late=120)], first=7)
    got = keep()
    readings = [(1, "pm25", at(8, 10, 30), 30.0), (2, "pm25", at(8, 12), 40.0), (1, "pm25", at(3, 23, 59), 10.0)]
    expected = windows_by_hand(readings, {1: ["A"], 2: ["A", "B"]})
    found = lambda df: {tuple(r)[:6] for r in df.collect()}
    assert found(got) == expected and got.count() == len(expected)
    assert {(r.city_avg_value, r.aqi_category, r.exceeds_who_guideline) for r in got.collect()} >= {(10.0, "Good", False), (30.0, "Unhealthy for Sensitive Groups", True)}
    again = live.keep_live_city_aqi(wh, stream(spark, path), f"{scratch_dir}/again", sensors, stations, CONSUMED)
    assert found(again) == expected
    assert wh.table(live.UNRESOLVED).count() == 1 and wh.table(tables.REJECTS).count() == 1


def test_lags_and_exact_medians(spark):
    second = 1_000_000
    lags = {1: [5, 5, 5, -3, 9, None], 2: [7 * second, 7 * second + 1], None: [86_400 * second * 40, 1, -86_400 * second, 2], 3: [None],
            4: [k * 37 % 1000 * second + k for k in range(501)]}
    base = at(5)
    rows = [(s, None if v is None else base + dt.timedelta(microseconds=v), base) for s, vs in lags.items() for v in vs]
    counts = lag.lag_counts(spark.createDataFrame(rows, "location_id long, produced_at timestamp, datetime_utc timestamp"))
    got = {r.location_id: tuple(r)[1:] for r in lag.stream_lag(counts).collect()}
    assert got.keys() == lags.keys()
    for station, values in lags.items():
        timed = [v / second for v in values if v is not None]
        figures = (min(timed), statistics.mean(timed), statistics.median(timed), max(timed)) if timed else (None,) * 4
        assert got[station][:2] == (len(values), len(timed)) and got[station][2:] == pytest.approx(figures)


def test_reconciliation_compares_a_value_with_all_of_the_archives(spark):
    nan = float("nan")
    streamed = [(1, 1, at(1), 5.0), (1, 1, at(1, 1), None), (1, 1, at(1, 2), nan), (1, 1, at(1, 3), 1.0), (1, 2, at(1), 1.0), (2, 1, at(2), 0.0), (None, 1, at(2), 0.0)]
    archived = [(1, 1, at(1), 4.0), (1, 1, at(1), 5.0), (1, 1, at(1), 5.0), (1, 1, at(1, 1), None), (1, 1, at(1, 2), nan),
                (1, 1, at(1, 3), None), (1, 3, at(1), 1.0), (1, 1, None, 1.0), (3, 1, at(2), 2.0)]
    stream_df = spark.createDataFrame(streamed, "location_id long, sensors_id long, datetime_utc timestamp, value double")
    archive_df = spark.createDataFrame(archived, "location_id long, sensors_id long, datetime timestamp, value double")
    got = sorted(tuple(r) for r in reconcile.reconcile_stream_archive(stream_df, archive_df).collect())
    assert got == [(1, at(1).date(), 5, 5, 4, 1, 1, 1), (2, at(2).date(), 1, 0, 0, 0, 1, 0), (3, at(2).date(), 0, 1, 0, 0, 0, 1)]


def test_registered_jobs_agree_with_the_batch_reading_of_the_topic(spark, small_root):
    land = Landing(spark, small_root)
    summary = {tuple(r)[:3]: r.messages for r in jobs.stream_load_summary(spark, small_root).collect()}
    written = Counter(r.d for r in messages.stream_readings(land.sensor_messages()).select(F.to_date("datetime_utc").alias("d")).collect())
    assert {k[1]: n for k, n in summary.items() if k[0] == "written"} == written
    total = summary["total_written", None, None] + sum(n for k, n in summary.items() if k[0] == "rejected")
    assert total == land.sensor_messages().count()
