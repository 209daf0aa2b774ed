"""Table maintenance: window reload, day deletion, clustered writes, the daily batch."""

from __future__ import annotations

import datetime as dt
import os
import math
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airlake import schemas
from airlake.plans import batch
from airlake.plans.warehouse import Warehouse
from airlake.sources.landing import Landing
from tests.conftest import data_root


def _key(row) -> tuple:
    # NaN never equals itself; compare it as text.
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def content(df):
    return Counter(_key(r) for r in df.select(*schemas.RAW_MEASUREMENT_COLUMNS).collect())


def loaded(spark):
    land = Landing(spark, os.path.join(data_root(), "sf0.001"))
    wh = Warehouse.create(spark, prefix="test")
    stations = batch.load_stations(wh, land.station_pages())
    batch.load_archive_full(wh, land.archive_rows(), stations)
    return land, wh, stations


def test_reload_is_idempotent_and_keeps_outside_days(spark):
    land, wh, stations = loaded(spark)
    before = batch.raw_measurements(wh)
    outside = content(before.where(~F.to_date("datetime").between("2025-11-13", "2025-11-20") | F.col("datetime").isNull()))
    parsed = batch.known_parsed_lines(land.archive_rows(), stations)
    first = batch.reload_archive_window(wh, parsed, "2025-11-20")
    once = content(batch.raw_measurements(wh))
    second = batch.reload_archive_window(wh, parsed, "2025-11-20")
    assert content(batch.raw_measurements(wh)) == once
    assert second.rows_removed == second.rows_loaded == first.rows_loaded
    after = batch.raw_measurements(wh)
    assert content(after.where(~F.to_date("datetime").between("2025-11-13", "2025-11-20") | F.col("datetime").isNull())) == outside


def test_reload_empties_a_day_without_incoming_rows(spark):
    land, wh, stations = loaded(spark)
    parsed = batch.known_parsed_lines(land.archive_rows(), stations)
    # Leave out every file dated 2025-11-15: the day's rows come only from that file or the next.
    missing_day = parsed.where(~F.col("file_date").isin(dt.date(2025, 11, 15), dt.date(2025, 11, 16)))
    kept_other = batch.raw_measurements(wh).where(F.to_date("datetime") == "2025-11-10").count()
    report = batch.reload_archive_window(wh, missing_day, "2025-11-20")
    raw = batch.raw_measurements(wh)
    assert raw.where(F.to_date("datetime") == "2025-11-10").count() == kept_other
    day = raw.where(F.to_date("datetime") == "2025-11-15").count()
    expected = missing_day.where(F.to_date("datetime") == "2025-11-15").count()
    assert day == expected
    if expected == 0:
        assert dt.date(2025, 11, 15) in report.emptied_days


def test_delete_days_and_absent_table(spark):
    _, wh, _ = loaded(spark)
    total = batch.raw_measurements(wh).count()
    in_range = batch.raw_measurements(wh).where(F.to_date("datetime").between("2025-11-10", "2025-11-12")).count()
    assert batch.delete_reading_days(wh, "2025-11-10", "2025-11-12") == in_range
    assert batch.raw_measurements(wh).count() == total - in_range
    empty = Warehouse.create(spark, prefix="test")
    assert batch.delete_reading_days(empty, "2025-11-10", "2025-11-12") == 0


def test_clustered_staging_reads_back_unchanged(spark):
    _, wh, _ = loaded(spark)
    from airlake.operators.staging import clean_readings

    expected = Counter(_key(r) for r in clean_readings(batch.raw_measurements(wh)).collect())
    table = batch.build_staging(wh)
    assert Counter(_key(r) for r in table.collect()) == expected
    files = spark.table(wh.name(batch.STAGING_MEASUREMENTS)).inputFiles()
    assert all("measurement_date=" in f for f in files)


def test_append_turns_text_into_times_and_counts_rows(spark):
    wh = Warehouse.create(spark)
    wh.create_table("polls", StructType.fromDDL("id long, day date, at timestamp"), ("day",))
    rows = spark.createDataFrame([("2025-11-05T07:00:00-06:00", "2025-11-05", 1), (None, None, 2), (None, None, 2)], "at string, day string, id int")
    assert wh.append("polls", rows) == 3 and wh.append("polls", rows.where("id = 1")) == 1
    assert wh.append("polls", rows.where("id > 2")) == 0 and wh.append("polls", rows.limit(0)) == 0
    held = wh.table("polls").selectExpr("id", "cast(day as string)", "unix_seconds(at)").collect()
    assert sorted(map(tuple, held), key=str) == [(1, "2025-11-05", 1762347600)] * 2 + [(2, None, None)] * 2


def test_backfill_writes_only_days_that_change(spark, monkeypatch):
    def line(file_day: int, time: str, value: int):
        path = f"locationid=1/year=2025/month=11/location-1-202511{file_day:02d}.csv.gz"
        return path, "1", "7", "A", time, "1.5", "2.5", "pm25", "µg/m³", str(value)

    # Made-up lines: a reading each day, one in the next day's file, one in a file that early runs don't reach.
    rows = [line(d, f"2025-11-{d:02d}T10:00:00Z", d) for d in range(1, 9) if d != 4]
    rows += [line(6, "2025-11-05T23:30:00Z", 50), line(8, "2025-11-05T12:00:00Z", 51), line(3, "2025-11-06T01:00:00Z", 52), line(3, "", 53)]
    lines = spark.createDataFrame(rows, schemas.ARCHIVE_ROWS)
    stations = spark.createDataFrame([(1,)], "location_id bigint")
    runs = [dt.date(2025, 11, d) for d in range(4, 9)]

    each = Warehouse.create(spark, prefix="test")
    parsed = batch.known_parsed_lines(lines, stations).localCheckpoint()
    expected = [batch.reload_archive_window(each, parsed, run, 3) for run in runs]

    written, insert = [], Warehouse.insert

    def counted(self, table, df, mode="append"):
        if table == batch.RAW_MEASUREMENTS:
            written.append(df.count())
        insert(self, table, df, mode)

    monkeypatch.setattr(Warehouse, "insert", counted)
    wh = Warehouse.create(spark, prefix="test")
    assert batch.backfill_daily_runs(wh, lines, stations, runs, 3) == expected
    assert content(batch.raw_measurements(wh)) == content(batch.raw_measurements(each))
    assert sum(written) < sum(r.rows_loaded for r in expected)
