"""Running peaks, forecasts, suspect stations and traced lines against plain Python on made-up readings."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from airlake.operators import cities, forecast, peaks, suspects
from airlake.operators.staging import clean_readings
from airlake.plans import jobs
from airlake.sources import archive
from tests.test_cities import distance

UTC = dt.timezone.utc
READING = "location_id long, parameter string, measurement_datetime timestamp, measurement_date date, value_normalized double"
STATION = "location_id long, locality string"


def readings(spark, rows):
    return spark.createDataFrame([(i, p, t, t.date(), v) for i, p, t, v in rows], READING)


def hour(n: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 11, 1, tzinfo=UTC) + dt.timedelta(hours=n, minutes=minute)


def test_peaks_equal_a_search_over_all_spans(spark):
    draw = random.Random(3)
    rows = [(i, "o3", hour(n, draw.randrange(60)), draw.uniform(0, 200)) for i in (1, 2, 3) for n in range(96) for _ in range(draw.choice((0, 1, 1, 1, 2)))]
    # Six hours in a row at the end of a day: the span that ends on the next date counts there too.
    rows += [(4, "o3", hour(n), 90.0 + n) for n in range(18, 24)] + [(5, "o3", hour(n), 500.0) for n in range(5)] + [(1, "O3", hour(3), 9999.0)]
    values = defaultdict(list)
    for i, p, t, v in rows:
        if p == "o3":
            values[i, int((t - hour(0)).total_seconds() // 3600)].append(v)
    best: dict = {}
    for i in range(1, 6):
        for end in range(-10, 120):
            span = [statistics.fmean(values[i, h]) for h in range(end - 7, end + 1) if (i, h) in values]
            if len(span) >= 6:
                key = (i, hour(end).date())
                best[key] = max(best.get(key, 0), statistics.fmean(span))
    staged = readings(spark, rows)
    got = {(r.location_id, r.measurement_date): r.peak for r in peaks.station_peaks(staged, "o3").collect()}
    assert got == pytest.approx(best)
    assert got[4, dt.date(2025, 11, 2)] == pytest.approx(110.5) and not any(i == 5 for i, _ in got)

    stations = spark.createDataFrame([(1, "A"), (1, "A"), (2, "A"), (2, "B"), (3, None), (4, "")], STATION)
    rolled = {(r.city, r.measurement_date): r for r in peaks.daily_peak(staged, stations).collect()}
    assert {c for c, _ in rolled} == {"A", "B", ""}
    day = dt.date(2025, 11, 2)
    both = [best[1, day], best[2, day]]
    row = rolled["A", day]
    assert (row.station_count, row.highest_peak_value) == (2, pytest.approx(max(both)))
    assert row.city_peak_value == pytest.approx(statistics.fmean(both), abs=0.00501)
    assert row.exceeds_who_guideline == (row.city_peak_value > 100) and rolled["", day].exceeds_who_guideline


def fact_rows(spark, rows):
    return spark.createDataFrame(rows, "city string, measurement_date date, parameter string, city_avg_value double")


def test_forecasts_learn_from_earlier_dates_only(spark):
    draw, first = random.Random(5), dt.date(2025, 11, 1)
    rows = [(c, first + dt.timedelta(d), "pm25", round(10 + 5 * k + draw.gauss(0, 3), 2)) for k, c in enumerate("ABCDEF") for d in range(25) if draw.random() < 0.9]
    rows += [("late", first + dt.timedelta(20), "pm25", 40.0), ("future", first + dt.timedelta(29), "pm25", 1.0), ("A", first, "o3", 5000.0)]
    start, end = dt.date(2025, 11, 20), dt.date(2025, 11, 27)

    def run(given):
        return {(r.city, r.target_date): r for r in forecast.forecast_cities(fact_rows(spark, given), start, end).collect()}

    got = run(rows)
    own = {(c, d): v for c, d, p, v in rows if p == "pm25"}
    assert set(got) == {(c, start + dt.timedelta(n)) for n in range(8) for c in {c for c, _ in own} if any(k == c and d < start + dt.timedelta(n) for k, d in own)}
    for (city, date), r in got.items():
        assert r.last_value == own[city, max(d for c, d in own if c == city and d < date)]
        assert r.actual_value == own.get((city, date)) and r.forecast_value >= 0 and r.warning == (r.forecast_value > 15)
    assert got["late", end].forecast_value == 40.0
    cut = dt.date(2025, 11, 23)
    changed = run([r for r in rows if r[1] < cut] + [("A", cut, "pm25", 900.0), ("new", cut, "pm25", 1.0)])
    for n in range(4):
        date = start + dt.timedelta(n)
        for c in "ABCDEF":
            assert changed[c, date].forecast_value == pytest.approx(got[c, date].forecast_value)
    known = [r for r in got.values() if r.actual_value is not None]
    error = [sum(abs(getattr(r, n) - r.actual_value) for r in known) for n in ("forecast_value", "last_value")]
    assert error[0] < error[1]


def test_a_single_earlier_row_is_the_forecast(spark):
    rows = [("A", dt.date(2025, 11, 19), "pm25", 12.0)]
    got = forecast.forecast_cities(fact_rows(spark, rows), dt.date(2025, 11, 20), dt.date(2025, 11, 20)).collect()
    assert [tuple(r) for r in got] == [("A", dt.date(2025, 11, 20), 12.0, False, 12.0, None)]
    assert forecast.forecast_cities(fact_rows(spark, []), dt.date(2025, 11, 20), dt.date(2025, 11, 21)).count() == 0


def test_suspects_equal_a_search_over_all_pairs(spark):
    draw = random.Random(8)
    spots = {i: (draw.uniform(19.8, 20.2), draw.uniform(-100.2, -99.8)) for i in range(1, 25)} | {30: (None, -100.0), 31: (60.0, 10.0)}
    schema = "page long, position int, record struct<id: long, coordinates: struct<latitude: double, longitude: double>>"
    records = spark.createDataFrame([(1, i, (i, p)) for i, p in spots.items()] + [(2, 0, (1, (0.0, 0.0))), (2, 1, (40, None))], schema)
    rows = [
        (i, p, hour(24 * d + h), draw.uniform(5, 15) * (6 if i == 3 else 1))
        for i in (*spots, 40) for p in ("pm25", None) for d in range(4) for h in range(2) if draw.random() < 0.8
    ]
    near = {(i, k) for i, a in spots.items() for k, b in spots.items() if i != k and None not in (*a, *b) and distance(a, b) <= 25}
    within = cities.stations_within(cities.first_records(records).select("location_id", "record.coordinates.*"), 25.0)
    assert {(r.location_id, r.neighbour_id) for r in within.where("location_id <> neighbour_id").collect()} == near

    by_day = defaultdict(list)
    for i, p, t, v in rows:
        by_day[i, p, t.date()].append(v)
    means = {k: statistics.fmean(v) for k, v in by_day.items()}
    compared = defaultdict(list)
    for (i, p, d), own in means.items():
        others = [means[k, p, d] for k in spots if (i, k) in near and (k, p, d) in means]
        if len(others) >= 3:
            compared[i, p].append((own, statistics.median(others)))
    got = {(r.location_id, r.parameter): tuple(r)[2:] for r in suspects.suspect_stations(readings(spark, rows), records).collect()}
    assert set(got) == set(compared) and got[3, "pm25"][-1]
    for key, days in compared.items():
        off = sum(own > 2 * ref or own < ref / 2 for own, ref in days)
        expected = (len(days), off, statistics.fmean(o for o, _ in days), statistics.fmean(r for _, r in days))
        assert got[key][:4] == pytest.approx(expected) and got[key][4] == (2 * off > len(days))


def line(file: int, station="1", sensor="7", time="2025-11-05T07:00:00+00:00", parameter="pm25", value="1.5", owner: int = 1):
    path = f"locationid={owner}/year=2025/month=11/location-{owner}-202511{file:02}.csv.gz"
    return (path, station, sensor, "made up", time, "1", "1", parameter, "µg/m³", value)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_traced_lines_add_up(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    traced = Counter({r.outcome: r.n for r in jobs.trace_archive_lines(spark, root).groupBy("outcome").agg(F.sum("lines").alias("n")).collect()})
    land = jobs._landing(spark, root)
    assert sum(traced.values()) == land.archive_rows().count()
    assert traced["in_fact"] + traced["no_city"] == clean_readings(jobs._raw(land)).count()
    assert traced["rejected"] == archive.archive_row_rejects(jobs._known_lines(land)).count()


def test_stations_of_a_dense_city_are_not_paired_up(spark):
    draw = random.Random(3)
    spots = [(i, draw.uniform(19.9, 20.1), draw.uniform(-100.1, -99.9)) for i in range(300)]
    areas = cities.stations_by_area(spark.createDataFrame(spots, "location_id long, latitude double, longitude double"), 25.0).collect()
    assert len(areas) <= 27 * len(spots) and sorted(r.location_id for r in areas if r.at_home) == list(range(300))
    held = defaultdict(set)
    for r in areas:
        held[r.area_x, r.area_y, r.area_z].add(r.location_id)
    for r in (r for r in areas if r.at_home):
        near = {i for i, *spot in spots if distance(spots[r.location_id][1:], spot) <= 25}
        assert near <= held[r.area_x, r.area_y, r.area_z]
