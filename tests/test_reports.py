"""Every report on a small fact and dimension whose figures are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from airlake import schemas
from airlake.operators import marts, reports
from airlake.plans import batch, jobs
from airlake.plans.warehouse import Warehouse


def day(n: int) -> dt.date:
    return dt.date(2025, 11, n)


# city, day, parameter, mean, latitude, longitude
FACT = [
    ("A", 1, "pm25", 10.0, 1.0, -1.0),
    ("A", 2, "pm25", 30.0, 3.0, None),
    ("A", 3, "pm25", 40.0, 2.0, -3.0),
    ("A", 5, "pm25", 16.0, 2.0, -3.0),
    ("B", 2, "pm25", 60.0, 7.0, 7.0),
    ("B", 3, "pm25", 60.0, 7.0, 7.0),
    ("", 3, "pm25", 15.0, None, None),
    ("C", 1, "o3", 101.0, 0.0, 0.0),
    ("C", 2, "", 500.0, 0.0, 0.0),
]


@pytest.fixture(scope="module")
def fact(spark):
    limits = {"pm25": 15, "o3": 100}
    rows = []
    for city, n, parameter, mean, lat, lon in FACT:
        category = {10: "Good", 15: "Good", 16: "Moderate", 30: "Unhealthy for Sensitive Groups", 40: "Unhealthy for Sensitive Groups",
                    60: "Unhealthy"}.get(int(mean)) if parameter == "pm25" else None
        flag = parameter in limits and mean > limits[parameter]
        rows.append((city, day(n), parameter, mean, mean, mean, 1, 5, 50.0, lat, lon, category, flag))
    return spark.createDataFrame(rows, schemas.FCT_CITY_DAILY_AQI)


@pytest.fixture(scope="module")
def dim(spark):
    return spark.createDataFrame([(1, "High"), (2, "High"), (3, "Low")], "location_id long, reliability_tier string")


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_filter_period_has_both_ends(fact):
    got = reports.filter_period(fact, "pm25", day(2), day(3)).select("city", "measurement_date")
    assert rows(got) == [("", day(3)), ("A", day(2)), ("A", day(3)), ("B", day(2)), ("B", day(3))]


def test_headline_figures(fact, dim):
    assert rows(reports.kpi_scorecards(fact, dim)) == [(3, 3, 71.43)]
    assert rows(reports.approx_kpi_scorecards(fact, dim)) == [(3, 3, 71.43)]
    assert rows(reports.coverage_summary(fact)) == [(day(1), day(5), 3, 7)]
    assert rows(reports.exceedance_share(fact)) == [(7, 5, 71.43)]
    assert rows(reports.exceedance_share(fact, "co")) == [(0, 0, None)]
    assert rows(reports.tier_distribution(dim)) == [("High", 2), ("Low", 1)]


def test_cities_on_the_map_and_by_category(fact):
    assert rows(reports.pollution_hotspots(fact)) == [("", None, None, 15.0, 1), ("A", 2.0, -7 / 3, 24.0, 4), ("B", 7.0, 7.0, 60.0, 2)]
    assert rows(reports.category_breakdown(fact)) == [
        ("", "Good", 1), ("A", "Good", 1), ("A", "Moderate", 1), ("A", "Unhealthy for Sensitive Groups", 2), ("B", "Unhealthy", 2)]


def test_worst_cities_and_their_trends(fact):
    assert rows(reports.worst_cities(fact, 2)) == [(1, "B", 60.0, 2), (2, "A", 24.0, 4)]
    assert rows(reports.top_city_trends(fact, 1)) == [("B", day(n), 60.0, "Unhealthy", True) for n in (2, 3)]


def test_two_cities_side_by_side(fact):
    assert reports.busiest_cities(fact) == ["A", "B"]
    expected = [(day(2), "B", 60.0, "", None), (day(3), "B", 60.0, "", 15.0)]
    assert rows(reports.compare_cities(fact, "B", "")) == expected
    assert rows(reports.compare_cities(fact, None, None)) == []


def test_episodes_end_at_gaps_and_unflagged_days(fact):
    assert rows(reports.pollution_episodes(fact)) == [
        ("A", "pm25", day(2), day(3), 2, 35.0, 40.0, day(3)),
        ("A", "pm25", day(5), day(5), 1, 16.0, 16.0, day(5)),
        ("B", "pm25", day(2), day(3), 2, 60.0, 60.0, day(2)),
        ("C", "o3", day(1), day(1), 1, 101.0, 101.0, day(1)),
    ]


def test_dashboard_of_any_period_and_pair(fact, dim):
    got = {tuple(r)[:4]: r.value for r in reports.dashboard(fact, dim, ("B", ""), "pm25", day(1), day(3), k=1).collect()}
    expected = {("kpi", "stations", None, None): 3, ("kpi", "cities", None, None): 3, ("kpi", "exceedance_rate_pct", None, None): 400 / 6}
    for city, lat, lon, mean in (("", None, None, 15), ("A", 2, -2, 80 / 3), ("B", 7, 7, 60)):
        expected |= {("map", m, city, None): v for m, v in (("latitude", lat), ("longitude", lon), ("mean", mean))}
    expected |= {("worst", "mean", "B", None): 60, ("worst", "rank", "B", None): 1}
    expected |= {("trend", "mean", "B", day(n)): 60 for n in (2, 3)}
    expected |= {("compare", "mean", "B", day(n)): 60 for n in (2, 3)}
    expected |= {("compare", "mean", "", day(2)): None, ("compare", "mean", "", day(3)): 15}
    assert got == pytest.approx(expected)
    once = reports.dashboard(fact, dim, ("A", "A")).where("tile = 'compare'")
    assert once.count() == 4


STAGED = [  # station, day, hour, parameter, value
    (1, 1, 0, "pm25", 10.0), (1, 1, 1, "pm25", 20.0), (2, 1, 0, "pm25", 50.0), (3, 1, 0, "pm25", 7.0), (4, 1, 0, "", 1.0)]


@pytest.fixture(scope="module")
def staged(spark):
    rows = [(s, 1, "n", dt.datetime(2025, 11, d, h), 1.0, 2.0, p, "µg/m³", v, v, day(d), h, 7) for s, d, h, p, v in STAGED]
    return spark.createDataFrame(rows, schemas.STAGING_MEASUREMENTS)


@pytest.fixture(scope="module")
def stations(spark):
    listed = [(1, "one", "A"), (2, "two", "A"), (3, "three", None), (4, "four", "A")]
    rows = [(i, name, city, None, False, True, 5.0, 6.0, "[]", 0) for i, name, city in listed]
    return spark.createDataFrame(rows, schemas.RAW_LOCATIONS)


def test_readings_get_their_stations_attributes(staged, stations):
    columns = ("location_id", "city", "station_name", "station_latitude", "station_longitude")
    got = marts.enrich_with_stations(staged, stations.where("location_id <> 2")).select(*columns).distinct()
    assert rows(got) == [(1, "A", "one", 5.0, 6.0), (2, None, None, None, None), (3, None, "three", 5.0, 6.0), (4, "A", "four", 5.0, 6.0)]


def test_profile_pools_the_readings_of_an_hour(staged, stations):
    assert rows(reports.hourly_city_profile(staged, stations)) == [("A", 0, 30.0, 2, 2), ("A", 1, 20.0, 1, 1)]


def test_an_empty_parameter_stays_empty_in_the_stored_fact(spark, staged, stations):
    wh = Warehouse.create(spark, prefix="test")
    wh.overwrite(batch.RAW_LOCATIONS, stations, schemas.RAW_LOCATIONS)
    unnamed = staged.where("location_id = 1").replace("pm25", None, "parameter")
    fact = batch.build_city_daily_aqi(wh, staged.unionByName(unnamed))
    assert rows(fact.select("parameter", "city_avg_value")) == [("", 1.0), ("pm25", 32.5), (None, 15.0)]
    assert rows(fact.where("parameter = ''").select("total_readings")) == [(1,)]


def test_registered_dashboard_job(spark, small_root):
    got = jobs.refresh_dashboard(spark, small_root)
    assert got.columns == ["tile", "measure", "city", "measurement_date", "value"]
    assert {r.tile for r in got.select("tile").distinct().collect()} == {"kpi", "map", "worst", "trend", "compare"}
    keys = got.groupBy("tile", "measure", "city", "measurement_date").count()
    assert keys.where("count > 1").isEmpty()
