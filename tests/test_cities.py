"""City names and nearest stations against a search over all pairs, on made-up stations."""

from __future__ import annotations

import math
import random

import pytest

from airlake.operators import cities

RECORD = "page long, position int, record struct<id: long, locality: string, coordinates: struct<latitude: double, longitude: double>>"


def distance(a, b) -> float:
    (lat, lon), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


def test_nearest_station_anywhere_on_the_globe(spark):
    draw = random.Random(4)
    spots = [(draw.uniform(19, 21), draw.uniform(-101, -99)) for _ in range(60)]
    spots += [(90.0, 0.0), (-90.0, 10.0), (10.0, 180.0), (10.0, -179.9), (0.0, 0.0), (0.0, 180.0)]
    places = [(i, *p) for i, p in enumerate(spots)] + [(900, None, 1.0), (901, *spots[0])]
    seekers = [(1000 + i, draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(80)]
    seekers += [(2000, *spots[0]), (2001, 20.0, -100.0), (2002, 10.0, 179.95), (2003, 89.0, 170.0), (2004, None, None)]
    schema = "location_id long, latitude double, longitude double"
    got = cities.nearest_stations(spark.createDataFrame(seekers, schema), spark.createDataFrame(places, schema)).collect()
    found = {r.location_id: (r.distance_km, r.neighbour_id) for r in got}
    assert len(got) == len(seekers) - 1
    for i, *own in seekers[:-1]:
        best = min((distance(own, p), k) for k, *p in places if None not in p)
        assert found[i][0] == pytest.approx(best[0], abs=1e-6) and found[i][1] == best[1]


def test_spellings_settle_and_gaps_are_filled(spark):
    rows = [
        (1, 0, (1, "León", (21.0, -101.0))), (1, 1, (2, "león ", (21.1, -101.0))), (1, 2, (3, "LEÓN", None)), (1, 3, (4, "León", (None, 1.0))),
        (1, 4, (5, "Leon", (25.0, -101.0))), (1, 5, (6, None, (24.0, -101.0))), (1, 6, (7, "  ", (21.06, -101.0))), (1, 7, (8, None, None)),
        (1, 8, (None, "Nobody", (24.0, -101.0))), (2, 0, (1, "Another", (0.0, 0.0))), (2, 1, (9, "b", (0.0, 0.0))), (2, 2, (10, "B", (0.0, 0.0))),
    ]
    got = {r.location_id: tuple(r)[1:] for r in cities.repair_station_cities(spark.createDataFrame(rows, RECORD)).collect()}
    assert {i: r[:4] for i, r in got.items()} == {
        1: ("León", "León", "registered", None), 2: ("león ", "León", "registered", None), 3: ("LEÓN", "León", "registered", None),
        4: ("León", "León", "registered", None), 5: ("Leon", "Leon", "registered", None), 6: (None, "Leon", "nearest", 5),
        7: ("  ", "León", "nearest", 2), 8: (None, None, "none", None), 9: ("b", "B", "registered", None), 10: ("B", "B", "registered", None),
    }
    assert got[6][4] == pytest.approx(6371 * math.pi / 180) and got[1][4] is None


def test_without_any_city_none_is_made_up(spark):
    rows = [(1, 0, (1, None, (21.0, -101.0)))]
    assert [tuple(r) for r in cities.repair_station_cities(spark.createDataFrame(rows, RECORD)).collect()] == [(1, None, None, "none", None, None)]
