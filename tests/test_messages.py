"""Message keys, bodies, decoding and flattening against a plain-Python reading of the same records."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest

from airlake import schemas
from airlake.sources import latest
from airlake.sources.landing import Landing
from airlake.streaming import messages
from tests.conftest import data_root

CONSUMED = "2025-12-01 00:00:00"


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(f"bare {name}")


def strict_json(text: str):
    return json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_no_constants)


def reject_reason(value: bytes | None) -> str | None:
    if value is None:
        return "null_value"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        doc = strict_json(text)
    except ValueError:
        return "invalid_json"
    return None if isinstance(doc, dict) else "not_object"


def instant(text):
    if not isinstance(text, str):
        return None
    try:
        value = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def integer(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def flat(doc: dict) -> tuple:
    own = doc.get("location_id")
    location_id = integer(doc.get("locationsId")) if own is None or number(own) == 0 else integer(own)
    when = doc.get("datetime")
    if isinstance(when, dict):
        utc, local = instant(when.get("utc")), when.get("local") if isinstance(when.get("local"), str) else None
    else:
        utc, local = instant(when), None
    coords = doc.get("coordinates")
    lat = number(coords.get("latitude")) if isinstance(coords, dict) else None
    lon = number(coords.get("longitude")) if isinstance(coords, dict) else None
    return (location_id, integer(doc.get("sensorsId")), number(doc.get("value")), utc, local, lat, lon,
            instant(doc.get("produced_at")))


def parameter_label(record: dict) -> str:
    if "parameter" not in record:
        return "unknown"
    p = record["parameter"]
    if p is None:
        return "None"
    if isinstance(p, dict):
        if "name" not in p:
            return "unknown"
        return "None" if p["name"] is None else str(p["name"])
    return p if isinstance(p, str) else json.dumps(p)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def land(spark, request):
    return Landing(spark, os.path.join(data_root(), request.param))


def _key(row):
    return (row["partition"], row["offset"])


def test_decode_and_rejects_partition_the_topic(spark, land):
    topic = land.sensor_messages().collect()
    expected = {(r.partition, r.offset): reject_reason(None if r.value is None else bytes(r.value)) for r in topic}
    decoded = {_key(r): r.payload for r in messages.decode_messages(land.sensor_messages()).collect()}
    rejected = {_key(r): r.reason for r in messages.message_rejects(land.sensor_messages()).collect()}
    assert set(decoded) | set(rejected) == set(expected) and not set(decoded) & set(rejected)
    assert rejected == {k: v for k, v in expected.items() if v is not None}
    by_key = {(r.partition, r.offset): r for r in topic}
    for k, payload in decoded.items():
        assert json.loads(payload) == strict_json(bytes(by_key[k].value).decode("utf-8"))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


def test_flatten_matches_plain_reading(spark, land):
    topic = {(r.partition, r.offset): r for r in land.sensor_messages().collect()}
    flat_rows = messages.flatten_messages(messages.decoded_payloads(land.sensor_messages()), CONSUMED).collect()
    assert len(flat_rows) == sum(1 for r in topic.values() if reject_reason(r.value and bytes(r.value)) is None)
    for row in flat_rows:
        doc = strict_json(bytes(topic[(row.partition, row.offset)].value).decode("utf-8"))
        got = (row.location_id, row.sensors_id, row.value, row.datetime_utc, row.datetime_local, row.latitude,
               row.longitude, row.produced_at)
        assert all(_close(a, b) for a, b in zip(got, flat(doc))), (got, doc)
        assert row.consumed_at == dt.datetime(2025, 12, 1)


def test_keys_and_bodies_match_plain_reading(spark, land):
    responses = land.latest_responses()
    out = {(r.poll_id, r.position): r for r in messages.to_messages(latest.latest_records(responses)).collect()}
    expected = {}
    for resp in responses.collect():
        if resp.status != 200 or resp.body is None:
            continue
        try:
            body = strict_json(resp.body)
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("results"), list):
            continue
        for i, record in enumerate(body["results"]):
            if isinstance(record, dict):
                expected[(resp.poll_id, i)] = (resp.location_id, resp.polled_at, record)
    assert set(out) == set(expected)
    for k, (station, polled_at, record) in expected.items():
        assert out[k].key == f"{station}_{parameter_label(record)}"
        value = json.loads(out[k].value)
        produced = instant(value.pop("produced_at"))
        assert produced == polled_at
        want = {kk: vv for kk, vv in record.items() if kk != "produced_at"}
        want.setdefault("location_id", station)
        assert value == want


def single(spark, payload: bytes | None):
    row = [(b"k", payload, "t", 0, 1, dt.datetime(2025, 1, 1), 0)]
    return spark.createDataFrame(row, schemas.TOPIC_MESSAGES)


@pytest.mark.parametrize(
    "payload,reason",
    [
        (None, "null_value"),
        (b"\xff\xfe{}", "invalid_utf8"),
        (b"{bad", "invalid_json"),
        (b'{"a": 1, "a": 2}', "invalid_json"),
        (b'{"value": NaN}', "invalid_json"),
        (b"[1]", "not_object"),
        (b"null", "not_object"),
        (b"{}", None),
    ],
)
def test_reject_reasons(spark, payload, reason):
    rejects = messages.message_rejects(single(spark, payload)).collect()
    assert [r.reason for r in rejects] == ([] if reason is None else [reason])


def test_empty_object_is_a_row_of_nulls(spark):
    (row,) = messages.stream_readings(single(spark, b"{}"), CONSUMED).collect()
    assert list(row)[:-1] == [None] * 8 and row.consumed_at == dt.datetime(2025, 12, 1)


def test_flatten_shapes(spark):
    # Invented records covering each field shape.
    docs = {
        "fallback_zero": {"location_id": 0, "locationsId": 5},
        "fallback_absent": {"locationsId": 5},
        "bare_datetime": {"location_id": 3, "datetime": "2024-01-07T02:00:00Z"},
        "coords_list": {"location_id": 3, "coordinates": [1.0, 2.0]},
        "coords_null": {"location_id": 3, "coordinates": None},
        "other_type": {"location_id": "7", "locationsId": 5},
        "no_full_time": {"location_id": 3, "datetime": "12:30", "produced_at": "2025"},
        "wrong_types": {"location_id": "3", "sensorsId": "x", "value": "1.5", "produced_at": 5},
    }
    rows = [(b"k", json.dumps(d).encode(), "t", 0, i, dt.datetime(2025, 1, 1), 0) for i, d in enumerate(docs.values())]
    df = spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)
    got = {r.offset: r for r in messages.flatten_messages(messages.decoded_payloads(df), CONSUMED).collect()}
    names = list(docs)
    by = {names[k]: v for k, v in got.items()}
    assert by["other_type"].location_id is None
    assert (by["no_full_time"].datetime_utc, by["no_full_time"].produced_at) == (None, None)
    assert by["fallback_zero"].location_id == 5 and by["fallback_absent"].location_id == 5
    assert by["bare_datetime"].datetime_utc == dt.datetime(2024, 1, 7, 2) and by["bare_datetime"].datetime_local is None
    assert (by["coords_list"].latitude, by["coords_null"].longitude) == (None, None)
    w = by["wrong_types"]
    assert (w.location_id, w.sensors_id, w.value, w.produced_at) == (None, None, None, None)


@pytest.mark.parametrize(
    "parameter,label",
    [({"name": "o3"}, "o3"), ("o3", "o3"), (None, "None"), ({}, "unknown"), ({"name": None}, "None"), (3, "3")],
)
def test_message_key_shapes(spark, parameter, label):
    record = {"value": 1.0, "parameter": parameter}
    body = json.dumps({"results": [record, {"value": 2.0}, 5]})
    df = spark.createDataFrame([(1, 7, dt.datetime(2025, 1, 1), 200, body)], schemas.LATEST_RESPONSES)
    keys = [r.key for r in messages.message_keys(latest.latest_records(df)).orderBy("position").collect()]
    assert keys == [f"7_{label}", "7_unknown"]


def test_record_station_wins_in_body_not_key(spark):
    body = json.dumps({"results": [{"location_id": 9, "parameter": "pm25", "produced_at": "old"}]})
    df = spark.createDataFrame([(1, 7, dt.datetime(2025, 1, 1, 2, 3, 4), 200, body)], schemas.LATEST_RESPONSES)
    (row,) = messages.to_messages(latest.latest_records(df)).collect()
    value = json.loads(row.value)
    assert row.key == "7_pm25" and value["location_id"] == 9
    assert instant(value["produced_at"]) == dt.datetime(2025, 1, 1, 2, 3, 4)


def test_failed_responses_give_nothing(spark):
    rows = [
        (1, 7, dt.datetime(2025, 1, 1), 404, None),
        (2, 7, dt.datetime(2025, 1, 1), 500, '{"error": "x"}'),
        (3, 7, dt.datetime(2025, 1, 1), 200, '{"results": [{"value": 1'),
        (4, 7, dt.datetime(2025, 1, 1), 200, '{"meta": {}}'),
        (5, 7, dt.datetime(2025, 1, 1), 200, '{"results": []}'),
    ]
    df = spark.createDataFrame(rows, schemas.LATEST_RESPONSES)
    assert latest.read_latest_responses(df).count() == 0


def test_stream_dedupe_keeps_earliest_production(spark):
    rows = [
        (1, 10, 5.0, dt.datetime(2025, 1, 1), None, None, None, dt.datetime(2025, 1, 3), None, 0, 9),
        (1, 10, 6.0, dt.datetime(2025, 1, 1), None, None, None, dt.datetime(2025, 1, 2), None, 2, 1),
        (1, 10, 7.0, dt.datetime(2025, 1, 1), None, None, None, None, None, 0, 0),
        (None, None, 1.0, None, None, None, None, None, None, 1, 4),
        (None, None, 2.0, None, None, None, None, None, None, 0, 4),
    ]
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RAW_MEASUREMENTS_STREAM.fields)
    df = spark.createDataFrame(rows, cols + ", partition int, offset bigint")
    out = sorted((r.location_id or 0, r.value) for r in messages.dedupe_stream_readings(df).collect())
    assert out == [(0, 2.0), (1, 6.0)]


def test_station_freshness_matches_plain_reading(spark, land):
    responses = land.latest_responses()
    per_station: dict[int, dict] = {}
    for resp in responses.collect():
        s = per_station.setdefault(resp.location_id, {"polls": set(), "last": resp.polled_at, "newest": None})
        s["polls"].add(resp.poll_id)
        s["last"] = max(s["last"], resp.polled_at)
        if resp.status != 200 or resp.body is None:
            continue
        try:
            body = strict_json(resp.body)
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("results"), list):
            continue
        records = [r for r in body["results"] if isinstance(r, dict)]
        for r in records:
            when = r.get("datetime")
            t = instant(when.get("utc")) if isinstance(when, dict) else instant(when)
            if t is not None:
                s["newest"] = t if s["newest"] is None else max(s["newest"], t)
    out = {r.location_id: r for r in latest.station_freshness(responses).collect()}
    assert set(out) == set(per_station)
    for k, s in per_station.items():
        r = out[k]
        assert (r.polls, r.last_polled_at, r.latest_reading_utc) == (len(s["polls"]), s["last"], s["newest"])
        if s["newest"] is not None:
            lag = (s["last"] - s["newest"]).total_seconds() / 3600
            assert r.lag_hours == pytest.approx(round(lag, 1)) and r.quiet == (lag > 24)
        else:
            assert r.lag_hours is None and r.quiet
