"""Batch and stream readings merged: batch wins, stream fills gaps, sensors resolve to their latest batch row."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators import merge, staging
from airlake.plans import jobs
from airlake.sources.landing import Landing
from tests.conftest import data_root

KEY = ["location_id", "parameter", "measurement_datetime"]


def _rows(df, cols):
    return Counter(
        tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.select(*cols).collect()
    )


@pytest.fixture(scope="module")
def inputs(spark):
    land = Landing(spark, os.path.join(data_root(), "sf0.01"))
    return jobs._raw(land), jobs._stream(land)


def test_batch_rows_survive_and_stream_fills_only_gaps(spark, inputs):
    raw, stream = inputs
    merged = merge.staging_with_stream(raw, stream)
    batch_only = staging.clean_readings(raw)
    cols = list(schemas.STAGING_COLUMNS)
    assert merged.groupBy(*KEY).count().where("count > 1").count() == 0
    assert _rows(merged.where(F.col("source") == "batch"), cols) == _rows(batch_only, cols)
    stream_keys = merged.where(F.col("source") == "stream").select(*KEY)
    assert stream_keys.join(batch_only.select(*KEY), KEY, "left_semi").count() == 0
    assert stream_keys.count() > 0


def test_sensor_resolution_uses_latest_dated_batch_row(spark, inputs):
    raw, stream = inputs
    pdf = raw.where("datetime IS NOT NULL AND location_id IS NOT NULL AND sensors_id IS NOT NULL").toPandas()
    latest = {}
    for r in pdf.itertuples(index=False):
        key = (r.location_id, r.sensors_id)
        rank = (r.datetime, "" if r.parameter is None else "\x01" + r.parameter,
                "" if r.units is None else "\x01" + r.units, "" if r.location is None else "\x01" + r.location)
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, (r.parameter, r.units, r.location))
    resolved = merge.resolve_stream_sensors(stream, raw).collect()
    unresolved = merge.unresolved_stream_rows(stream, raw).count()
    assert len(resolved) + unresolved == stream.count()
    for r in resolved:
        assert (r.parameter, r.units, r.location) == latest[(r.location_id, r.sensors_id)][1]
