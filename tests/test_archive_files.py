"""Reading real gzip CSV archive files gives the same lines as the landed table."""

from __future__ import annotations

import csv
import gzip
import io
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from airlake.sources import archive

HEADER = ["location_id", "sensors_id", "location", "datetime", "lat", "lon", "parameter", "units", "value"]


def write_file(root, station, day, rows, header=HEADER):
    rel = f"locationid={station}/year={day[:4]}/month={day[4:6]}/location-{station}-{day}.csv.gz"
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    buf = io.StringIO()
    w = csv.writer(buf)
    w.writerow(header)
    for r in rows:
        w.writerow(r)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as fh:
        fh.write(buf.getvalue())
    return rel


def test_round_trip_with_window_and_short_lines(spark, scratch_dir):
    line = ["1", "100", "Norte, centro", "2024-01-06T20:00:00-06:00", "20.0", "-100.0", "pm25", "µg/m³", "12.5"]
    a = write_file(scratch_dir, 1, "20240106", [line, line[:4]])
    b = write_file(scratch_dir, 1, "20240201", [line])
    write_file(scratch_dir, 2, "20240107", [line + ["extra"]])
    out = archive.read_archive_files(spark, scratch_dir, "2024-01-01", "2024-01-31").collect()
    got = sorted((r.file_path, r.location_id, r.location, r.value or "") for r in out)
    assert got == sorted([(a, "1", "Norte, centro", "12.5"), (a, "1", "Norte, centro", ""),
                          ("locationid=2/year=2024/month=01/location-2-20240107.csv.gz", "1", "Norte, centro", "12.5")])
    assert b not in {r.file_path for r in out}


def test_wrong_header_raises(spark, scratch_dir):
    write_file(scratch_dir, 1, "20240106", [["1"] * 9], header=list(reversed(HEADER)))
    with pytest.raises((PySparkException, CapturedException, Exception)):
        archive.read_archive_files(spark, scratch_dir).collect()
