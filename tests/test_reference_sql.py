"""Each query with reference SQL equals that SQL run by DuckDB over the same landed tables."""

from __future__ import annotations

import os

import pytest

from airlake.plans import jobs
from airlake.sql import reference_statements
from tests import compare
from tests.conftest import data_root

STATEMENTS = reference_statements()
# The cleaning chain and marts, checked again on the table copy with nulls and repeated keys.
ODD_CHECKED = (
    "parse_archive_rows",
    "archive_row_rejects",
    "load_archive_full",
    "deduplicate_readings",
    "summarize_sensors",
    "archive_file_status",
    "load_summary",
    "reload_archive_window",
    "delete_reading_days",
    "station_unit_mix",
)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql_small(spark, name):
    root = os.path.join(data_root(), "sf0.001")
    assert compare.diff(getattr(jobs, name)(spark, root), root, STATEMENTS[name]) == ""


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_matches_reference_sql_odd(spark, name):
    root = os.path.join(data_root(), "odd")
    assert compare.diff(getattr(jobs, name)(spark, root), root, STATEMENTS[name]) == ""
