"""The daily batch: station table, raw readings (full load or rerunnable window
reload), staging, city-day fact and station dimension, each followed by its
declared checks.

Raw readings are partitioned by the UTC date of the reading.  A window
reload writes the new rows first by replacing only the dates it carries,
then drops the window dates that received none, so a failure between the
steps leaves a valid table and a rerun with the same run date changes
nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from airlake import schemas
from airlake.functions import rules
from airlake.operators import marts, quality
from airlake.operators.staging import clean_readings
from airlake.plans.warehouse import Warehouse
from airlake.sources.archive import (
    accepted_and_rejected,
    as_date,
    in_file_window,
    parse_archive_rows,
    restrict_to_known_stations,
)
from airlake.sources.stations import station_ids, station_records, station_table

RAW_LOCATIONS = "raw_locations"
RAW_MEASUREMENTS = "raw_measurements"
ARCHIVE_REJECTS = "raw_measurement_rejects"
TYPED_LINES = "archive_lines_typed"
STAGING_MEASUREMENTS = "staging_measurements"
FCT_CITY_DAILY_AQI = "fct_city_daily_aqi"
DIM_STATIONS = "dim_stations"

READING_DATE = "reading_date"
PARAMETER_KEY = "parameter_key"
RAW_TABLE_SCHEMA = StructType([*schemas.RAW_MEASUREMENTS.fields, StructField(READING_DATE, DateType())])

# Catalog names of the five batch tables under the names their checks use.
CHECKED_TABLES = {
    quality.RAW_LOCATIONS: RAW_LOCATIONS,
    quality.RAW_MEASUREMENTS: RAW_MEASUREMENTS,
    quality.STAGING_MEASUREMENTS: STAGING_MEASUREMENTS,
    quality.FCT_CITY_DAILY_AQI: FCT_CITY_DAILY_AQI,
    quality.DIM_STATIONS: DIM_STATIONS,
}


@dataclass(frozen=True)
class ReloadReport:
    run_date: dt.date
    window_start: dt.date
    window_end: dt.date
    rows_removed: int
    rows_loaded: int
    emptied_days: tuple[dt.date, ...]

    def as_change(self) -> tuple[str, dt.date, dt.date, int, int]:
        return "reload", self.window_start, self.window_end, self.rows_removed, self.rows_loaded


#: What every check and every change of the raw readings reported, in the warehouse's own tables.
CHECK_LOG, CHANGE_LOG = "check_log", "change_log"
CHANGE_SCHEMA = StructType(
    [
        StructField("change", StringType()),
        StructField("window_start", DateType()),
        StructField("window_end", DateType()),
        StructField("rows_removed", LongType()),
        StructField("rows_loaded", LongType()),
    ]
)


def _log_changes(wh: Warehouse, changes: Sequence[tuple[str, dt.date, dt.date, int, int]]) -> None:
    wh.create_table(CHANGE_LOG, CHANGE_SCHEMA)
    wh.insert(CHANGE_LOG, wh.spark.createDataFrame(list(changes), CHANGE_SCHEMA))


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


# ---- station table ---------------------------------------------------------


def load_stations(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Replace the raw station table with every record of the fetched pages."""
    return wh.overwrite(RAW_LOCATIONS, station_table(station_records(pages)), schemas.RAW_LOCATIONS)


def stations(wh: Warehouse) -> DataFrame:
    return wh.table(RAW_LOCATIONS)


# ---- raw readings ----------------------------------------------------------


def ensure_raw_table(wh: Warehouse) -> None:
    wh.create_table(RAW_MEASUREMENTS, RAW_TABLE_SCHEMA, (READING_DATE,))


def with_reading_date(raw: DataFrame, *others: str) -> DataFrame:
    """Readings with their partition date, dealt out by it and ``others``: few files a day, and large days split."""
    return raw.withColumn(READING_DATE, F.to_date("datetime")).hint("rebalance", READING_DATE, *others)


def raw_measurements(wh: Warehouse) -> DataFrame:
    """The raw readings table in its declared columns (an absent table reads as empty)."""
    if not wh.exists(RAW_MEASUREMENTS):
        return wh.spark.createDataFrame([], schemas.RAW_MEASUREMENTS)
    return wh.table(RAW_MEASUREMENTS).select(*schemas.RAW_MEASUREMENT_COLUMNS)


def load_archive_full(wh: Warehouse, lines: DataFrame, station_table_df: DataFrame) -> DataFrame:
    """Load every line of known stations' files; quarantine lines that do not parse.

    Replaces the whole raw readings table and the rejects table. Lines are typed once, into
    a table that both are filled from.
    """
    own = restrict_to_known_stations(lines, station_ids(station_table_df))
    sorted_lines = accepted_and_rejected(own)
    typed = wh.overwrite(TYPED_LINES, sorted_lines, sorted_lines.schema)
    ensure_raw_table(wh)
    accepted = typed.where(F.col("rejected").isNull()).select(*schemas.RAW_MEASUREMENT_COLUMNS)
    wh.insert(RAW_MEASUREMENTS, with_reading_date(accepted), mode="replace_all")
    wh.overwrite(ARCHIVE_REJECTS, typed.where(F.col("rejected").isNotNull()).select("rejected.*"), schemas.ARCHIVE_REJECTS)
    return raw_measurements(wh)


def known_parsed_lines(lines: DataFrame, station_table_df: DataFrame) -> DataFrame:
    """Parsed lines of known stations' files, with file_date (the input of every reload)."""
    return parse_archive_rows(restrict_to_known_stations(lines, station_ids(station_table_df)))


def reload_lines(lines: DataFrame, run_date: dt.date | str, lookback_days: int = rules.LOOKBACK_DAYS) -> DataFrame:
    """The archive lines a reload looks at, picked by file date before anything is parsed."""
    run = as_date(run_date)
    return lines.where(in_file_window(run - dt.timedelta(days=lookback_days + 1), run + dt.timedelta(days=1)))


def incoming_window(parsed: DataFrame, run_date: dt.date, lookback_days: int = rules.LOOKBACK_DAYS) -> DataFrame:
    """Rows a reload takes in: from files dated one day beyond each end of the window,
    dated (UTC) inside it."""
    start, end = run_date - dt.timedelta(days=lookback_days), run_date
    files = parsed.where(
        F.col("file_date").between(F.lit(start - dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=1)))
    )
    return with_reading_date(files.select(*schemas.RAW_MEASUREMENT_COLUMNS)).where(
        F.col(READING_DATE).between(F.lit(start), F.lit(end))
    )


def reload_archive_window(
    wh: Warehouse,
    parsed: DataFrame,
    run_date: dt.date | str,
    lookback_days: int = rules.LOOKBACK_DAYS,
) -> ReloadReport:
    """Replace the window's days of raw readings with what the archive holds now, and log it."""
    report = _replace_window(wh, parsed, as_date(run_date), lookback_days)
    _log_changes(wh, [report.as_change()])
    return report


def _replace_window(wh: Warehouse, parsed: DataFrame, run: dt.date, lookback_days: int) -> ReloadReport:
    """Put the archive's rows of the window in the place of the table's.

    ``parsed`` is the archive as ``known_parsed_lines`` gives it.  Step 1
    replaces the window dates that receive rows (dynamic partition
    overwrite).  Step 2 drops the window dates that received none.  Rows
    outside the window and rows without a time are never touched.
    """
    start, end = run - dt.timedelta(days=lookback_days), run
    days = days_between(start, end)
    ensure_raw_table(wh)
    table = wh.table(RAW_MEASUREMENTS)
    removed = table.where(F.col(READING_DATE).between(F.lit(start), F.lit(end))).count()

    incoming = incoming_window(parsed, run, lookback_days)
    seen = Observation(f"reload_{run.isoformat()}")
    observed = incoming.observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(READING_DATE) == F.lit(d)).alias(f"d{i}") for i, d in enumerate(days)],
    )
    wh.insert(RAW_MEASUREMENTS, observed, mode="replace_partitions")
    metrics = seen.get
    emptied = tuple(d for i, d in enumerate(days) if not metrics.get(f"d{i}"))
    wh.drop_partitions(RAW_MEASUREMENTS, READING_DATE, emptied)
    return ReloadReport(run, start, end, int(removed), int(metrics.get("rows", 0)), emptied)


def delete_reading_days(wh: Warehouse, start: dt.date | str, end: dt.date | str) -> int:
    """Drop every station's raw readings dated start..end (UTC); returns rows removed.

    An absent table is empty: nothing is removed and nothing raised.
    """
    if not wh.exists(RAW_MEASUREMENTS):
        return 0
    lo, hi = as_date(start), as_date(end)
    removed = wh.table(RAW_MEASUREMENTS).where(F.col(READING_DATE).between(F.lit(lo), F.lit(hi))).count()
    wh.drop_partitions(RAW_MEASUREMENTS, READING_DATE, days_between(lo, hi))
    _log_changes(wh, [("delete", lo, hi, int(removed), 0)])
    return int(removed)


PARSED_ARCHIVE = "archive_lines_parsed"


def backfill_daily_runs(
    wh: Warehouse,
    lines: DataFrame,
    station_table_df: DataFrame,
    run_dates: Sequence[dt.date],
    lookback_days: int = rules.LOOKBACK_DAYS,
) -> list[ReloadReport]:
    """Apply the window reload once per run date, in ascending order.

    The archive does not change during a backfill, so its lines are parsed once, into a table
    partitioned by reading and file date. Most days of a window are then as the run before left
    them; each reload replaces those that its files give other readings.
    """
    runs = sorted(run_dates)
    if not runs:
        return []
    dated = with_reading_date(known_parsed_lines(lines, station_table_df), "file_date").drop("file_path")
    in_a_window = F.col(READING_DATE).between(F.lit(runs[0] - dt.timedelta(days=lookback_days)), F.lit(runs[-1]))
    schema = StructType([*RAW_TABLE_SCHEMA.fields, StructField("file_date", DateType())])
    parsed = wh.overwrite(PARSED_ARCHIVE, dated.where(in_a_window), schema, partition_by=(READING_DATE, "file_date"))
    files: dict[dt.date, dict[dt.date, int]] = {}
    near = F.col("file_date").between(F.lit(runs[0] - dt.timedelta(days=lookback_days + 1)), F.lit(runs[-1] + dt.timedelta(days=1)))
    for day, file_date, rows in parsed.where(near).groupBy(READING_DATE, "file_date").count().collect():
        files.setdefault(day, {})[file_date] = rows

    held: dict[dt.date, dict[dt.date, int]] = {}
    reports = [_replace_changed_days(wh, parsed, run, lookback_days, files, held) for run in runs]
    _log_changes(wh, [report.as_change() for report in reports])
    return reports


def _replace_changed_days(
    wh: Warehouse,
    parsed: DataFrame,
    run: dt.date,
    lookback_days: int,
    files: Mapping[dt.date, Mapping[dt.date, int]],
    held: dict[dt.date, dict[dt.date, int]],
) -> ReloadReport:
    """One reload of a backfill; leaves the table and the report as ``_replace_window`` does.

    ``files`` has the rows of each reading date by file date, ``held`` those that earlier runs put into the table.
    """
    start, end = run - dt.timedelta(days=lookback_days), run
    first, last = start - dt.timedelta(days=1), end + dt.timedelta(days=1)
    wanted = {d: {f: n for f, n in files.get(d, {}).items() if first <= f <= last} for d in days_between(start, end)}
    ensure_raw_table(wh)
    removed = wh.table(RAW_MEASUREMENTS).where(F.col(READING_DATE).between(F.lit(start), F.lit(end))).count()

    changed = [d for d in wanted if held.get(d) != wanted[d]]
    if filled := [d for d in changed if wanted[d]]:
        incoming = parsed.where(F.col(READING_DATE).isin(filled) & F.col("file_date").between(F.lit(first), F.lit(last)))
        wh.insert(RAW_MEASUREMENTS, incoming, mode="replace_partitions")
    wh.drop_partitions(RAW_MEASUREMENTS, READING_DATE, [d for d in changed if not wanted[d]])
    held.update(wanted)
    loaded = sum(sum(rows.values()) for rows in wanted.values())
    return ReloadReport(run, start, end, int(removed), loaded, tuple(d for d in wanted if not wanted[d]))


# ---- staging and marts -----------------------------------------------------


def write_clustered(wh: Warehouse, table: str, df: DataFrame, schema: StructType) -> DataFrame:
    """Overwrite a readings table partitioned by measurement_date, rows of one parameter together.

    ``df`` is cleaned readings that were dealt out by date, so they are written where they are;
    within a file the rows are sorted by date and parameter.
    """
    return wh.overwrite(
        table,
        df,
        schema,
        partition_by=("measurement_date",),
        sort_within=("measurement_date", "parameter"),
    )


def build_staging(wh: Warehouse) -> DataFrame:
    """Rebuild staging from the raw readings table."""
    write_clustered(wh, STAGING_MEASUREMENTS, clean_readings(raw_measurements(wh), by_date=True), schemas.STAGING_MEASUREMENTS)
    return staging(wh)


def staging(wh: Warehouse) -> DataFrame:
    return wh.table(STAGING_MEASUREMENTS).select(*schemas.STAGING_COLUMNS)


def build_city_daily_aqi(wh: Warehouse, staging_df: DataFrame | None = None) -> DataFrame:
    """Rebuild the city-day fact, partitioned by parameter so reports prune to one.

    Rebalancing on the parameter keeps each file to one, and splits a parameter
    that holds most rows across tasks. A partition of empty text would read back as NULL, so the
    partition column holds the parameter behind an underscore.
    """
    staged = staging(wh) if staging_df is None else staging_df
    fact = marts.city_daily_aqi(staged, stations(wh)).withColumn(PARAMETER_KEY, F.concat(F.lit("_"), "parameter"))
    wh.overwrite(
        FCT_CITY_DAILY_AQI,
        fact.hint("rebalance", PARAMETER_KEY),
        StructType([*schemas.FCT_CITY_DAILY_AQI.fields, StructField(PARAMETER_KEY, StringType())]),
        partition_by=(PARAMETER_KEY,),
        sort_within=("city", "measurement_date"),
    )
    return fact_table(wh)


def fact_table(wh: Warehouse) -> DataFrame:
    """The fact; its parameter is read from the partition, so a filter on it picks partitions."""
    parameter = F.substring(F.col(PARAMETER_KEY), 2, 2**31 - 1)
    return wh.table(FCT_CITY_DAILY_AQI).withColumn("parameter", parameter).select(*schemas.FACT_COLUMNS)


def build_dim_stations(wh: Warehouse, staging_df: DataFrame | None = None) -> DataFrame:
    """Rebuild the station dimension."""
    staged = staging(wh) if staging_df is None else staging_df
    wh.overwrite(DIM_STATIONS, marts.dim_stations(staged, stations(wh)), schemas.DIM_STATIONS)
    return dim_table(wh)


def dim_table(wh: Warehouse) -> DataFrame:
    return wh.table(DIM_STATIONS).select(*schemas.DIM_COLUMNS)


# ---- checks and the daily entry point --------------------------------------


def check_table(wh: Warehouse, checked_name: str, raise_on_failure: bool = False) -> list[Row]:
    """Evaluate the declared checks of one batch table; returns its check rows and adds them to the check log."""
    table = wh.table(CHECKED_TABLES[checked_name])
    report = quality.evaluate_checks({checked_name: table}, quality.checks_for(checked_name), raise_on_failure)
    rows = report.collect()
    wh.create_table(CHECK_LOG, schemas.CHECK_RESULTS)
    wh.insert(CHECK_LOG, wh.spark.createDataFrame(rows, schemas.CHECK_RESULTS))
    return rows


def run_daily_batch(
    wh: Warehouse,
    pages: DataFrame,
    lines: DataFrame,
    run_date: dt.date | str,
    lookback_days: int = rules.LOOKBACK_DAYS,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Build the five batch tables in order for ``run_date`` and report every declared check.

    Each table's checks run right after it is built; with ``raise_on_failure``
    the first failing table stops the run.
    """
    rows: list[Row] = []
    station_df = load_stations(wh, pages)
    rows += check_table(wh, quality.RAW_LOCATIONS, raise_on_failure)
    window = reload_lines(lines, run_date, lookback_days)
    reload_archive_window(wh, known_parsed_lines(window, station_df), run_date, lookback_days)
    rows += check_table(wh, quality.RAW_MEASUREMENTS, raise_on_failure)
    build_staging(wh)
    rows += check_table(wh, quality.STAGING_MEASUREMENTS, raise_on_failure)
    build_city_daily_aqi(wh)
    rows += check_table(wh, quality.FCT_CITY_DAILY_AQI, raise_on_failure)
    build_dim_stations(wh)
    rows += check_table(wh, quality.DIM_STATIONS, raise_on_failure)
    return wh.spark.createDataFrame(rows, schemas.CHECK_RESULTS)


def quality_report(wh: Warehouse, checks: Sequence[quality.Check] = quality.DECLARED_CHECKS) -> DataFrame:
    """The declared checks evaluated on the warehouse's five batch tables."""
    tables = {c.table: wh.table(CHECKED_TABLES[c.table]) for c in checks}
    return quality.evaluate_checks(tables, checks)
