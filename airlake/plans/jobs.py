"""Jobs over a landing folder: each takes (spark, root) and returns a DataFrame.

``root`` holds the landed inputs (see ``airlake.sources.landing``).  Jobs
that maintain tables write them into a fresh warehouse under the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote, read
back; report jobs build their inputs as one lazy plan, so Catalyst prunes
columns and reuses shared shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators import (
    cities,
    forecast,
    lineage,
    marts,
    merge,
    peaks,
    quality,
    reconcile,
    reports,
    staging,
    suspects,
)
from airlake.plans import batch, uploads
from airlake.plans.warehouse import Warehouse
from airlake.session import configure
from airlake.sources import archive, latest, stations
from airlake.sources.landing import Landing
from airlake.streaming import ingest, lag, live, messages, publish, tables

MANIFEST_RUN_DATE = dt.date(2025, 11, 20)
WINDOW_START, WINDOW_END = dt.date(2025, 11, 13), dt.date(2025, 11, 20)
RELOAD_RUN_DATE = dt.date(2025, 11, 20)
BATCH_RUN_DATE = dt.date(2025, 11, 30)
BACKFILL_RUNS = [dt.date(2025, 11, 1) + dt.timedelta(days=i) for i in range(30)]
DELETE_START, DELETE_END = dt.date(2025, 11, 10), dt.date(2025, 11, 12)
PERIOD_START, PERIOD_END = dt.date(2025, 11, 10), dt.date(2025, 11, 20)
FORECAST_START, FORECAST_END = dt.date(2025, 11, 21), dt.date(2025, 12, 2)
CONSUMED_AT = "2025-12-01 00:00:00"


def _landing(spark: SparkSession, root: str) -> Landing:
    configure(spark)
    return Landing(spark, root)


# ---- lazily built inputs ---------------------------------------------------


def _records(land: Landing) -> DataFrame:
    return stations.station_records(land.station_pages())


def _stations(land: Landing) -> DataFrame:
    return stations.station_table(_records(land))


def _known_lines(land: Landing) -> DataFrame:
    return archive.restrict_to_known_stations(land.archive_rows(), stations.station_ids(_stations(land)))


def _raw(land: Landing) -> DataFrame:
    return archive.raw_readings(_known_lines(land))


def _staging(land: Landing) -> DataFrame:
    return staging.clean_readings(_raw(land), by_date=True)


def _fact(land: Landing) -> DataFrame:
    return marts.city_daily_aqi(_staging(land), _stations(land))


def _dim(land: Landing) -> DataFrame:
    return marts.dim_stations(_staging(land), _stations(land))


def _stream(land: Landing) -> DataFrame:
    return messages.stream_readings(land.sensor_messages(), CONSUMED_AT)


def _latest(land: Landing) -> DataFrame:
    return latest.latest_records(land.latest_responses())


# ---- station metadata ------------------------------------------------------


def read_station_pages(spark: SparkSession, root: str) -> DataFrame:
    """page, position and id of every station record on every fetched page."""
    return stations.read_station_pages(_landing(spark, root).station_pages())


def flatten_stations(spark: SparkSession, root: str) -> DataFrame:
    """Station attributes of every record: flags default to false, missing positions are NULL."""
    return stations.flatten_stations(_records(_landing(spark, root)))


def summarize_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Each record's sensor parameter names as a JSON list, and its sensor count."""
    return stations.summarize_sensors(_records(_landing(spark, root)))


def limit_stations(spark: SparkSession, root: str) -> DataFrame:
    """The 20 smallest station ids: the stations the latest-readings poller asks for."""
    return stations.limit_stations(_stations(_landing(spark, root)), 20)


def load_stations(spark: SparkSession, root: str) -> DataFrame:
    """Replace the raw station table from the fetched pages, check it, and return it."""
    land = _landing(spark, root)
    wh = Warehouse.create(spark)
    table = batch.load_stations(wh, land.station_pages())
    batch.check_table(wh, quality.RAW_LOCATIONS)
    return table


def repair_station_cities(spark: SparkSession, root: str) -> DataFrame:
    """One city name per station: spelling variants settled, missing cities taken from the nearest station."""
    return cities.repair_station_cities(_records(_landing(spark, root)))


# ---- archive ---------------------------------------------------------------


def archive_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The archive files the 2025-11-20 daily run expects: each station for eight days."""
    return archive.archive_manifest(_stations(_landing(spark, root)), MANIFEST_RUN_DATE, 7)


def read_archive_window(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines of files dated 2025-11-13 to 2025-11-20, with the path's station and date."""
    land = _landing(spark, root)
    return archive.read_archive_window(land.archive_rows(), WINDOW_START, WINDOW_END)


def parse_archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines that type cleanly, as typed values."""
    return archive.parse_archive_rows(_landing(spark, root).archive_rows())


def archive_row_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines that cannot be typed, with the reason."""
    return archive.archive_row_rejects(_landing(spark, root).archive_rows())


def restrict_to_known_stations(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines of files belonging to stations in the station list."""
    return _known_lines(_landing(spark, root))


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and non-empty files a full archive load took in, per station and in total."""
    land = _landing(spark, root)
    accepted = archive.parse_archive_rows(_known_lines(land))
    return archive.load_summary(accepted)


def archive_file_status(spark: SparkSession, root: str) -> DataFrame:
    """Each file the 2025-11-20 run expects: missing, listed but empty, or loaded."""
    land = _landing(spark, root)
    manifest = archive.archive_manifest(_stations(land), MANIFEST_RUN_DATE, 7)
    return archive.archive_file_status(manifest, land.archive_listing(), land.archive_rows())


def trace_archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """Where every archive line ended up, file by file, to find why a city's figures are thin."""
    land = _landing(spark, root)
    judged = lineage.judge_lines(land.archive_rows(), _stations(land))
    judged = Warehouse.create(spark).overwrite("judged_archive_lines", judged, judged.schema)
    return lineage.trace_lines(judged, _stations(land))


def _loaded(spark: SparkSession, root: str) -> tuple[Landing, Warehouse, DataFrame]:
    land = _landing(spark, root)
    wh = Warehouse.create(spark)
    station_df = batch.load_stations(wh, land.station_pages())
    batch.load_archive_full(wh, land.archive_rows(), station_df)
    return land, wh, station_df


def load_archive_full(spark: SparkSession, root: str) -> DataFrame:
    """Load every known station's archive lines into the raw readings table and return it."""
    _, wh, _ = _loaded(spark, root)
    batch.check_table(wh, quality.RAW_MEASUREMENTS)
    return batch.raw_measurements(wh)


def reload_archive_window(spark: SparkSession, root: str) -> DataFrame:
    """The raw readings table after a full load and the 2025-11-20 window reload."""
    land, wh, station_df = _loaded(spark, root)
    lines = batch.reload_lines(land.archive_rows(), RELOAD_RUN_DATE)
    batch.reload_archive_window(wh, batch.known_parsed_lines(lines, station_df), RELOAD_RUN_DATE)
    return batch.raw_measurements(wh)


def backfill_daily_runs(spark: SparkSession, root: str) -> DataFrame:
    """The raw readings table after daily reloads for every run date of November 2025."""
    land = _landing(spark, root)
    wh = Warehouse.create(spark)
    station_df = batch.load_stations(wh, land.station_pages())
    batch.backfill_daily_runs(wh, land.archive_rows(), station_df, BACKFILL_RUNS)
    return batch.raw_measurements(wh)


def delete_reading_days(spark: SparkSession, root: str) -> DataFrame:
    """The raw readings table after deleting readings dated 2025-11-10 to 2025-11-12."""
    _, wh, _ = _loaded(spark, root)
    batch.delete_reading_days(wh, DELETE_START, DELETE_END)
    return batch.raw_measurements(wh)


def merge_archive_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Staging after merging all archive files by upload day, so the latest ingestion of a reading wins."""
    land = _landing(spark, root)
    wh = Warehouse.create(spark)
    uploads.merge_archive_uploads(wh, archive.parse_archive_rows(_known_lines(land)), land.archive_listing())
    return uploads.merged_readings(wh)


# ---- staging ---------------------------------------------------------------


def conform_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings under their staging names."""
    return staging.conform_readings(_raw(_landing(spark, root)))


def filter_valid_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings with a time and a raw value in the accepted range."""
    return staging.filter_valid_readings(_raw(_landing(spark, root)))


def normalize_units(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings with value_normalized (ppm gases converted to µg/m³)."""
    return staging.normalize_units(_raw(_landing(spark, root)))


def add_time_dims(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings with their UTC date, hour and day of week."""
    return staging.add_time_dims(_raw(_landing(spark, root)), "datetime")


def deduplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """One valid reading per station, parameter and instant."""
    return staging.deduplicate_readings(staging.filter_valid_readings(_raw(_landing(spark, root))))


def _built_staging(spark: SparkSession, root: str) -> tuple[Landing, Warehouse]:
    land, wh, _ = _loaded(spark, root)
    batch.build_staging(wh)
    return land, wh


def build_staging(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and check the staging table from a full load, and return it."""
    _, wh = _built_staging(spark, root)
    batch.check_table(wh, quality.STAGING_MEASUREMENTS)
    return batch.staging(wh)


def write_partitioned_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staging written partitioned by date and clustered by parameter, read back."""
    _, wh = _built_staging(spark, root)
    return batch.staging(wh)


def enrich_with_stations(spark: SparkSession, root: str) -> DataFrame:
    """Staging readings with their station's city, name and registered position."""
    land = _landing(spark, root)
    return marts.enrich_with_stations(_staging(land), _stations(land))


# ---- marts -----------------------------------------------------------------


def build_city_daily_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and check the city-day fact from a full load, and return it."""
    _, wh = _built_staging(spark, root)
    fact = batch.build_city_daily_aqi(wh)
    batch.check_table(wh, quality.FCT_CITY_DAILY_AQI)
    return fact


def build_dim_stations(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and check the station dimension from a full load, and return it."""
    _, wh = _built_staging(spark, root)
    dim = batch.build_dim_stations(wh)
    batch.check_table(wh, quality.DIM_STATIONS)
    return dim


def station_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per station, parameter, day and reading position: mean, extremes, readings, hours."""
    land = _landing(spark, root)
    return marts.station_daily(_staging(land), _stations(land))


def city_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per city, day and parameter: mean of station means, extremes, coverage, centroid."""
    land = _landing(spark, root)
    return marts.city_daily(marts.station_daily(_staging(land), _stations(land)))


def _city_days(land: Landing) -> DataFrame:
    return marts.city_daily(marts.station_daily(_staging(land), _stations(land)))


def classify_aqi(spark: SparkSession, root: str) -> DataFrame:
    """City-days with their health category."""
    return marts.classify_aqi(_city_days(_landing(spark, root)))


def flag_exceedance(spark: SparkSession, root: str) -> DataFrame:
    """City-days with their guideline flag."""
    return marts.flag_exceedance(_city_days(_landing(spark, root)))


def station_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per station with readings: registered attributes and activity span."""
    land = _landing(spark, root)
    return marts.station_activity(_staging(land), _stations(land))


def uptime_and_tier(spark: SparkSession, root: str) -> DataFrame:
    """Per station with readings: uptime over its own span and reliability tier."""
    land = _landing(spark, root)
    scored = marts.uptime_and_tier(marts.station_activity(_staging(land), _stations(land)))
    return scored.select("location_id", "active_days", "date_range_days", "uptime_pct", "reliability_tier")


# ---- checks ----------------------------------------------------------------


def _checked(spark: SparkSession, root: str, names: tuple[str, ...] | None) -> DataFrame:
    _, wh = _built_staging(spark, root)
    chosen = [c for c in quality.DECLARED_CHECKS if names is None or c.name in names]
    tables = {c.table for c in chosen}
    if quality.FCT_CITY_DAILY_AQI in tables:
        batch.build_city_daily_aqi(wh)
    if quality.DIM_STATIONS in tables:
        batch.build_dim_stations(wh)
    return batch.quality_report(wh, chosen)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The seventeen declared checks evaluated on the five batch tables."""
    return _checked(spark, root, None)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """The declared not-null checks on the five batch tables."""
    return _checked(spark, root, ("not_null",))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """The declared uniqueness checks of station ids."""
    return _checked(spark, root, ("unique",))


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """The non-negative check on staging's normalized values."""
    return _checked(spark, root, ("non_negative",))


def check_positive(spark: SparkSession, root: str) -> DataFrame:
    """The positive check on the fact's station counts."""
    return _checked(spark, root, ("positive",))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """The accepted-values check on the dimension's reliability tiers."""
    return _checked(spark, root, ("accepted_values",))


def run_daily_batch(spark: SparkSession, root: str) -> DataFrame:
    """The 2025-11-30 daily run from empty tables: the check report of its five tables."""
    land = _landing(spark, root)
    wh = Warehouse.create(spark)
    return batch.run_daily_batch(wh, land.station_pages(), land.archive_rows(), BATCH_RUN_DATE)


# ---- reports ---------------------------------------------------------------


def filter_period(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 fact rows dated 2025-11-10 to 2025-11-20."""
    return reports.filter_period(_fact(_landing(spark, root)), "pm25", PERIOD_START, PERIOD_END)


def _marts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The fact and the dimension over staging that is stored first, so the archive is cleaned once."""
    land = _landing(spark, root)
    staged = Warehouse.create(spark).overwrite(batch.STAGING_MEASUREMENTS, _staging(land), schemas.STAGING_MEASUREMENTS)
    return marts.city_daily_aqi(staged, _stations(land)), marts.dim_stations(staged, _stations(land))


def kpi_scorecards(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures: stations, cities with PM2.5 data, PM2.5 exceedance rate."""
    return reports.kpi_scorecards(*_marts(spark, root))


def approx_kpi_scorecards(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures with approximate distinct counts."""
    return reports.approx_kpi_scorecards(*_marts(spark, root))


def pollution_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Per city: mean position and mean PM2.5, for the hotspot map."""
    return reports.pollution_hotspots(_fact(_landing(spark, root)))


def worst_cities(spark: SparkSession, root: str) -> DataFrame:
    """The ten cities with the highest mean PM2.5."""
    return reports.worst_cities(_fact(_landing(spark, root)), 10)


def top_city_trends(spark: SparkSession, root: str) -> DataFrame:
    """Daily PM2.5 of the ten worst cities."""
    return reports.top_city_trends(_fact(_landing(spark, root)), 10)


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """First and last date, cities and city-days of PM2.5 data."""
    return reports.coverage_summary(_fact(_landing(spark, root)))


def exceedance_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of PM2.5 city-days above the guideline."""
    return reports.exceedance_share(_fact(_landing(spark, root)))


def tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stations per reliability tier."""
    return reports.tier_distribution(_dim(_landing(spark, root)))


def compare_cities(spark: SparkSession, root: str) -> DataFrame:
    """Daily PM2.5 of the two cities with the most data, side by side."""
    land = _landing(spark, root)
    fact = Warehouse.create(spark).overwrite(batch.FCT_CITY_DAILY_AQI, _fact(land), schemas.FCT_CITY_DAILY_AQI)
    return reports.compare_cities(fact, *(reports.busiest_cities(fact) + [None, None])[:2])


def refresh_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """All dashboard figures on PM2.5 from 2025-11-10 to 2025-11-20, comparing the first and last city by name."""
    wh = Warehouse.create(spark)
    fact, dim = _marts(spark, root)
    fact = wh.overwrite(batch.FCT_CITY_DAILY_AQI, fact, schemas.FCT_CITY_DAILY_AQI)
    names = reports.filter_period(fact, "pm25", PERIOD_START, PERIOD_END).where("city <> ''")
    first, last = names.agg(F.min("city"), F.max("city")).first()
    return reports.dashboard(fact, dim, (first, last), "pm25", PERIOD_START, PERIOD_END)


def pollution_episodes(spark: SparkSession, root: str) -> DataFrame:
    """How long each city stayed above the guideline for a pollutant without a break, and how bad it got."""
    return reports.pollution_episodes(_fact(_landing(spark, root)))


def daily_peak_ozone(spark: SparkSession, root: str) -> DataFrame:
    """Each city's highest 8-hour mean of ozone per day, against the guideline."""
    land = _landing(spark, root)
    return peaks.daily_peak(_staging(land), _stations(land))


def suspect_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose daily means keep disagreeing with those of the stations around them."""
    land = _landing(spark, root)
    return suspects.suspect_stations(_staging(land), _records(land))


def forecast_city_pm25(spark: SparkSession, root: str) -> DataFrame:
    """Each city's PM2.5 one day ahead, for 2025-11-21 to 2025-12-02, to warn before the guideline is exceeded."""
    fact = _fact(_landing(spark, root))
    stored_fact = Warehouse.create(spark).overwrite(batch.FCT_CITY_DAILY_AQI, fact, schemas.FCT_CITY_DAILY_AQI)
    return forecast.forecast_cities(stored_fact, FORECAST_START, FORECAST_END)


def category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 city-days per city and health category."""
    return reports.category_breakdown(_fact(_landing(spark, root)))


# ---- latest responses and messages -----------------------------------------


def read_latest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Each record of each successful latest-readings response, tagged with the polled station."""
    return latest.read_latest_responses(_landing(spark, root).latest_responses())


def message_keys(spark: SparkSession, root: str) -> DataFrame:
    """The topic key of each latest-readings record."""
    return messages.message_keys(_latest(_landing(spark, root)))


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """The JSON message body of each latest-readings record."""
    return messages.encode_messages(_latest(_landing(spark, root)))


def publish_latest_readings(spark: SparkSession, root: str) -> DataFrame:
    """Publish the latest readings to a file-backed topic and return what was written."""
    land = _landing(spark, root)
    wh = Warehouse.create(spark)
    topic = f"{wh.root}/topic"
    publish.publish_messages(messages.to_messages(_latest(land)), fmt="parquet", path=topic)
    published = spark.read.parquet(topic)
    return published.select(
        "poll_id",
        "position",
        F.decode("key", "UTF-8").alias("key"),
        F.decode("value", "UTF-8").alias("value"),
    )


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic messages that decode to JSON objects."""
    return messages.decode_messages(_landing(spark, root).sensor_messages())


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Topic messages that cannot be decoded, with the reason."""
    return messages.message_rejects(_landing(spark, root).sensor_messages())


def flatten_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded topic messages as stream table columns."""
    decoded = messages.decoded_payloads(_landing(spark, root).sensor_messages())
    return messages.flatten_messages(decoded, CONSUMED_AT)


def dedupe_stream_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each stream reading once, from its earliest production."""
    decoded = messages.decoded_payloads(_landing(spark, root).sensor_messages())
    return messages.dedupe_stream_readings(messages.flatten_messages(decoded, CONSUMED_AT))


def _stream_tables(wh: Warehouse) -> ingest.StreamTables:
    return ingest.StreamTables(
        table_path=f"{wh.root}/raw_measurements_stream",
        rejects_path=f"{wh.root}/raw_message_rejects",
        checkpoint=f"{wh.root}/_checkpoints/stream_ingest",
    )


def consume_sensor_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic into the day-partitioned stream table and return the table."""
    land = _landing(spark, root)
    wh = Warehouse.create(spark)
    tables = _stream_tables(wh)
    ingest.ingest_topic(spark, land.sensor_messages_stream(), tables, CONSUMED_AT)
    return ingest.read_stream_table(spark, tables.table_path)


def stream_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """What the stream ingest did with the topic: messages written per event day, and rejected per reason."""
    land = _landing(spark, root)
    wh = Warehouse.create(spark)
    tables.ingest_tables(wh, land.sensor_messages_stream(), f"{wh.root}/_checkpoints/stream_tables", CONSUMED_AT)
    return tables.stream_load_summary(wh.table(tables.LOAD_LOG))


def stream_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per station: the delay between each stream reading's time and its production."""
    counts = lag.lag_counts(_stream(_landing(spark, root)))
    return lag.stream_lag(Warehouse.create(spark).overwrite("stream_lag_counts", counts, counts.schema))


# ---- batch and stream together ---------------------------------------------


def reconcile_stream_archive(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day: what stream and archive both have, what differs, and what only one has."""
    return reconcile.reconcile_stream_archive(dedupe_stream_readings(spark, root), _raw(_landing(spark, root)))


def live_city_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Each city's air quality over the 24 hours before every full hour, kept from the message stream."""
    land, wh, station_df = _loaded(spark, root)
    checkpoint = f"{wh.root}/_checkpoints/live_city_aqi"
    sensors = merge.latest_sensor_attributes(batch.raw_measurements(wh))
    sensors = wh.overwrite("latest_sensor_attributes", sensors, sensors.schema)
    return live.keep_live_city_aqi(wh, land.sensor_messages_stream(), checkpoint, sensors, station_df, CONSUMED_AT)


def resolve_stream_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Stream readings with parameter, units and station name from their sensor's batch rows."""
    land = _landing(spark, root)
    return merge.resolve_stream_sensors(_stream(land), _raw(land))


def unresolved_stream_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stream readings whose sensor never appears in the batch readings."""
    land = _landing(spark, root)
    return merge.unresolved_stream_rows(_stream(land), _raw(land))


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Batch readings and resolved stream readings, tagged by source.

    The typed archive is stored first: its sensors and its readings are both taken from it.
    """
    land = _landing(spark, root)
    raw = Warehouse.create(spark).overwrite(batch.RAW_MEASUREMENTS, _raw(land), schemas.RAW_MEASUREMENTS)
    return merge.union_sources(raw, merge.resolve_stream_sensors(_stream(land), raw))


def _merged_staging(spark: SparkSession, root: str) -> tuple[Warehouse, DataFrame]:
    land, wh, _ = _loaded(spark, root)
    raw, stream = batch.raw_measurements(wh), _stream(land)
    matched = merge.match_stream_sensors(stream, merge.latest_sensor_attributes(raw))
    matched = wh.overwrite("stream_rows_matched", matched, matched.schema)
    unresolved = matched.where("not resolved").select(*schemas.STREAM_COLUMNS)
    wh.overwrite("unresolved_stream_rows", unresolved, unresolved.schema)
    merged = merge.clean_merged_readings(merge.union_sources(raw, matched.where("resolved")))
    table = batch.write_clustered(wh, "staging_measurements_merged", merged, merge.MERGED_STAGING)
    return wh, table.select(*schemas.STAGING_COLUMNS, "source")


def staging_with_stream(spark: SparkSession, root: str) -> DataFrame:
    """Staging built from batch and stream readings together, batch winning duplicates.

    Stream rows whose sensor the batch readings lack are set aside in their own table.
    """
    _, table = _merged_staging(spark, root)
    return table


def city_daily_aqi_with_stream(spark: SparkSession, root: str) -> DataFrame:
    """The city-day fact built from staging that merges batch and stream readings."""
    wh, table = _merged_staging(spark, root)
    return marts.city_daily_aqi(table.drop("source"), batch.stations(wh))


# ---- further reports -------------------------------------------------------


def hourly_city_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per city and UTC hour of day: pooled mean PM2.5, readings and stations."""
    land = _landing(spark, root)
    return reports.hourly_city_profile(_staging(land), _stations(land))


def station_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per polled station: polls, newest reported reading and its lag."""
    return latest.station_freshness(_landing(spark, root).latest_responses())


def station_unit_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per station and parameter: the units its raw readings came in, and the readings."""
    return staging.station_unit_mix(_raw(_landing(spark, root)))
