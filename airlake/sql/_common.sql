-- Shared building blocks over the landed tables, in the DuckDB dialect.
-- Instants are UTC timestamps without zone; rounding nudges ties away from zero.
WITH
station_records AS (
  SELECT page, generate_subscripts(results, 1) - 1 AS position, unnest(results) AS rec
  FROM station_pages
),
stations AS (
  SELECT
    rec.id AS location_id, rec.name AS name, rec.locality AS locality, rec.timezone AS timezone,
    coalesce(rec.is_mobile, false) AS is_mobile, coalesce(rec.is_monitor, false) AS is_monitor,
    rec.coordinates.latitude AS latitude, rec.coordinates.longitude AS longitude,
    '[' || coalesce(array_to_string(
      list_transform(rec.sensors, lambda s: coalesce(to_json(s.parameter.name)::VARCHAR, 'null')), ', '), '') || ']'
      AS parameters,
    coalesce(len(rec.sensors), 0)::BIGINT AS sensor_count
  FROM station_records
),
station_rows AS (SELECT DISTINCT * FROM stations),
lines AS (
  SELECT *,
    TRY_CAST(regexp_extract(file_path, 'locationid=([0-9]+)/', 1) AS BIGINT) AS path_location_id,
    TRY_STRPTIME(regexp_extract(file_path, 'location-[0-9]+-([0-9]{8})\.csv\.gz$', 1), '%Y%m%d')::DATE AS file_date
  FROM archive_rows
),
typed_lines AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(regexp_full_match(location_id, '\s*[+-]?[0-9]+\s*')
                        AND TRY_CAST(trim(location_id) AS BIGINT) IS NOT NULL, false) THEN 'bad_location_id'
      WHEN NOT coalesce(regexp_full_match(sensors_id, '\s*[+-]?[0-9]+\s*')
                        AND TRY_CAST(trim(sensors_id) AS BIGINT) IS NOT NULL, false) THEN 'bad_sensors_id'
      WHEN NOT (
        (lat IS NULL OR lat = '' OR regexp_full_match(lat, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*'))
        AND (lon IS NULL OR lon = '' OR regexp_full_match(lon, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*'))
        AND (value IS NULL OR value = '' OR regexp_full_match(value, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*'))
      ) THEN 'bad_number'
    END AS reason,
    TRY_CAST(trim(location_id) AS BIGINT) AS t_location_id,
    TRY_CAST(trim(sensors_id) AS BIGINT) AS t_sensors_id,
    CASE WHEN regexp_full_match(datetime, '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)\s*')
      THEN timezone('UTC', TRY_CAST(trim(datetime) AS TIMESTAMPTZ)) END AS t_datetime,
    CASE WHEN lat <> '' THEN TRY_CAST(trim(lat) AS DOUBLE) END AS t_lat,
    CASE WHEN lon <> '' THEN TRY_CAST(trim(lon) AS DOUBLE) END AS t_lon,
    CASE WHEN value <> '' THEN TRY_CAST(trim(value) AS DOUBLE) END AS t_value
  FROM lines
),
parsed AS (
  SELECT file_path, file_date, path_location_id, t_location_id AS location_id, t_sensors_id AS sensors_id,
    location, t_datetime AS datetime, t_lat AS lat, t_lon AS lon, parameter, units, t_value AS value
  FROM typed_lines WHERE reason IS NULL
),
raw AS (
  SELECT location_id, sensors_id, location, datetime, lat, lon, parameter, units, value
  FROM parsed WHERE path_location_id IN (SELECT location_id FROM stations)
),
valid AS (
  SELECT * FROM raw
  WHERE datetime IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND value >= 0 AND value < 10000
),
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, parameter, datetime
                                 ORDER BY sensors_id DESC, value DESC, location DESC NULLS LAST,
                                          lat DESC NULLS LAST, lon DESC NULLS LAST, units DESC NULLS LAST) AS rn
    FROM valid) WHERE rn = 1
)
