SELECT * FROM raw WHERE datetime IS NULL OR CAST(datetime AS DATE) NOT BETWEEN DATE '2025-11-13' AND DATE '2025-11-20'
UNION ALL
SELECT location_id, sensors_id, location, datetime, lat, lon, parameter, units, value FROM parsed
WHERE path_location_id IN (SELECT location_id FROM stations)
  AND file_date BETWEEN DATE '2025-11-12' AND DATE '2025-11-21'
  AND CAST(datetime AS DATE) BETWEEN DATE '2025-11-13' AND DATE '2025-11-20'
