SELECT location_id, sensors_id, location, datetime, lat, lon, parameter, units, value FROM parsed
WHERE path_location_id IN (SELECT location_id FROM stations)
  AND CAST(datetime AS DATE) BETWEEN DATE '2025-10-25' AND DATE '2025-11-30'
  AND file_date BETWEEN least(CAST(datetime AS DATE) + 7, DATE '2025-11-30') - 8
                    AND least(CAST(datetime AS DATE) + 7, DATE '2025-11-30') + 1
