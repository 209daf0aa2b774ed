SELECT file_path, file_date, location_id, sensors_id, location, datetime, lat, lon, parameter, units, value FROM parsed
