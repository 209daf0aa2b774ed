SELECT file_path, location_id, sensors_id, location, datetime, lat, lon, parameter, units, value, path_location_id, file_date FROM lines WHERE file_date BETWEEN DATE '2025-11-13' AND DATE '2025-11-20'
