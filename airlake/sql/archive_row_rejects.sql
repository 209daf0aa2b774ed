SELECT file_path, location_id, sensors_id, location, datetime, lat, lon, parameter, units, value, reason FROM typed_lines WHERE reason IS NOT NULL
