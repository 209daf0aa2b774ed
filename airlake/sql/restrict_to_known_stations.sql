SELECT file_path, location_id, sensors_id, location, datetime, lat, lon, parameter, units, value FROM lines WHERE path_location_id IN (SELECT location_id FROM stations)
