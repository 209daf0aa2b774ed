SELECT location_id, sensors_id, location, datetime AS measurement_datetime, lat AS latitude, lon AS longitude, parameter, units, value FROM raw
