SELECT page, position::INT AS position, rec.id AS location_id, rec.name AS name, rec.locality AS locality, rec.timezone AS timezone, coalesce(rec.is_mobile, false) AS is_mobile, coalesce(rec.is_monitor, false) AS is_monitor, rec.coordinates.latitude AS latitude, rec.coordinates.longitude AS longitude FROM station_records
