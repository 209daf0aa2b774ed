SELECT page, position::INT AS position, rec.id AS location_id,
  '[' || coalesce(array_to_string(list_transform(rec.sensors, lambda s: coalesce(to_json(s.parameter.name)::VARCHAR, 'null')), ', '), '') || ']' AS parameters,
  coalesce(len(rec.sensors), 0)::BIGINT AS sensor_count
FROM station_records
