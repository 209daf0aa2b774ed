SELECT page, position::INT AS position, rec.id AS id FROM station_records
