SELECT path_location_id AS location_id, count(*)::BIGINT AS rows_loaded, count(DISTINCT file_path)::BIGINT AS files_loaded FROM parsed WHERE path_location_id IN (SELECT location_id FROM stations) GROUP BY path_location_id UNION ALL SELECT NULL, count(*)::BIGINT, count(DISTINCT file_path)::BIGINT FROM parsed WHERE path_location_id IN (SELECT location_id FROM stations)
